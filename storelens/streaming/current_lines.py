"""The current order lines, kept up to date as exports and corrections land.

Every order and product has one current line: the version loaded last. Versions are stored by
bucket of their key. A batch reads and rewrites the buckets it touches, under a folder of its
own, and then publishes a small index that names the newest folder of every bucket. Readers
follow the latest index, so they find a complete table at any moment, whatever a running batch
is writing. A batch that is repeated after a stop finds its index and changes nothing.

    versions/batch=N/bucket=B   every version seen of the keys of a bucket
    current/batch=N/bucket=B    the newest version of each key
    quarantine/batch=N          rows without order or product
    index/batch=N               bucket and the batch that last wrote it

Folders that no index names any more can be removed by age.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.numeric import nan_to_null_columns
from storelens.streaming.live import REFRESH, start_stream, state_dir_for

KEY = ["order_id", "product_id"]
#: Of two versions the later in this order counts; NULL is lowest.
NEWEST_BY = ["loaded_at", "row_id", "sales", "quantity", "discount", "profit"]
CURRENT_COLUMNS = [*KEY, "row_id", "loaded_at", "sales", "quantity", "discount", "profit", "n_versions"]
BUCKETS = 64


def _index(spark: SparkSession, state_dir: str, before: int | None = None) -> dict[int, int]:
    """The batch that holds each bucket, by the latest index (older than `before`)."""
    try:
        listed = spark.read.schema("bucket int, holder long, batch long").parquet(f"{state_dir}/index")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    listed = listed if before is None else listed.where(F.col("batch") < before)
    latest = listed.agg(F.max("batch")).first()[0]
    return {r.bucket: r.holder for r in listed.where(F.col("batch") == latest).collect()} if latest is not None else {}


def _published(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    return batch_id in _index(spark, state_dir, batch_id + 1).values()


def _read(spark: SparkSession, state_dir: str, table: str, holders: dict[int, int], schema) -> DataFrame:
    folders = [f"{state_dir}/{table}/batch={holder}/bucket={bucket}" for bucket, holder in sorted(holders.items())]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def newest_versions(versions: DataFrame) -> DataFrame:
    """One row per order and product: its newest version, whole, and the number of different row_ids."""
    return versions.groupBy(*KEY).agg(
        F.max(F.struct(*NEWEST_BY)).alias("newest"), F.count_distinct("row_id").alias("n_versions")).select(
            *KEY, "newest.*", "n_versions").select(*CURRENT_COLUMNS)


def merge_batch(batch: DataFrame, state_dir: str, batch_id: int, buckets: int = BUCKETS) -> None:
    """Fold the rows of one batch into the stored versions and publish the result."""
    spark = batch.sparkSession
    if _published(spark, state_dir, batch_id):
        return
    keyed = F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
    batch.where(~keyed).write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch={batch_id}")
    bucket = F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int")
    rows = nan_to_null_columns(batch.where(keyed)).select(*KEY, *NEWEST_BY)
    holders = _index(spark, state_dir, batch_id)
    touched = [r.bucket for r in rows.select(bucket.alias("bucket")).distinct().collect()]
    known = _read(spark, state_dir, "versions", {b: holders[b] for b in touched if b in holders}, rows.schema)

    # Copies and repeated loads of a row leave one version.
    merged = known.unionByName(rows).distinct().withColumn("bucket", bucket)
    merged.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{state_dir}/versions/batch={batch_id}")
    stored = _read(spark, state_dir, "versions", dict.fromkeys(touched, batch_id), rows.schema)
    newest_versions(stored).withColumn("bucket", bucket).hint("rebalance", "bucket").write.mode("overwrite").partitionBy(
        "bucket").parquet(f"{state_dir}/current/batch={batch_id}")
    holders |= dict.fromkeys(touched, batch_id)
    # One file, so it appears whole or not at all.
    spark.createDataFrame(sorted(holders.items()), "bucket int, holder long").coalesce(1).write.mode("overwrite").parquet(
        f"{state_dir}/index/batch={batch_id}")


def read_current_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest published table: one row per order and product."""
    schema = ("order_id string, product_id string, row_id long, loaded_at timestamp_ntz, sales double, quantity long, "
              "discount double, profit double, n_versions long")
    return _read(spark, state_dir, "current", _index(spark, state_dir), schema)


def run_current_lines(spark: SparkSession, source: str, state_root: str, once: bool = True, trigger: str = REFRESH):
    """Start or resume the stream over the files of `source`; returns (query, state folder).

    The order in which versions arrive and how they are split into files don't change the table.
    """
    state = state_dir_for(state_root, source, {})
    return start_stream(spark, source, state, lambda batch, batch_id: merge_batch(batch, state, batch_id), once, trigger), state
