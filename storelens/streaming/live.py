"""Live dashboard aggregates over order lines as files land, with Structured Streaming.

Each micro-batch (``foreachBatch``) turns its rows into small partial aggregates and
folds them into running totals stored as one partition per batch id:

    totals[batch N] = totals[latest batch before N] + partial(batch N)

Re-running a batch after a failure rewrites its own partition from the same inputs,
so every write is idempotent by batch id, and the streaming checkpoint guarantees no
landed file is read twice. Exact distinct counts keep the distinct keys seen so far and
add the number of new ones; finding them reads the known keys once, without shuffling them.

Every batch ends with a snapshot of its own, one file, and readers take the latest. So they
find a whole snapshot at any moment, and a batch that is repeated after it changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from storelens.functions.dates import day_first_date, whole_days
from storelens.functions.numeric import MONEY_DECIMAL, nan_to_null_columns
from storelens.operators.filters import filter_dashboard
from storelens.operators.findings import insight_rules
from storelens.operators.kpis import keep_top

REFRESH = "30 seconds"
# Running money totals keep full decimal precision across batches.
SUM_DECIMAL = "decimal(38,6)"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:  # any other fault must not pass for an empty history
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _publish(snapshot: DataFrame, state_dir: str, batch_id: int) -> None:
    snapshot.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/snapshots/batch={batch_id}")


def _is_published(spark: SparkSession, state_dir: str, batch_id: int) -> bool:
    return _read_or_none(spark, f"{state_dir}/snapshots/batch={batch_id}") is not None


def read_snapshot(spark: SparkSession, state_dir: str) -> DataFrame:
    """The result after the latest complete batch."""
    snapshots = spark.read.parquet(f"{state_dir}/snapshots")
    latest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == latest).drop("batch")


def _before(table: DataFrame | None, batch_id: int) -> DataFrame | None:
    """Rows of the latest batch partition older than ``batch_id``."""
    if table is None:
        return None
    older = table.where(F.col("batch_id") < batch_id)
    latest = older.agg(F.max("batch_id")).first()[0]
    return None if latest is None else older.where(F.col("batch_id") == latest).drop("batch_id")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def start_stream(spark: SparkSession, source: str, state_dir: str, handler, once: bool, trigger: str):
    schema = spark.read.parquet(source).schema
    stream = spark.readStream.schema(schema).parquet(source)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=trigger)
    return writer.start()


def state_dir_for(root: str, source: str, filters: dict) -> str:
    """One state folder per (source, filters), so different inputs never share a checkpoint."""
    key = hashlib.sha1(repr((source, sorted(filters.items()))).encode()).hexdigest()[:16]
    return f"{root}/{key}"


MONEY_SUMS = ["sales", "profit", "discount_sum"]
PARTIAL_SUMS = [*MONEY_SUMS, *(f"{name}_rest" for name in MONEY_SUMS), "quantity", "discount_n", "delay_sum", "delay_n", "rows", "n_orders", "n_customers"]


def _split_sum(column: str, name: str) -> list[Column]:
    """An exact running sum, and beside it the sum of values that no such decimal holds (tiny or huge ones)."""
    exact = F.col(column).try_cast(MONEY_DECIMAL)
    fits = exact.cast("double") == F.col(column)
    return [F.coalesce(F.sum(F.when(fits, exact)), F.lit(0)).cast(SUM_DECIMAL).alias(name),
            F.coalesce(F.sum(F.when(~F.coalesce(fits, F.lit(False)), F.col(column))), F.lit(0.0)).alias(f"{name}_rest")]


def _total(name: str) -> Column:
    return F.col(name).cast("double") + F.col(f"{name}_rest")


def kpi_partial(rows: DataFrame) -> DataFrame:
    delay = whole_days(day_first_date("order_date"), day_first_date("ship_date"))
    return rows.agg(
        *_split_sum("sales", "sales"), *_split_sum("profit", "profit"), *_split_sum("discount", "discount_sum"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.count("discount").alias("discount_n"),
        F.coalesce(F.sum(delay), F.lit(0)).cast("long").alias("delay_sum"), F.count(delay).alias("delay_n"),
        F.count(F.lit(1)).alias("rows"))


def _kpi_snapshot(totals: DataFrame) -> DataFrame:
    k = totals.select(
        _total("sales").alias("total_sales"), _total("profit").alias("total_profit"),
        F.col("quantity").alias("total_quantity"), "n_orders", "n_customers",
        F.when(F.col("n_orders") > 0, _total("sales") / F.col("n_orders")).otherwise(0.0).alias("sales_per_order"),
        F.try_divide(_total("discount_sum"), F.col("discount_n").cast("double")).alias("mean_discount"),
        F.try_divide(F.col("delay_sum").cast("double"), F.col("delay_n").cast("double")).alias("mean_delay_days"))
    return k.withColumn("findings", insight_rules(k))


def count_new_keys(rows: DataFrame, key: str, path: str, batch_id: int) -> int:
    """Store the keys that no earlier batch had, and return their number."""
    spark = rows.sparkSession
    fresh = rows.select(key).where(F.col(key).isNotNull()).distinct()
    known = _read_or_none(spark, path)
    if known is not None:
        # The few keys of the batch go to the many known ones, not the other way round.
        repeated = known.where(F.col("batch_id") < batch_id).select(key).join(fresh, key, "left_semi")
        fresh = fresh.join(repeated, key, "left_anti")
    _write_batch(fresh, path, batch_id)
    stored = _read_or_none(spark, path)
    return 0 if stored is None else stored.where(F.col("batch_id") == batch_id).count()


def kpi_batch_handler(state_dir: str, filters: dict):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_published(spark, state_dir, batch_id):
            return
        rows = filter_dashboard(nan_to_null_columns(batch), **filters).persist()
        counts = {name: count_new_keys(rows, key, f"{state_dir}/keys_{key}", batch_id)
                  for name, key in (("n_orders", "order_id"), ("n_customers", "customer_id"))}
        partial = kpi_partial(rows).withColumns({name: F.lit(n).cast("long") for name, n in counts.items()})
        base = _before(_read_or_none(spark, f"{state_dir}/totals"), batch_id)
        totals = partial if base is None else base.unionByName(partial).agg(
            *[F.sum(c).alias(c) for c in PARTIAL_SUMS])
        _write_batch(totals, f"{state_dir}/totals", batch_id)
        rows.unpersist()
        current = spark.read.parquet(f"{state_dir}/totals").where(F.col("batch_id") == batch_id)
        _publish(_kpi_snapshot(current), state_dir, batch_id)
    return handle


def run_live_kpis(spark: SparkSession, source: str, state_root: str, filters: dict | None = None,
                  once: bool = True, trigger: str = REFRESH):
    """Start (or resume) the live KPI stream; returns (query, state folder)."""
    filters = filters or {}
    state = state_dir_for(state_root, source, filters)
    return start_stream(spark, source, state, kpi_batch_handler(state, filters), once, trigger), state


BREAKDOWN_DIMENSIONS = ["category", "region", "month", "item"]


def breakdown_partial(rows: DataFrame) -> DataFrame:
    month = F.date_format(day_first_date("order_date"), "yyyy-MM")
    pairs = F.array(F.struct(F.lit("category").alias("dimension"), F.col("category").alias("label")),
                    F.struct(F.lit("region").alias("dimension"), F.col("region").alias("label")),
                    F.struct(F.lit("month").alias("dimension"), month.alias("label")),
                    F.struct(F.lit("item").alias("dimension"), F.col("product_name").alias("label")))
    return (rows.select(F.explode(pairs).alias("d"), "sales").select("d.*", "sales")
            .where(F.col("label").isNotNull()).groupBy("dimension", "label")
            .agg(*_split_sum("sales", "sales")))


def _breakdown_snapshot(totals: DataFrame, top: int = 5) -> DataFrame:
    totals = totals.select("dimension", "label", _total("sales").alias("sales"))
    return keep_top(totals, "item", "sales", top).select(
        F.when(F.col("dimension") == "item", "top_items").otherwise(F.col("dimension"))
        .alias("dimension"), "label", "sales", "rank")


def breakdown_batch_handler(state_dir: str, filters: dict):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _is_published(spark, state_dir, batch_id):
            return
        partial = breakdown_partial(filter_dashboard(nan_to_null_columns(batch), **filters))
        base = _before(_read_or_none(spark, f"{state_dir}/totals"), batch_id)
        totals = partial if base is None else base.unionByName(partial).groupBy("dimension", "label").agg(
            F.sum("sales").cast(SUM_DECIMAL).alias("sales"), F.sum("sales_rest").alias("sales_rest"))
        _write_batch(totals, f"{state_dir}/totals", batch_id)
        written = _read_or_none(spark, f"{state_dir}/totals")
        current = totals if written is None else written.where(F.col("batch_id") == batch_id).drop("batch_id")
        _publish(_breakdown_snapshot(current), state_dir, batch_id)
    return handle


def run_live_breakdowns(spark: SparkSession, source: str, state_root: str, filters: dict | None = None,
                        once: bool = True, trigger: str = REFRESH):
    filters = filters or {}
    state = state_dir_for(state_root, source, filters)
    return start_stream(spark, source, state, breakdown_batch_handler(state, filters), once, trigger), state
