"""Spark session and storage-location helpers.

Jobs never pick machine-local folders on their own: results and lineage cuts go
under ``spark.checkpoint.dir`` (a shared folder on a cluster) unless the caller
passes an explicit output folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.storelens.outputDir"


def build_session(app_name: str = "storelens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named in the session."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``spark.storelens.outputDir`` or a folder under the checkpoint dir."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/storelens-output"


def job_output_dir(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"
