"""Readers for the retail service's Parquet tables.

Every reader returns a lazy DataFrame, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever query is built on top.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.functions.numeric import nan_to_null_columns


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines exactly as exported, NaN kept."""
    return read_table(spark, tables_dir, "order_lines")


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with floating NaN read as missing, the rule shared by the analyses."""
    return nan_to_null_columns(raw_order_lines(spark, tables_dir))


def report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_runs")


def report_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "report_schedules")


def chat_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_turns")


def intent_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "intent_examples")


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def dataset_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dataset_columns")


def stream_source(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Path a file stream reads a table from: its folder, or a glob naming its single file.

    A file stream source needs a folder or a pattern; a table stored as one file is
    matched by a character-class glob on its own name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
