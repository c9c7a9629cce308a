"""Profiling, data-quality and cleaning jobs over the order-line table as exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import profiling, quality
from storelens.sources.tables import raw_order_lines


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_columns(raw_order_lines(spark, tables_dir))


def profile_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.profile_overview(raw_order_lines(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(raw_order_lines(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_values(raw_order_lines(spark, tables_dir))


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histograms(raw_order_lines(spark, tables_dir))


def missing_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_matrix(raw_order_lines(spark, tables_dir))


def schema_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.schema_digest(raw_order_lines(spark, tables_dir))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.infer_column_types(raw_order_lines(spark, tables_dir))


def duplicate_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_summary(raw_order_lines(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(raw_order_lines(spark, tables_dir),
                                  ["row_id", "order_id", "product_id", "sales", "profit", "loaded_at"])


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_report(raw_order_lines(spark, tables_dir))


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outlier_report(raw_order_lines(spark, tables_dir))


def outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.outlier_rows(raw_order_lines(spark, tables_dir))


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.box_stats(raw_order_lines(spark, tables_dir))


def flag_high_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_high_anomalies(raw_order_lines(spark, tables_dir))


def approx_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_outlier_report(raw_order_lines(spark, tables_dir))


def text_inconsistencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.text_inconsistencies(raw_order_lines(spark, tables_dir))


def quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_score(raw_order_lines(spark, tables_dir))


def quality_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_warnings(raw_order_lines(spark, tables_dir))


def quick_quality_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quick_quality_score(raw_order_lines(spark, tables_dir))
