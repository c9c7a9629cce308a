"""Monthly sales forecasting jobs over order lines.

The whole table is reduced to monthly sums once; models then run on that series.
The single overall series carries a constant key so every model step joins and
partitions by a series key, exactly as per-category forecasts do.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import forecast as fc
from storelens.operators.backtest import forecast_backtest as backtest
from storelens.operators.timeseries import monthly_series
from storelens.session import job_output_dir
from storelens.sources.tables import order_lines

KEY = ["series"]


def sales_series(lines: DataFrame) -> DataFrame:
    """The overall monthly sales series (observed months; NULL dates left out)."""
    return (monthly_series(lines).select(F.lit("all").alias("series"), "period",
                                         F.col("value").alias("y")))


def ensemble_series(lines: DataFrame) -> DataFrame:
    """Monthly sums over rows with both a date and a sales value."""
    return sales_series(lines.where(F.col("sales").isNotNull()))


def category_series(lines: DataFrame) -> DataFrame:
    s = monthly_series(lines.where(F.col("category").isNotNull()), by=["category"])
    return s.select("category", "period", F.col("value").alias("y"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_lines(spark, tables_dir)


def seasonal_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = fc.decomposition(sales_series(_lines(spark, tables_dir)), KEY)
    return d.select("period", "t", F.col("y").alias("sales"), "trend", "detrended")


def seasonal_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.seasonal_indices(sales_series(_lines(spark, tables_dir)), KEY).select(
        F.col("month").cast("int"), "raw", "seasonal_index")


def growth_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.growth_summary(sales_series(_lines(spark, tables_dir)), KEY).drop("series")


def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.linear_forecast(sales_series(_lines(spark, tables_dir)), KEY).drop("series")


def ses_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.ses_forecast(sales_series(_lines(spark, tables_dir)), KEY).drop("series")


def group_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.group_forecast(category_series(_lines(spark, tables_dir)), ["category"])


def target_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.target_alerts(sales_series(_lines(spark, tables_dir)), KEY).drop("series")


def forecast_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_comparison(sales_series(_lines(spark, tables_dir)), KEY).drop("series")


def ensemble_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.ensemble_forecast(ensemble_series(_lines(spark, tables_dir)), KEY).drop("series")


def horizon_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _lines(spark, tables_dir)
    return fc.horizon_target(sales_series(lines), ensemble_series(lines), KEY).drop("series")


def sales_forecast_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Run every forecast step on one monthly series, write each result table, return the comparison.

    The series is written once and read back, so every step reads a few hundred rows
    instead of re-aggregating the order lines. A rerun over the same input, or
    with the same run id, replaces its tables.
    """
    run = run_id or hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    out = f"{output_dir or job_output_dir(spark, 'sales_forecast')}/run={run}"
    lines = _lines(spark, tables_dir)
    sales_series(lines).write.mode("overwrite").parquet(f"{out}/series")
    category_series(lines).write.mode("overwrite").parquet(f"{out}/category_series")
    series = spark.read.parquet(f"{out}/series")
    categories = spark.read.parquet(f"{out}/category_series")
    tables = {
        "decomposition": fc.decomposition(series, KEY),
        "seasonal_indices": fc.seasonal_indices(series, KEY),
        "growth_summary": fc.growth_summary(series, KEY),
        "linear_forecast": fc.linear_forecast(series, KEY),
        "ses_forecast": fc.ses_forecast(series, KEY),
        "category_forecast": fc.group_forecast(categories, ["category"]),
        "target_alerts": fc.target_alerts(series, KEY),
        "comparison": fc.forecast_comparison(series, KEY),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/comparison").drop("series").orderBy("h")


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of both methods per horizon, over all sales (category NULL) and per category."""
    lines = _lines(spark, tables_dir)
    # A prefix keeps a category of any name apart from the overall series.
    named = category_series(lines).select(F.concat(F.lit("="), "category").alias("series"), "period", "y")
    results = backtest(sales_series(lines).unionByName(named), "series")
    category = F.when(F.col("series").startswith("="), F.expr("substring(series, 2)"))
    return results.select(category.alias("category"), *[c for c in results.columns if c != "series"])
