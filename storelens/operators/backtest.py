"""How well the sales forecasts would have done in the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.operators.forecast import indexed, linear_forecast, ses_forecast

MIN_HISTORY = 12


def forecast_backtest(series: DataFrame, key: str, min_history: int = MIN_HISTORY) -> DataFrame:
    """Errors of both forecast methods per series and horizon, over every month they could have been made in.

    `series` holds (key, period, y). Each month with at least `min_history` months up to it is a
    cut-off: the months up to there become a series of their own, so nothing later can influence
    its forecasts, and the series of all cut-offs are forecast in one job. Forecasts are scored in
    months that have sales to compare with.
    """
    months = indexed(series, [key])
    cut_offs = months.where(F.col("t") >= min_history - 1).select(key, F.col("period").alias("cut_off"))
    known = months.join(cut_offs, key).where(F.col("period") <= F.col("cut_off")).select(key, "cut_off", "period", "y")
    made = [method(known, [key, "cut_off"]).select(key, F.lit(name).alias("method"), "h", "period", "forecast", "lower", "upper")
            for name, method in (("linear", linear_forecast), ("ses", ses_forecast))]
    scored = made[0].unionByName(made[1]).join(months.select(key, "period", F.col("y").alias("actual")), [key, "period"])
    error = F.abs(F.col("forecast") - F.col("actual"))
    covered = F.col("actual").between(F.col("lower"), F.col("upper"))
    results = scored.groupBy(key, "method", "h").agg(
        F.count("*").alias("n_scored"), F.avg(error).alias("mae"),
        (F.avg(F.when(F.col("actual") != 0, error / F.abs("actual"))) * 100).alias("mape"),
        (F.avg(covered.cast("double")) * 100).alias("coverage_pct"))
    best = F.row_number().over(Window.partitionBy(key, "h").orderBy("mae", "method")) == 1
    return results.withColumn("is_best", best)
