"""Monthly sales forecasting: decomposition, least-squares line, exponential smoothing.

Input is a monthly series ``(keys..., period, y)`` built by one aggregate over order
lines. Every model is computed per series key with windows and higher-order array
functions, so many series (one per category, store or dataset) forecast in one job,
and no series is collected to the driver. ``t`` counts observed months from 0: gaps
close up, while forecast periods follow the calendar from the last observed month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON = 6
SES_ALPHA = 0.3
GROWTH_TARGET_PCT = 10.0
Z95 = 1.96


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys)


def indexed(series: DataFrame, keys: list[str]) -> DataFrame:
    """Adds t (0-based observed-month index), n (months in the series) and the month number."""
    w = _w(keys).orderBy("period")
    return series.select(*keys, "period", F.col("y").cast("double").alias("y"),
                         (F.row_number().over(w) - 1).cast("int").alias("t"),
                         F.count(F.lit(1)).over(_w(keys)).cast("int").alias("n"),
                         F.month("period").alias("month"))


def decomposition(series: DataFrame, keys: list[str], min_months: int = 4) -> DataFrame:
    """Centred moving-average trend and detrended values; series shorter than ``min_months`` drop."""
    s = indexed(series, keys).where(F.col("n") >= min_months)
    width = F.least(F.lit(12), F.greatest(F.lit(3), F.floor(F.col("n") / 2)))
    back, fwd = F.floor(width / 2), F.floor((width - 1) / 2)
    # The widest window (12) reaches 6 rows back and 5 forward; narrower ones filter that frame.
    frame = F.collect_list(F.struct("t", "y")).over(_w(keys).orderBy("t").rowsBetween(-6, 5))
    s = s.withColumn("_frame", frame).withColumn("_back", back).withColumn("_fwd", fwd)
    inside = F.filter("_frame", lambda x: (x["t"] >= F.col("t") - F.col("_back"))
                      & (x["t"] <= F.col("t") + F.col("_fwd")))
    mean = F.aggregate(inside, F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("c")),
                       lambda acc, x: F.struct((acc["s"] + x["y"]).alias("s"), (acc["c"] + 1).alias("c")),
                       lambda acc: acc["s"] / acc["c"])
    return s.select(*keys, "period", "t", "n", "month", "y", mean.alias("trend")).withColumn(
        "detrended", F.col("y") - F.col("trend"))


def seasonal_indices(series: DataFrame, keys: list[str]) -> DataFrame:
    """Twelve additive monthly indices per series (no rows for series under four months)."""
    d = decomposition(series, keys)
    raw = d.groupBy(*keys, "month").agg(F.avg("detrended").alias("raw"))
    spine = d.select(*keys).distinct().select(*keys, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    full = spine.join(raw, keys + ["month"], "left").withColumn("raw", F.coalesce("raw", F.lit(0.0)))
    return full.select(*keys, "month", "raw",
                       (F.col("raw") - F.avg("raw").over(_w(keys))).alias("seasonal_index"))


def growth_summary(series: DataFrame, keys: list[str]) -> DataFrame:
    s = indexed(series, keys).where(F.col("n") >= 4)
    prev = F.lag("y").over(_w(keys).orderBy("t"))
    g = s.withColumn("g", F.when(prev != 0, (F.col("y") - prev) / prev))
    growth = g.groupBy(*keys).agg(F.first("n").alias("n_months"), F.avg("g").alias("avg_growth"))
    idx = seasonal_indices(series, keys)
    peaks = idx.groupBy(*keys).agg(
        F.min(F.struct((-F.col("seasonal_index")).alias("k"), F.col("month").alias("m"))).alias("peak"),
        F.min(F.struct(F.col("seasonal_index").alias("k"), F.col("month").alias("m"))).alias("trough"))
    avg = F.coalesce("avg_growth", F.lit(0.0))
    direction = F.when(avg > 0.02, "upward").when(avg < -0.02, "downward").otherwise("stable")
    return growth.join(peaks, keys, "inner").select(
        *keys, F.col("n_months").cast("int"), avg.alias("avg_growth"), direction.alias("direction"),
        F.col("peak.m").cast("int").alias("peak_month"), F.col("trough.m").cast("int").alias("trough_month"))


def line_fit(series: DataFrame, keys: list[str], min_months: int = 3) -> DataFrame:
    """Per series: OLS intercept a and slope b of y on t, residual sums, mean and last month."""
    s = indexed(series, keys).where(F.col("n") >= min_months)
    w = _w(keys)
    s = (s.withColumn("a", F.regr_intercept("y", "t").over(w))
         .withColumn("b", F.regr_slope("y", "t").over(w))
         .withColumn("ybar", F.avg("y").over(w)))
    resid = F.col("y") - (F.col("a") + F.col("b") * F.col("t"))
    return s.groupBy(*keys).agg(
        F.first("n").alias("n"), F.first("a").alias("a"), F.first("b").alias("b"),
        F.first("ybar").alias("ybar"), F.sum(resid * resid).alias("ss_res"),
        F.sum((F.col("y") - F.col("ybar")) ** 2).alias("ss_tot"), F.max("period").alias("last_period"))


def _horizon(df: DataFrame, horizon: int) -> DataFrame:
    return df.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn(
        "period", F.add_months("last_period", F.col("h")))


def _with_season(df: DataFrame, series: DataFrame, keys: list[str]) -> DataFrame:
    idx = seasonal_indices(series, keys).select(*keys, "month", "seasonal_index")
    d = df.withColumn("month", F.month("period"))
    return d.join(idx, keys + ["month"], "left").withColumn(
        "s", F.coalesce("seasonal_index", F.lit(0.0)))


def linear_forecast(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    fit = line_fit(series, keys)
    rmse = F.sqrt(F.col("ss_res") / F.col("n"))
    r2 = F.when(F.col("ss_tot") > 0, F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")).otherwise(F.lit(0.0))
    f = _with_season(_horizon(fit.withColumn("rmse", rmse).withColumn("r2", r2), horizon), series, keys)
    raw = F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("h")) + F.col("s"))
    margin = Z95 * F.col("rmse") * F.sqrt(1 + F.col("h") / F.col("n"))
    return f.select(*keys, F.col("h").cast("int"), "period", F.bround(raw, 2).alias("forecast"),
                    F.bround(F.greatest(F.lit(0.0), raw - margin), 2).alias("lower"),
                    F.bround(raw + margin, 2).alias("upper"), F.bround("s", 2).alias("seasonal_adj"),
                    F.col("b").alias("slope"), F.col("a").alias("intercept"), "rmse", "r2")


def _smooth(a: Column):
    """Fold step computing the smoothed level and error sums over a sorted array of y."""

    def step(acc, y):
        level = a * y + (F.lit(1.0) - a) * acc["level"]
        err = y - level
        return F.struct(level.alias("level"), (acc["abs"] + F.abs(err)).alias("abs"),
                        (acc["sq"] + err * err).alias("sq"))
    return step


def smoothing(series: DataFrame, keys: list[str], alpha: float = SES_ALPHA, min_months: int = 2,
              alpha_col: str | None = None) -> DataFrame:
    """Per series: last level L and mae, rmse of y_t - L_t (L_0 = y_0), by a fold over the months.

    ``alpha_col`` names a per-series smoothing constant carried on the series rows.
    """
    s = series.where(F.col("y").isNotNull())
    aggs = [F.array_sort(F.collect_list(F.struct("period", F.col("y").cast("double").alias("y")))).alias("ys"),
            F.max("period").alias("last_period")]
    if alpha_col:
        aggs.append(F.first(alpha_col).alias("_alpha"))
    per = s.groupBy(*keys).agg(*aggs)
    per = per.withColumn("n", F.size("ys")).where(F.col("n") >= min_months)
    a = F.col("_alpha") if alpha_col else F.lit(alpha)
    ys = F.transform("ys", lambda x: x["y"])
    init = F.struct(F.element_at(ys, 1).alias("level"), F.lit(0.0).alias("abs"), F.lit(0.0).alias("sq"))
    folded = F.aggregate(F.slice(ys, 2, 1 << 30), init, _smooth(a))
    return per.withColumn("_f", folded).select(
        *keys, "last_period", "n", F.col("_f.level").alias("level"),
        (F.col("_f.abs") / F.col("n")).alias("mae"), F.sqrt(F.col("_f.sq") / F.col("n")).alias("rmse"))


def ses_forecast(series: DataFrame, keys: list[str], alpha: float = SES_ALPHA,
                 horizon: int = HORIZON) -> DataFrame:
    sm = smoothing(series, keys, alpha)
    f = _with_season(_horizon(sm, horizon), series, keys)
    raw = F.greatest(F.lit(0.0), F.col("level") + F.col("s"))
    margin = Z95 * F.col("rmse") * F.sqrt(F.col("h").cast("double"))
    return f.select(*keys, F.col("h").cast("int"), "period", F.bround(raw, 2).alias("forecast"),
                    F.bround(F.greatest(F.lit(0.0), raw - margin), 2).alias("lower"),
                    F.bround(raw + margin, 2).alias("upper"), "level", "mae", "rmse")


def group_forecast(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    """Plain linear forecast per series key, from each series' own last month."""
    f = _horizon(line_fit(series, keys), horizon)
    raw = F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("h")))
    return f.select(*keys, F.col("h").cast("int"), "period", F.bround(raw, 2).alias("forecast"))


def recent_mean(series: DataFrame, keys: list[str], months: int, name: str) -> DataFrame:
    w = _w(keys).orderBy(F.col("period").desc())
    return (series.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= months)
            .groupBy(*keys).agg(F.avg("y").alias(name)))


def target_alerts(series: DataFrame, keys: list[str], growth_pct: float = GROWTH_TARGET_PCT,
                  horizon: int = HORIZON) -> DataFrame:
    lf = linear_forecast(series, keys, horizon)
    tgt = recent_mean(series, keys, 3, "m3").select(
        *keys, F.bround(F.col("m3") * (1 + growth_pct / 100.0), 2).alias("target"))
    j = lf.join(tgt, keys, "inner")
    gap = F.when(F.col("target") > 0, F.bround((F.col("forecast") - F.col("target")) / F.col("target") * 100.0, 2)
                 ).otherwise(F.lit(0.0))
    status = F.when(F.col("gap_pct") >= 5, "on_track").when(F.col("gap_pct") >= -5, "warning").otherwise("alert")
    return j.withColumn("gap_pct", gap).select(*keys, "h", "period", "forecast", "target", "gap_pct",
                                               status.alias("status"))


def forecast_comparison(series: DataFrame, keys: list[str], horizon: int = HORIZON) -> DataFrame:
    lf = linear_forecast(series, keys, horizon).select(*keys, "h", "period", F.col("forecast").alias("linear"))
    sf = ses_forecast(series, keys, horizon=horizon).select(*keys, "h", F.col("period").alias("p2"),
                                                             F.col("forecast").alias("ses"))
    j = lf.join(sf, keys + ["h"], "full_outer")
    lin, ses = F.col("linear"), F.col("ses")
    combined = (F.when(lin.isNull() | (lin == 0), ses).when(ses.isNull() | (ses == 0), lin)
                .otherwise((lin + ses) / 2))
    w = _w(keys)
    peak = F.min(F.struct((-lin).alias("k"), F.col("period").alias("p"))).over(w)
    return j.select(*keys, "h", F.coalesce("period", "p2").alias("period"), "linear", "ses",
                    combined.alias("combined"), F.sum(lin).over(w).alias("linear_total"),
                    F.when(F.max(lin.isNotNull().cast("int")).over(w) == 1, peak["p"]).alias("peak_period"))


def ensemble_forecast(series: DataFrame, keys: list[str], growth_pct: float = GROWTH_TARGET_PCT,
                      horizon: int = HORIZON) -> DataFrame:
    """Weighted line and smoothed level with growth and monthly factors (see module notes)."""
    fit = line_fit(series, keys)
    r2 = F.when(F.col("ss_tot") > 0, F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), F.lit(1.0) - F.col("ss_res") / F.col("ss_tot")))).otherwise(F.lit(0.0))
    s = indexed(series, keys)
    prev = F.lag("y").over(_w(keys).orderBy("t"))
    changes = s.withColumn("g", F.when(prev != 0, (F.col("y") - prev) / prev))
    vol = changes.groupBy(*keys).agg(F.stddev_samp("g").alias("vol"))
    alpha = (F.when(F.col("vol") > 0.25, F.lit(0.45)).when(F.col("vol") > 0.15, F.lit(0.35))
             .otherwise(F.lit(0.25)))
    sm_in = series.join(vol, keys, "left").withColumn("_alpha", alpha)
    sm = smoothing(sm_in, keys, min_months=1, alpha_col="_alpha")
    last6 = recent_mean(series, keys, 6, "m6")
    month_mean = s.groupBy(*keys, "month").agg(F.avg("y").alias("mm"))
    base = fit.select(*keys, "n", "a", "b", "ybar", "ss_res", "last_period", r2.alias("r2"))
    base = base.join(sm.select(*keys, F.col("level").alias("L")), keys, "inner")
    base = base.join(last6, keys, "inner")
    f = _horizon(base, horizon).withColumn("month", F.month("period"))
    f = f.join(month_mean, keys + ["month"], "left")
    factor = F.when((F.col("n") >= 12) & (F.col("ybar") > 0) & F.col("mm").isNotNull(),
                    F.col("mm") / F.col("ybar")).otherwise(F.lit(1.0))
    weight = 0.55 + 0.35 * F.col("r2")
    blend = (weight * F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.col("n") - 1 + F.col("h")))
             + (1 - weight) * F.greatest(F.lit(0.0), F.col("L") + 0.35 * F.col("b") * F.col("h")))
    growth = F.pow(F.lit(1.0 + growth_pct / 100.0 / horizon), F.col("h"))
    pred = F.bround(blend * growth * factor, 2)
    sigma0 = F.sqrt(F.col("ss_res") / F.col("n"))
    tol = 1e-9 * F.greatest(F.lit(1.0), F.abs("ybar"))
    sigma = F.when(sigma0 > tol, sigma0).otherwise(F.greatest(F.lit(1.0), 0.08 * F.col("m6")))
    spread = sigma * (1 + 0.03 * (F.col("h") - 1))
    f = f.withColumn("forecast", pred)
    return f.select(*keys, F.col("h").cast("int"), "period", "forecast",
                    F.bround(F.greatest(F.lit(0.0), F.col("forecast") - spread), 2).alias("lower"),
                    F.bround(F.greatest(F.lit(0.0), F.col("forecast") + spread), 2).alias("upper"))


def horizon_target(series: DataFrame, ensemble_series: DataFrame, keys: list[str],
                   growth_pct: float = GROWTH_TARGET_PCT, horizon: int = HORIZON) -> DataFrame:
    lin = linear_forecast(series, keys, horizon).select(*keys, "h", "forecast")
    lin_base = series.groupBy(*keys).agg(F.avg("y").alias("baseline"))
    ens = ensemble_forecast(ensemble_series, keys, growth_pct, horizon).select(*keys, "h", "forecast")
    ens_base = recent_mean(ensemble_series, keys, 6, "baseline")

    def one(engine, fc, base):
        j = fc.join(base, keys, "inner")
        w = _w(keys)
        change = F.when(F.col("baseline") == 0, F.lit(0.0)).otherwise(
            F.bround((F.col("forecast") - F.col("baseline")) / F.col("baseline") * 100.0, 1))
        projected = F.sum("forecast").over(w)
        target = F.col("baseline") * (1 + growth_pct / 100.0) * horizon
        return j.select(F.lit(engine).alias("engine"), *keys, F.col("h").cast("int"), "forecast", "baseline",
                        change.alias("change_pct"), projected.alias("projected"), target.alias("target"),
                        (projected >= target).alias("on_track"))
    return one("linear", lin, lin_base).unionByName(one("ensemble", ens, ens_base))
