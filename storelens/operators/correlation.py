"""Pearson correlations between numeric columns and a least-squares line.

All pairs come from one aggregate of co-moment sums (``regr_sxx``, ``regr_syy``,
``regr_sxy``), each over the rows where both columns are present, so the whole
matrix costs a single scan whatever the row count.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import numeric_columns


def _pair_aggregates(cols: list[str]) -> tuple[list, list]:
    """Co-moment aggregates for every unordered pair (diagonal included) and the structs that read them."""
    pairs = list(combinations_with_replacement(range(len(cols)), 2))
    aggs, rows = [], []
    for i, j in pairs:
        a, b = F.col(f"`{cols[i]}`").cast("double"), F.col(f"`{cols[j]}`").cast("double")
        # regr_* take (y, x) and skip rows where either side is NULL.
        aggs += [F.regr_count(b, a).alias(f"n_{i}_{j}"), F.regr_sxx(b, a).alias(f"xx_{i}_{j}"),
                 F.regr_syy(b, a).alias(f"yy_{i}_{j}"), F.regr_sxy(b, a).alias(f"xy_{i}_{j}")]
        n, xx, yy, xy = (F.col(f"n_{i}_{j}"), F.col(f"xx_{i}_{j}"), F.col(f"yy_{i}_{j}"),
                         F.col(f"xy_{i}_{j}"))
        ok = (n >= 2) & (xx > 0) & (yy > 0)
        r = F.when(ok, F.lit(1.0) if i == j else
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(xy, F.sqrt(xx * yy)))))
        rows.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                             F.lit(i).alias("pos_a"), F.lit(j).alias("pos_b"),
                             r.alias("r"), n.cast("long").alias("n")))
    return aggs, rows


def _pair_stats(df: DataFrame, cols: list[str], extra: dict | None = None):
    """Without ``extra``: a DataFrame of (col_a, col_b, pos_a, pos_b, r, n), diagonal included.
    With ``extra``: one collected row holding the ``pairs`` array and the extra aggregates."""
    aggs, rows = _pair_aggregates(cols)
    if extra is None:
        return df.agg(*aggs).select(F.inline(F.array(*rows)))
    wide = df.agg(*aggs, *[a.alias(k) for k, a in extra.items()])
    return wide.select(F.array(*rows).alias("pairs"), *extra.keys()).first()


def pair_summary(df: DataFrame, extra: dict | None = None) -> tuple[list[dict], dict]:
    """Off-diagonal pairs (col_a, col_b, pos_a, pos_b, r, n) and extra aggregates, from one pass.

    The pair list is bounded by the square of the number of numeric columns, so it is
    returned as plain rows for callers that rank or pick from it.
    """
    extra = extra or {}
    cols = numeric_columns(df)
    if len(cols) < 2:
        row = df.agg(*[a.alias(k) for k, a in extra.items()]).first() if extra else None
        return [], ({k: row[k] for k in extra} if row else {})
    stats = _pair_stats(df, cols, extra)
    pairs = [p.asDict() for p in stats["pairs"] if p["pos_a"] < p["pos_b"]]
    return pairs, {k: stats[k] for k in extra}


def strongest_pair(pairs: list[dict]) -> dict | None:
    """The pair with the largest absolute r above 0, ties to the earlier columns."""
    usable = [p for p in pairs if p["r"] is not None and abs(p["r"]) > 0]
    return min(usable, key=lambda p: (-abs(p["r"]), p["pos_a"], p["pos_b"])) if usable else None


def first_top_pair(pairs: list[dict], threshold: float = 0.3) -> dict | None:
    """The first pair of top_correlations (absolute r above the threshold), r rounded to 3 places."""
    usable = [p for p in pairs if p["r"] is not None and abs(p["r"]) > threshold]
    if not usable:
        return None
    best = min(usable, key=lambda p: (-abs(p["r"]), p["pos_a"], p["pos_b"]))
    return {**best, "r": round(best["r"], 3)}


def correlation_matrix(df: DataFrame, max_columns: int = 8) -> DataFrame:
    cols = numeric_columns(df)[:max_columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, r double, n bigint")
    upper = _pair_stats(df, cols)
    lower = upper.where(F.col("pos_a") != F.col("pos_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r", "n")
    return upper.select("col_a", "col_b", "r", "n").unionByName(lower)


def _off_diagonal(df: DataFrame) -> DataFrame:
    cols = numeric_columns(df)
    if len(cols) < 2:
        return df.sparkSession.createDataFrame(
            [], "col_a string, col_b string, pos_a int, pos_b int, r double, n bigint")
    return _pair_stats(df, cols).where(F.col("pos_a") < F.col("pos_b"))


def top_correlations(df: DataFrame, threshold: float = 0.3, top: int = 10) -> DataFrame:
    pairs = _off_diagonal(df).where(F.abs("r") > threshold)
    order = [F.abs("r").desc(), F.col("pos_a"), F.col("pos_b")]
    best = pairs.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "col_a", "col_b", F.bround("r", 3).alias("r"))


def strongest_correlation(df: DataFrame) -> DataFrame:
    pairs = _off_diagonal(df).where(F.col("r").isNotNull() & (F.abs("r") > 0))
    return (pairs.orderBy(F.abs("r").desc(), "pos_a", "pos_b").limit(1)
            .select("col_a", "col_b", F.abs("r").alias("abs_r")))


def linear_fit(df: DataFrame, x: str = "sales", y: str = "profit") -> DataFrame:
    """OLS of y on x with a one-sample-deviation residual band, from co-moment sums."""
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.agg(F.regr_count(yc, xc).alias("n"), F.regr_slope(yc, xc).alias("slope"),
                 F.regr_intercept(yc, xc).alias("intercept"), F.regr_sxx(yc, xc).alias("sxx"),
                 F.regr_syy(yc, xc).alias("syy"), F.regr_sxy(yc, xc).alias("sxy"),
                 F.min(F.when(yc.isNotNull(), xc)).alias("x_min"),
                 F.max(F.when(yc.isNotNull(), xc)).alias("x_max"))
    ss_res = F.greatest(F.lit(0.0), F.col("syy") - F.try_divide(F.col("sxy") * F.col("sxy"), F.col("sxx")))
    band = F.when(F.col("n") >= 2, F.sqrt(F.try_divide(ss_res, F.col("n") - 1.0)))
    return agg.select(F.col("n").cast("long").alias("n"), "slope", "intercept", band.alias("band"),
                      "x_min", "x_max")
