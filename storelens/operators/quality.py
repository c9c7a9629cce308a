"""Data-quality checks: duplicates, missing values, outliers, text issues, score and warnings.

Row-level work (duplicate groups, fence counts, value counts) runs as Spark aggregates.
Per-column results are bounded by the number of columns, so the score and the ordered
warning list are assembled from those small summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.numeric import is_missing, numeric_columns, pct, string_columns
from storelens.functions.quantiles import long_numeric, quantile_table
from storelens.operators.profiling import extra_copies, repeated_rows, text_value_stats, value_counts

# Reference SQL for duplicate_summary (exact copies; NULLs compare equal).
DUPLICATE_SUMMARY_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM order_lines GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows,
       CASE WHEN coalesce(sum(n), 0) = 0 THEN 0.0
            ELSE round_even(coalesce(sum(n - 1), 0) * 100.0 / sum(n), 2) END AS duplicate_pct
FROM g
"""

# Reference SQL for missing_report (NULL, and NaN in floating columns, are missing).
MISSING_REPORT_SQL = """
WITH c AS (
  UNPIVOT (SELECT
      count(*) FILTER (WHERE row_id IS NULL) AS row_id, count(*) FILTER (WHERE order_id IS NULL) AS order_id,
      count(*) FILTER (WHERE order_date IS NULL) AS order_date, count(*) FILTER (WHERE ship_date IS NULL) AS ship_date,
      count(*) FILTER (WHERE ship_mode IS NULL) AS ship_mode, count(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
      count(*) FILTER (WHERE customer_name IS NULL) AS customer_name, count(*) FILTER (WHERE segment IS NULL) AS segment,
      count(*) FILTER (WHERE country IS NULL) AS country, count(*) FILTER (WHERE city IS NULL) AS city,
      count(*) FILTER (WHERE state IS NULL) AS state, count(*) FILTER (WHERE postal_code IS NULL) AS postal_code,
      count(*) FILTER (WHERE region IS NULL) AS region, count(*) FILTER (WHERE product_id IS NULL) AS product_id,
      count(*) FILTER (WHERE category IS NULL) AS category, count(*) FILTER (WHERE sub_category IS NULL) AS sub_category,
      count(*) FILTER (WHERE product_name IS NULL) AS product_name,
      count(*) FILTER (WHERE sales IS NULL OR isnan(sales)) AS sales,
      count(*) FILTER (WHERE quantity IS NULL) AS quantity,
      count(*) FILTER (WHERE discount IS NULL OR isnan(discount)) AS discount,
      count(*) FILTER (WHERE profit IS NULL OR isnan(profit)) AS profit,
      count(*) FILTER (WHERE loaded_at IS NULL) AS loaded_at
    FROM order_lines) ON COLUMNS(*) INTO NAME column_name VALUE missing_count),
n AS (SELECT count(*) AS rows FROM order_lines),
p AS (SELECT column_name, missing_count, round_even(missing_count * 100.0 / rows, 2) AS missing_pct FROM c, n
      WHERE missing_count > 0)
SELECT column_name, missing_count, missing_pct,
       CASE WHEN missing_pct <= 0 THEN 'None' WHEN missing_pct <= 5 THEN 'Low' WHEN missing_pct <= 20 THEN 'Moderate'
            WHEN missing_pct <= 50 THEN 'High' ELSE 'Critical' END AS severity
FROM p
"""

# Missing-percentage severity bands: (upper bound inclusive, label); above the last: Critical.
SEVERITY_BANDS = [(0.0, "None"), (5.0, "Low"), (20.0, "Moderate"), (50.0, "High")]

# Quality grades: (lowest score, grade), checked from the top.
GRADES = [(85.0, "Excellent"), (70.0, "Good"), (50.0, "Fair"), (30.0, "Poor")]

ISSUE_ORDER = ["mixed_types", "dates_as_text", "whitespace_padding", "inconsistent_casing",
               "near_constant"]



def duplicate_summary(df: DataFrame) -> DataFrame:
    g = df.agg(F.count(F.lit(1)).alias("n_rows")).crossJoin(extra_copies(df))
    return g.select("n_rows", "duplicate_rows",
                    pct(F.col("duplicate_rows").cast("double"), F.col("n_rows").cast("double"), 2)
                    .alias("duplicate_pct"))


def duplicate_rows(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every occurrence of every repeated row, with its number of copies.

    Repeated rows are found first and joined back null-safely;
    adaptive execution splits a hot group of copies across tasks in that join.
    """
    keep = keep or df.columns
    reps = repeated_rows(df).alias("r")
    rows = df.alias("l")
    cond = [F.col(f"l.`{c}`").eqNullSafe(F.col(f"r.`{c}`")) for c in df.columns]
    joined = rows.join(reps, cond, "inner")
    return joined.select(*[F.col(f"l.`{c}`").alias(c) for c in keep],
                         F.col("r._n").cast("long").alias("n_copies"))


def missing_report(df: DataFrame) -> DataFrame:
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("__rows"),
                  *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)])
    rows = wide.select("__rows", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(f"m{i}").alias("missing_count"))
        for i, c in enumerate(cols)])))
    p = pct(F.col("missing_count").cast("double"), F.col("__rows").cast("double"), 2)
    sev = F.lit("Critical")
    for bound, label in reversed(SEVERITY_BANDS):
        sev = F.when(F.col("missing_pct") <= bound, F.lit(label)).otherwise(sev)
    return (rows.where(F.col("missing_count") > 0).withColumn("missing_pct", p)
            .select("column_name", "missing_count", "missing_pct", sev.alias("severity")))


def fences(df: DataFrame, columns: list[str] | None = None, k: float = 1.5) -> DataFrame:
    """Exact quartiles and IQR fences per numeric column (one small row per column)."""
    cols = columns if columns is not None else numeric_columns(df)
    q = quantile_table(df, cols, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    return q.select("column_name", "n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
                    (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
                    (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_fence"))


def _fence_counts(df: DataFrame, f: DataFrame, cols: list[str]) -> DataFrame:
    long = long_numeric(df, cols)
    # Fences hold one row per numeric column: a bounded broadcast.
    j = long.join(F.broadcast(f), "column_name")
    out = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return j.groupBy("column_name").agg(
        F.count_if(out).alias("outlier_count"),
        F.min(F.when(F.col("value") >= F.col("lower_fence"), F.col("value"))).alias("whisker_low"),
        F.max(F.when(F.col("value") <= F.col("upper_fence"), F.col("value"))).alias("whisker_high"))


def outlier_table(df: DataFrame, columns: list[str] | None = None, n_rows: int | None = None) -> DataFrame:
    """Per numeric column: quartiles, fences, outlier count and share, and whiskers (unrounded)."""
    cols = columns if columns is not None else numeric_columns(df)
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    f = fences(df, cols)
    counts = _fence_counts(df, f, cols)
    # Shares are of all rows, missing values included; Parquet answers a count from metadata.
    n_rows = df.count() if n_rows is None else n_rows
    out = (names.join(f, "column_name", "left").join(counts, "column_name", "left")
           .withColumn("__rows", F.lit(n_rows)))
    return out.select("column_name", "position", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence",
                      F.coalesce("outlier_count", F.lit(0)).cast("long").alias("outlier_count"),
                      pct(F.coalesce("outlier_count", F.lit(0)).cast("double"),
                          F.col("__rows").cast("double"), 2).alias("outlier_pct"),
                      "whisker_low", "whisker_high")


def outlier_report(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    t = outlier_table(df, n_rows=n_rows)
    return t.select("column_name", *[F.bround(c, 4).alias(c) for c in
                                     ("q1", "q3", "iqr", "lower_fence", "upper_fence")],
                    "outlier_count", "outlier_pct")


def outlier_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    cols = numeric_columns(df)
    f = fences(df, cols)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("double").alias("value"))
                      for c in cols])
    long = (df.select(F.col(key), F.explode(pairs).alias("_p")).select(key, "_p.column_name", "_p.value")
            .where(F.col("value").isNotNull() & ~F.isnan("value")))
    j = long.join(F.broadcast(f.select("column_name", "lower_fence", "upper_fence")), "column_name")
    side = (F.when(F.col("value") < F.col("lower_fence"), "low")
            .when(F.col("value") > F.col("upper_fence"), "high"))
    return j.select(key, "column_name", "value", side.alias("side")).where(F.col("side").isNotNull())


def box_stats(df: DataFrame) -> DataFrame:
    t = outlier_table(df)
    return t.where(F.col("outlier_count") > 0).select("column_name", "q1", "median", "q3",
                                                      "whisker_low", "whisker_high")


def flag_high_anomalies(df: DataFrame, measure: str = "profit") -> DataFrame:
    f = fences(df, [measure]).select("upper_fence")
    upper = f.first()
    fence = upper["upper_fence"] if upper else None
    p = F.nanvl(F.col(measure), F.lit(None).cast("double"))
    label = (F.when(p.isNull(), F.lit(None).cast("string"))
             .when(F.lit(fence).isNotNull() & (p > F.lit(fence)), "Anomaly").otherwise("Normal"))
    return df.select("row_id", "sales", "profit", label.alias("label"))


def approx_outlier_report(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Fences from approximate quartiles (rank error at most n/accuracy), exact counts against them."""
    cols = numeric_columns(df)
    long = long_numeric(df, cols)
    q = long.groupBy("column_name").agg(
        F.percentile_approx("value", [0.25, 0.75], accuracy).alias("q"))
    f = q.select("column_name", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")).select(
        "column_name", "q1", "q3", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    j = long.join(F.broadcast(f), "column_name")
    out = (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    return j.groupBy("column_name", "q1", "q3", "lower_fence", "upper_fence").agg(
        F.count_if(out).alias("outlier_count"))


def text_inconsistencies(df: DataFrame, date_share: float = 0.7, constant_share: float = 0.95) -> DataFrame:
    """(column_name, issue, count, share) for each text issue that holds, over non-null values.

    Every check derives from one value-count table, so each distinct value is probed once.
    """
    text = string_columns(df)
    parts = []
    if text:
        st = text_value_stats(df, text)
        nn = F.col("nn")
        checks = [
            ("mixed_types", F.col("n_number"), (F.col("n_number") > 0) & (F.col("n_number") < nn)),
            ("dates_as_text", F.col("n_date"), (nn > 0) & (F.col("n_date") >= F.lit(date_share) * nn)),
            ("whitespace_padding", F.col("n_padded"), F.col("n_padded") > 0),
            ("inconsistent_casing", F.col("nd") - F.col("nl"), F.col("nd") > F.col("nl")),
        ]
        parts.append(st.select("column_name", F.inline(F.array(*[
            F.struct(F.lit(name).alias("issue"), cnt.cast("long").alias("count"), nn.alias("nn"), cond.alias("holds"))
            for name, cnt, cond in checks]))))
    others = [c for c in df.columns if c not in text]
    if others:
        const = value_counts(df, others).groupBy("column_name").agg(F.max("n").alias("top"), F.sum("n").alias("nn"))
        parts.append(const.select("column_name", F.lit("near_constant").alias("issue"),
                                  F.col("top").cast("long").alias("count"), "nn",
                                  (F.col("top") >= F.lit(constant_share) * F.col("nn")).alias("holds")))
    if text:
        parts.append(st.select("column_name", F.lit("near_constant").alias("issue"),
                               F.col("top").cast("long").alias("count"), "nn",
                               (F.col("top") >= F.lit(constant_share) * F.col("nn")).alias("holds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("holds")).select(
        "column_name", "issue", F.col("count").cast("long"),
        (F.col("count") / F.col("nn")).cast("double").alias("share"))


def _grade(score: float) -> str:
    for floor, grade in GRADES:
        if score >= floor:
            return grade
    return "Critical"


def quality_parts(df: DataFrame) -> dict:
    """Small per-column and table summaries every quality result is assembled from."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n_rows, dups = stats["n_rows"], extra_copies(df, stats["n_rows"]).first()["duplicate_rows"]
    missing = [(c, stats[f"m{i}"]) for i, c in enumerate(cols)]
    outliers = [r.asDict() for r in outlier_report(df, n_rows).collect()]
    pos = {c: i for i, c in enumerate(cols)}
    outliers.sort(key=lambda r: pos[r["column_name"]])
    issues = [r.asDict() for r in text_inconsistencies(df).collect()]
    issues.sort(key=lambda r: (pos[r["column_name"]], ISSUE_ORDER.index(r["issue"])))
    dup_pct = round(dups * 100.0 / n_rows, 2) if n_rows else 0.0
    return {"columns": cols, "n_rows": n_rows, "duplicate_rows": dups, "duplicate_pct": dup_pct,
            "missing": missing, "outliers": outliers, "issues": issues}


def score_from_parts(parts: dict) -> dict:
    n_rows, cols = parts["n_rows"], parts["columns"]
    cells = n_rows * len(cols)
    missing_cells = sum(m for _, m in parts["missing"])
    completeness = 30.0 * (1.0 - missing_cells / cells) if cells else 30.0
    uniqueness = 25.0 * (1.0 - parts["duplicate_pct"] / 100.0)
    consistency = 25.0 - min(25.0, 4.0 * len(parts["issues"]))
    outs = parts["outliers"]
    validity = (20.0 * (1.0 - (sum(o["outlier_pct"] for o in outs) / len(outs)) / 100.0)
                if outs else 20.0)
    score = round(completeness + uniqueness + consistency + validity, 1)
    return {"completeness": completeness, "uniqueness": uniqueness, "consistency": consistency,
            "validity": validity, "score": score, "grade": _grade(score)}


def warnings_from_parts(parts: dict, score: dict) -> list[tuple]:
    out = []
    if parts["duplicate_rows"] > 0:
        out.append(("Critical" if parts["duplicate_pct"] > 10 else "Warning", "duplicates", None))
    n_rows = parts["n_rows"]
    for c, m in parts["missing"]:
        if m <= 0:
            continue
        p = round(m * 100.0 / n_rows, 2)
        sev = "Critical" if p > 50 else "Warning" if p > 20 else "Notice" if p > 5 else None
        if sev:
            out.append((sev, "missing", c))
    for o in parts["outliers"]:
        sev = "Warning" if o["outlier_pct"] > 10 else "Notice" if o["outlier_pct"] > 2 else None
        if sev:
            out.append((sev, "outliers", o["column_name"]))
    for i in parts["issues"]:
        sev = "Warning" if i["issue"] in ("mixed_types", "dates_as_text") else "Notice"
        out.append((sev, i["issue"], i["column_name"]))
    if score["score"] < 50:
        out.append(("Critical", "low_score", None))
    return [(k + 1, s, r, c) for k, (s, r, c) in enumerate(out)]


def quality_score(df: DataFrame) -> DataFrame:
    s = score_from_parts(quality_parts(df))
    return df.sparkSession.createDataFrame(
        [(s["completeness"], s["uniqueness"], s["consistency"], s["validity"], s["score"], s["grade"])],
        "completeness double, uniqueness double, consistency double, validity double, score double, "
        "grade string")


def quality_warnings(df: DataFrame) -> DataFrame:
    parts = quality_parts(df)
    rows = warnings_from_parts(parts, score_from_parts(parts))
    return df.sparkSession.createDataFrame(
        rows, "position int, severity string, rule string, column_name string")


def quick_quality_score(df: DataFrame) -> DataFrame:
    parts = quality_parts(df)
    n_rows, cols = parts["n_rows"], parts["columns"]
    cells = n_rows * len(cols)
    missing_pct = sum(m for _, m in parts["missing"]) * 100.0 / cells if cells else 0.0
    dup_pct = parts["duplicate_rows"] * 100.0 / n_rows if n_rows else 0.0
    score = round(min(100.0, max(0.0, 100.0 - 1.5 * missing_pct - 2.0 * dup_pct)), 1)
    total = sum(o["outlier_count"] for o in parts["outliers"])
    return df.sparkSession.createDataFrame(
        [(missing_pct, dup_pct, score, total)],
        T.StructType([T.StructField("missing_pct", T.DoubleType()), T.StructField("duplicate_pct", T.DoubleType()),
                      T.StructField("score", T.DoubleType()), T.StructField("total_outliers", T.LongType())]))
