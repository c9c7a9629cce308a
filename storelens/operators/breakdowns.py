"""Grouped aggregates of order lines: breakdowns, shares, margins and brackets.

Each operator is one aggregate (one shuffle of partial sums); several dimensions are
served by exploding rows to (dimension, label) first. Windows only run over the
aggregated groups, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions.dates import day_first_date, month_start, whole_days
from storelens.functions.numeric import money_mean, money_sum, pct, safe_div, string_columns
from storelens.functions.roles import name_tokens
from storelens.operators.kpis import dimension_long, keep_top

BREAKDOWN_DIMENSIONS = ["category", "region", "sub_category", "segment"]

# Reference SQL for breakdown: sums per (dimension, stored label).
BREAKDOWN_SQL = """
WITH l AS (SELECT *, CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s,
                  CASE WHEN isnan(profit) THEN NULL ELSE profit END AS p FROM order_lines),
u AS (SELECT 'category' AS dimension, category AS label, s, p FROM l
      UNION ALL SELECT 'region', region, s, p FROM l
      UNION ALL SELECT 'sub_category', sub_category, s, p FROM l
      UNION ALL SELECT 'segment', segment, s, p FROM l)
SELECT dimension, label, coalesce(CAST(sum(CAST(s AS DECIMAL(24,6))) AS DOUBLE), 0) AS sales,
       coalesce(CAST(sum(CAST(p AS DECIMAL(24,6))) AS DOUBLE), 0) AS profit, count(*) AS n_rows
FROM u WHERE label IS NOT NULL GROUP BY dimension, label
"""

# Reference SQL for region_performance.
REGION_PERFORMANCE_SQL = """
WITH g AS (
  SELECT region,
         coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0) AS sales,
         coalesce(CAST(sum(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6))) AS DOUBLE), 0) AS profit
  FROM order_lines WHERE region IS NOT NULL GROUP BY region)
SELECT region, sales, profit, CASE WHEN sales > 0 THEN profit / sales * 100.0 ELSE 0.0 END AS margin_pct FROM g
"""

# Reference SQL for category_performance (rounded figures, shares of the rounded totals).
CATEGORY_PERFORMANCE_SQL = """
WITH l AS (SELECT category, CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s,
                  CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6)) AS p, quantity
           FROM order_lines WHERE category IS NOT NULL),
g AS (SELECT category, round_even(coalesce(CAST(sum(s) AS DOUBLE), 0), 2) AS total_sales,
             round_even(CAST(sum(s) AS DOUBLE) / count(s), 2) AS avg_sale, count(s) AS n_sales,
             round_even(coalesce(CAST(sum(p) AS DOUBLE), 0), 2) AS total_profit,
             round_even(CAST(sum(p) AS DOUBLE) / count(p), 2) AS avg_profit,
             CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
      FROM l GROUP BY category)
SELECT category, total_sales, avg_sale, n_sales,
       coalesce(round_even(total_sales * 100.0 / nullif(sum(total_sales) OVER (), 0), 2), 0.0) AS share_pct,
       total_profit, avg_profit, round_even(total_profit * 100.0 / nullif(total_sales, 0), 2) AS margin_pct,
       total_quantity
FROM g
"""

# Reference SQL for ship_mode_performance.
SHIP_MODE_PERFORMANCE_SQL = """
WITH l AS (SELECT ship_mode, date_diff('day', CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE),
                                      CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE)) AS d
           FROM order_lines WHERE ship_mode IS NOT NULL),
g AS (SELECT ship_mode, count(*) AS n_rows, CAST(sum(d) AS DOUBLE) / count(d) AS avg_d FROM l GROUP BY ship_mode)
SELECT ship_mode, n_rows, round_even(n_rows * 100.0 / sum(n_rows) OVER (), 1) AS share_pct,
       round_even(avg_d, 1) AS avg_delay_days
FROM g
"""

# Reference SQL for discount_brackets (right-closed brackets, all seven always present).
DISCOUNT_BRACKETS_SQL = """
WITH b(ordinal, bracket, lo, hi) AS (VALUES (1, 'No Discount', -0.01::DOUBLE, 0.0::DOUBLE),
       (2, '0-10%', 0.0::DOUBLE, 0.1::DOUBLE), (3, '10-20%', 0.1::DOUBLE, 0.2::DOUBLE),
       (4, '20-30%', 0.2::DOUBLE, 0.3::DOUBLE), (5, '30-40%', 0.3::DOUBLE, 0.4::DOUBLE),
       (6, '40-50%', 0.4::DOUBLE, 0.5::DOUBLE), (7, '50%+', 0.5::DOUBLE, 1.0::DOUBLE)),
l AS (SELECT CASE WHEN isnan(discount) THEN NULL ELSE discount END AS d,
             CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s,
             CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6)) AS p FROM order_lines),
g AS (SELECT b.ordinal, b.bracket, count(l.s) AS n_sales,
             round_even(coalesce(CAST(sum(l.s) AS DOUBLE), 0), 2) AS total_sales,
             round_even(CAST(sum(l.s) AS DOUBLE) / count(l.s), 2) AS avg_sales,
             round_even(coalesce(CAST(sum(l.p) AS DOUBLE), 0), 2) AS total_profit,
             round_even(CAST(sum(l.p) AS DOUBLE) / count(l.p), 2) AS avg_profit
      FROM b LEFT JOIN l ON l.d > b.lo AND l.d <= b.hi GROUP BY b.ordinal, b.bracket)
SELECT CAST(ordinal AS INTEGER) AS ordinal, bracket, n_sales, total_sales, avg_sales, total_profit, avg_profit,
       coalesce(round_even(total_profit * 100.0 / nullif(total_sales, 0), 1), 0.0) AS margin_pct
FROM g
"""

# Reference SQL for segment_performance.
SEGMENT_PERFORMANCE_SQL = """
WITH l AS (SELECT segment, order_id, customer_id,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s,
                  CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6)) AS p
           FROM order_lines WHERE segment IS NOT NULL)
SELECT segment, coalesce(CAST(sum(s) AS DOUBLE), 0) AS total_sales, CAST(sum(s) AS DOUBLE) / count(s) AS avg_sales,
       coalesce(CAST(sum(p) AS DOUBLE), 0) AS total_profit, CAST(sum(p) AS DOUBLE) / count(p) AS avg_profit,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers
FROM l GROUP BY segment
"""

# Reference SQL for share_of_total.
SHARE_OF_TOTAL_SQL = """
WITH u AS (SELECT 'category' AS dimension, category AS label, sales FROM order_lines
           UNION ALL SELECT 'region', region, sales FROM order_lines),
g AS (SELECT dimension, label,
             coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0) AS s
      FROM u WHERE label IS NOT NULL GROUP BY dimension, label)
SELECT dimension, label, round_even(s, 2) AS sales,
       coalesce(round_even(s * 100.0 / nullif(sum(s) OVER (PARTITION BY dimension), 0), 1), 0.0) AS share_pct
FROM g
"""


def breakdown(lines: DataFrame, dimensions: list[str] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    long = dimension_long(lines, {d: F.col(d) for d in dimensions}, ["sales", "profit"])
    return (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
            .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
                 F.count(F.lit(1)).alias("n_rows")))


def category_performance(lines: DataFrame) -> DataFrame:
    g = (lines.where(F.col("category").isNotNull()).groupBy("category")
         .agg(F.bround(money_sum("sales"), 2).alias("total_sales"),
              F.bround(money_mean("sales"), 2).alias("avg_sale"),
              F.count("sales").alias("n_sales"),
              F.bround(money_sum("profit"), 2).alias("total_profit"),
              F.bround(money_mean("profit"), 2).alias("avg_profit"),
              F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity")))
    # The window runs over one row per category, not over order lines.
    total = F.sum("total_sales").over(Window.partitionBy())
    return g.select(
        "category", "total_sales", "avg_sale", "n_sales",
        pct(F.col("total_sales"), total, 2).alias("share_pct"),
        "total_profit", "avg_profit",
        F.bround(safe_div(F.col("total_profit") * 100.0, F.col("total_sales")), 2).alias("margin_pct"),
        "total_quantity")


def segment_performance(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("segment").isNotNull()).groupBy("segment")
            .agg(money_sum("sales").alias("total_sales"), money_mean("sales").alias("avg_sales"),
                 money_sum("profit").alias("total_profit"), money_mean("profit").alias("avg_profit"),
                 F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("customer_id").alias("n_customers")))


def region_performance(lines: DataFrame) -> DataFrame:
    g = (lines.where(F.col("region").isNotNull()).groupBy("region")
         .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit")))
    return g.select("region", "sales", "profit",
                    F.when(F.col("sales") > 0, F.col("profit") / F.col("sales") * 100.0)
                    .otherwise(F.lit(0.0)).alias("margin_pct"))


# Margin bands: (dimension, good above, fair above); otherwise poor.
MARGIN_BANDS = {"category": (10.0, 0.0), "region": (12.0, 8.0)}

# Reference SQL for margin_by_group.
MARGIN_BY_GROUP_SQL = """
WITH u AS (SELECT 'category' AS dimension, category AS label, sales, profit FROM order_lines
           UNION ALL SELECT 'region', region, sales, profit FROM order_lines),
g AS (SELECT dimension, label,
             coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0) AS s,
             coalesce(CAST(sum(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6))) AS DOUBLE), 0) AS p
      FROM u WHERE label IS NOT NULL GROUP BY dimension, label),
m AS (SELECT dimension, label, round_even(p * 100.0 / nullif(s, 0), 1) AS margin_pct FROM g)
SELECT dimension, label, margin_pct,
       CASE WHEN margin_pct IS NULL THEN 'poor'
            WHEN dimension = 'category' AND margin_pct > 10 THEN 'good'
            WHEN dimension = 'category' AND margin_pct > 0 THEN 'fair'
            WHEN dimension = 'region' AND margin_pct > 12 THEN 'good'
            WHEN dimension = 'region' AND margin_pct > 8 THEN 'fair' ELSE 'poor' END AS band,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY margin_pct DESC NULLS LAST, label) AS INTEGER) AS rank
FROM m
"""


def margin_by_group(lines: DataFrame) -> DataFrame:
    long = dimension_long(lines, {"category": F.col("category"), "region": F.col("region")},
                          ["sales", "profit"])
    g = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
         .agg(money_sum("sales").alias("s"), money_sum("profit").alias("p")))
    m = F.col("margin_pct")
    band = F.lit("poor")
    for dim, (good, fair) in MARGIN_BANDS.items():
        band = F.when((F.col("dimension") == dim) & (m > good), "good").when(
            (F.col("dimension") == dim) & (m > fair), "fair").otherwise(band)
    g = g.select("dimension", "label",
                 F.bround(safe_div(F.col("p") * 100.0, F.col("s")), 1).alias("margin_pct"))
    w = Window.partitionBy("dimension").orderBy(F.col("margin_pct").desc_nulls_last(), "label")
    return g.select("dimension", "label", "margin_pct",
                    F.when(m.isNull(), "poor").otherwise(band).alias("band"),
                    F.row_number().over(w).cast("int").alias("rank"))


def ship_mode_performance(lines: DataFrame) -> DataFrame:
    delay = whole_days(day_first_date("order_date"), day_first_date("ship_date"))
    g = (lines.where(F.col("ship_mode").isNotNull()).groupBy("ship_mode")
         .agg(F.count(F.lit(1)).alias("n_rows"),
              F.try_divide(F.sum(delay).cast("double"), F.count(delay).cast("double")).alias("d")))
    total = F.sum("n_rows").over(Window.partitionBy())
    return g.select("ship_mode", "n_rows",
                    pct(F.col("n_rows").cast("double"), total.cast("double"), 1).alias("share_pct"),
                    F.bround("d", 1).alias("avg_delay_days"))


# Right-closed discount brackets: (ordinal, label, lower edge exclusive, upper edge inclusive).
DISCOUNT_BRACKETS = [
    (1, "No Discount", -0.01, 0.0),
    (2, "0-10%", 0.0, 0.1),
    (3, "10-20%", 0.1, 0.2),
    (4, "20-30%", 0.2, 0.3),
    (5, "30-40%", 0.3, 0.4),
    (6, "40-50%", 0.4, 0.5),
    (7, "50%+", 0.5, 1.0),
]


def discount_brackets(lines: DataFrame) -> DataFrame:
    spark: SparkSession = lines.sparkSession
    d = F.col("discount")
    ordinal = F.lit(None).cast("int")
    for o, _, lo, hi in reversed(DISCOUNT_BRACKETS):
        ordinal = F.when((d > lo) & (d <= hi), F.lit(o)).otherwise(ordinal)
    g = (lines.select(ordinal.alias("ordinal"), "sales", "profit")
         .where(F.col("ordinal").isNotNull()).groupBy("ordinal")
         .agg(F.count("sales").alias("n_sales"), money_sum("sales").alias("ts"),
              money_mean("sales").alias("avg_sales"), money_sum("profit").alias("tp"),
              money_mean("profit").alias("avg_profit")))
    bins = spark.createDataFrame([(o, b) for o, b, _, _ in DISCOUNT_BRACKETS],
                                 "ordinal int, bracket string")
    # Seven fixed brackets: broadcasting them is bounded by construction.
    j = F.broadcast(bins).join(g, "ordinal", "left")
    return j.select(
        "ordinal", "bracket", F.coalesce("n_sales", F.lit(0)).cast("long").alias("n_sales"),
        F.bround(F.coalesce("ts", F.lit(0.0)), 2).alias("total_sales"),
        F.bround("avg_sales", 2).alias("avg_sales"),
        F.bround(F.coalesce("tp", F.lit(0.0)), 2).alias("total_profit"),
        F.bround("avg_profit", 2).alias("avg_profit"),
        # The margin is taken from the sums as reported, rounded to cents.
        F.bround(safe_div(F.bround(F.coalesce("tp", F.lit(0.0)), 2) * 100.0,
                          F.bround(F.coalesce("ts", F.lit(0.0)), 2), 0.0), 1).alias("margin_pct"))


def share_of_total(lines: DataFrame, dimensions=("category", "region")) -> DataFrame:
    long = dimension_long(lines, {d: F.col(d) for d in dimensions}, ["sales"])
    g = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
         .agg(money_sum("sales").alias("s")))
    total = F.sum("s").over(Window.partitionBy("dimension"))
    return g.select("dimension", "label", F.bround("s", 2).alias("sales"),
                    pct(F.col("s"), total, 1).alias("share_pct"))


def low_cardinality_columns(df: DataFrame, columns: list[str], lo: int, hi: int) -> list[str]:
    """Columns (in the given order) whose exact distinct non-null count lies in [lo, hi].

    A cheap HyperLogLog pass screens out high-cardinality columns first; exact distinct
    counts then run only over the few candidates. Only the counts reach the driver.
    """
    if not columns:
        return []
    approx = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), 0.01).alias(c) for c in columns]).first()
    cands = [c for c in columns if approx[c] <= 2 * hi + 5]
    if not cands:
        return []
    exact = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in cands]).first()
    return [c for c in cands if lo <= exact[c] <= hi]


def frequency_share(lines: DataFrame) -> DataFrame:
    """Counts and shares of the first text column with 2 to 10 distinct values."""
    fitting = low_cardinality_columns(lines, string_columns(lines), 2, 10)
    chosen = fitting[0] if fitting else None
    schema = "column_name string, value string, n_rows bigint, share_pct double"
    if chosen is None:
        return lines.sparkSession.createDataFrame([], schema)
    g = lines.where(F.col(chosen).isNotNull()).groupBy(F.col(chosen).alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy())
    return g.select(F.lit(chosen).alias("column_name"), "value", "n_rows",
                    pct(F.col("n_rows").cast("double"), total.cast("double")).alias("share_pct"))


def mean_by_group(lines: DataFrame, group_col: str = "segment", measure: str = "sales",
                  max_groups: int = 20, top: int = 10) -> DataFrame:
    schema = "rank int, group_value string, mean_value double"
    if not low_cardinality_columns(lines, [group_col], 0, max_groups):
        return lines.sparkSession.createDataFrame([], schema)
    g = (lines.where(F.col(group_col).isNotNull()).groupBy(F.col(group_col).alias("group_value"))
         .agg(money_mean(measure).alias("mean_value")))
    best = g.orderBy(F.col("mean_value").desc_nulls_last(), "group_value").limit(top)
    w = Window.orderBy(F.col("mean_value").desc_nulls_last(), "group_value")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "group_value", "mean_value")


def group_impacts(lines: DataFrame, n_text: int = 5, n_numeric: int = 5) -> DataFrame:
    """Which text column splits each measure most: top and bottom group means and their gap."""
    from storelens.functions.numeric import numeric_columns

    text = [c for c in string_columns(lines)[:n_text]
            if not ({"id", "code"} & set(name_tokens(c)))]
    nums = numeric_columns(lines)[:n_numeric]
    schema = ("text_column string, numeric_column string, top_group string, top_mean double, "
              "bottom_group string, bottom_mean double, gap_pct double, rank int")
    if not text or not nums:
        return lines.sparkSession.createDataFrame([], schema)
    long = dimension_long(lines, {c: F.col(c) for c in text}, nums)
    g = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
         .agg(*[money_mean(n).alias(n) for n in nums]))
    per = g.select(F.col("dimension").alias("text_column"), "label", F.explode(F.array(*[
        F.struct(F.lit(n).alias("numeric_column"), F.col(n).cast("double").alias("m")) for n in nums]
    )).alias("x")).select("text_column", "label", "x.numeric_column", "x.m").where(
        F.col("m").isNotNull())
    s = per.groupBy("text_column", "numeric_column").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.min(F.struct((-F.col("m")).alias("k"), F.col("label").alias("label"))).alias("top"),
        F.min(F.struct(F.col("m").alias("k"), F.col("label").alias("label"))).alias("bottom"))
    s = s.where(F.col("n_groups") >= 2).select(
        "text_column", "numeric_column", F.col("top.label").alias("top_group"),
        (-F.col("top.k")).alias("top_mean"), F.col("bottom.label").alias("bottom_group"),
        F.col("bottom.k").alias("bottom_mean"))
    div = F.when(F.col("bottom_mean") == 0, F.lit(1.0)).otherwise(F.abs("bottom_mean"))
    s = s.withColumn("gap_pct", F.bround(F.abs((F.col("top_mean") - F.col("bottom_mean")) / div)
                                         * 100.0, 1))
    w = Window.orderBy(F.col("gap_pct").desc(), "text_column", "numeric_column")
    return s.select("text_column", "numeric_column", "top_group", "top_mean", "bottom_group",
                    "bottom_mean", "gap_pct", F.row_number().over(w).cast("int").alias("rank"))


def fact_sheet(lines: DataFrame) -> DataFrame:
    """Facts a chat assistant is primed with, as (section, label, sales, profit, n_rows, rank)."""
    month = F.date_format(month_start(day_first_date("order_date")), "yyyy-MM")
    long = dimension_long(lines, {"total": F.lit("all"), "region": F.col("region"),
                                  "category": F.col("category"), "segment": F.col("segment"),
                                  "top_products": F.col("product_name"), "months": month},
                          ["sales", "profit"])
    g = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
         .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit"),
              F.count(F.lit(1)).alias("n_rows")))
    g = keep_top(g, "top_products", "sales", 5)
    w_month = Window.partitionBy("dimension").orderBy(F.col("label").desc())
    rank = F.when(F.col("dimension") == "months", F.row_number().over(w_month)).otherwise(F.col("rank"))
    r = g.select("dimension", "label", "sales", "profit", "n_rows", rank.cast("int").alias("rank"))
    r = r.where((F.col("dimension") != "months") | (F.col("rank") <= 12))
    return r.select(F.col("dimension").alias("section"), "label", "sales",
                    F.when(F.col("dimension").isin("top_products", "months"), F.lit(None))
                    .otherwise(F.col("profit")).cast("double").alias("profit"),
                    "n_rows", "rank")
