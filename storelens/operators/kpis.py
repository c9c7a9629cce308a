"""Headline retail KPIs and whole-table aggregates over order lines.

All of these are single-pass aggregates: partial aggregation runs map-side, so a
hot key (one wholesale account) costs no more than any other key. Distinct counts
are exact; Spark plans them as a (group, value) aggregate first, which spreads the
hot key's values over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import day_first_date, month_start, whole_days
from storelens.functions.numeric import money_mean, money_sum, pct, safe_div

SALES_KPI_COLUMNS = ["total_sales", "total_profit", "total_quantity", "n_orders", "n_customers",
                     "sales_per_order", "mean_discount", "mean_delay_days"]

# Reference SQL for the per-category and overall headline KPIs.
SALES_KPIS_SQL = """
WITH l AS (
  SELECT category, CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s,
         CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6)) AS p,
         quantity, order_id, customer_id,
         CAST(CASE WHEN isnan(discount) THEN NULL ELSE discount END AS DECIMAL(24,6)) AS d,
         date_diff('day', CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE),
                   CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE)) AS delay
  FROM order_lines),
g AS (
  SELECT category, coalesce(CAST(sum(s) AS DOUBLE), 0) AS total_sales,
         coalesce(CAST(sum(p) AS DOUBLE), 0) AS total_profit,
         coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
         count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_id) AS n_customers,
         CAST(sum(d) AS DOUBLE) / count(d) AS mean_discount,
         CAST(sum(delay) AS DOUBLE) / count(delay) AS mean_delay_days
  FROM l GROUP BY GROUPING SETS ((category), ())
  HAVING category IS NOT NULL OR GROUPING(category) = 1)
SELECT category, total_sales, total_profit, total_quantity, n_orders, n_customers,
       CASE WHEN n_orders = 0 THEN 0 ELSE total_sales / n_orders END AS sales_per_order,
       mean_discount, mean_delay_days
FROM g
"""

# Reference SQL for loss_and_discount_share.
LOSS_AND_DISCOUNT_SHARE_SQL = """
WITH l AS (SELECT CASE WHEN isnan(sales) THEN NULL ELSE sales END AS s,
                  CASE WHEN isnan(profit) THEN NULL ELSE profit END AS p,
                  CASE WHEN isnan(discount) THEN NULL ELSE discount END AS d FROM order_lines)
SELECT min(s) AS min_sales, max(s) AS max_sales, min(p) AS min_profit, max(p) AS max_profit,
       count(*) FILTER (WHERE p < 0) AS loss_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE p < 0) * 100.0 / count(*), 2) END AS loss_pct,
       count(*) FILTER (WHERE d > 0) AS discounted_rows,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE round_even(count(*) FILTER (WHERE d > 0) * 100.0 / count(*), 2) END
         AS discounted_pct
FROM l
"""

# Reference SQL for slice_summary.
SLICE_SUMMARY_SQL = """
WITH u AS (SELECT 'category' AS dimension, lower(category) AS value_lower, sales FROM order_lines
           UNION ALL SELECT 'region', lower(region), sales FROM order_lines),
l AS (SELECT dimension, value_lower, CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s
      FROM u WHERE value_lower IS NOT NULL)
SELECT dimension, value_lower, coalesce(CAST(sum(s) AS DOUBLE), 0) AS total_sales,
       CAST(sum(s) AS DOUBLE) / count(s) AS mean_sales, count(*) AS n_rows
FROM l GROUP BY dimension, value_lower
"""

# Reference SQL for the seven dashboard KPI cards.
KPI_CARDS_SQL = """
WITH l AS (SELECT order_id, CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s,
                  CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6)) AS p,
                  CAST(CASE WHEN isnan(discount) THEN NULL ELSE discount END AS DECIMAL(24,6)) AS d,
                  date_diff('day', CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE),
                            CAST(try_strptime(ship_date, '%d/%m/%Y') AS DATE)) AS delay
           FROM order_lines),
a AS (SELECT coalesce(CAST(sum(s) AS DOUBLE), 0) AS ts, CAST(count(*) AS DOUBLE) AS rec,
             coalesce(CAST(sum(p) AS DOUBLE), 0) AS tp, CAST(sum(d) AS DOUBLE) / count(d) * 100.0 AS disc,
             CAST(sum(delay) AS DOUBLE) / count(delay) AS dl, CAST(count(DISTINCT order_id) AS DOUBLE) AS ords
      FROM l)
SELECT 1 AS position, 'total_sales' AS card, ts AS value FROM a
UNION ALL SELECT 2, 'records', rec FROM a
UNION ALL SELECT 3, 'total_profit', tp FROM a
UNION ALL SELECT 4, 'profit_margin_pct', coalesce(tp * 100.0 / nullif(ts, 0), 0.0) FROM a
UNION ALL SELECT 5, 'avg_discount_pct', disc FROM a
UNION ALL SELECT 6, 'avg_delay_days', dl FROM a
UNION ALL SELECT 7, 'orders', ords FROM a
"""

# Reference SQL for leaders.
LEADERS_SQL = """
WITH l AS (SELECT category, region, strftime(try_strptime(order_date, '%d/%m/%Y'), '%Y-%m') AS month,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s,
                  CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6)) AS p FROM order_lines),
u AS (SELECT 'category' AS dim, category AS label, s, p FROM l UNION ALL SELECT 'region', region, s, p FROM l
      UNION ALL SELECT 'month', month, s, p FROM l),
g AS (SELECT dim, label, coalesce(CAST(sum(s) AS DOUBLE), 0) AS sales, coalesce(CAST(sum(p) AS DOUBLE), 0) AS profit
      FROM u WHERE label IS NOT NULL GROUP BY dim, label),
k AS (SELECT dim || '_by_sales' AS leader_kind, label, sales AS value FROM g
      UNION ALL SELECT dim || '_by_profit', label, profit FROM g WHERE dim <> 'month')
SELECT leader_kind, label, value FROM k
QUALIFY row_number() OVER (PARTITION BY leader_kind ORDER BY value DESC, label) = 1
"""

# Reference SQL for scalar_aggregate.
SCALAR_AGGREGATE_SQL = """
WITH l AS (SELECT CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales, quantity,
                  CASE WHEN isnan(discount) THEN NULL ELSE discount END AS discount,
                  CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit FROM order_lines),
u AS (SELECT 'sales' AS column_name, sales AS v FROM l UNION ALL SELECT 'quantity', CAST(quantity AS DOUBLE) FROM l
      UNION ALL SELECT 'discount', discount FROM l UNION ALL SELECT 'profit', profit FROM l),
g AS (SELECT column_name, coalesce(CAST(sum(CAST(v AS DECIMAL(24,6))) AS DOUBLE), 0) AS s,
             CAST(sum(CAST(v AS DECIMAL(24,6))) AS DOUBLE) / count(v) AS a, min(v) AS mn, max(v) AS mx,
             CAST(count(v) AS DOUBLE) AS c
      FROM u GROUP BY column_name)
SELECT column_name, 'sum' AS op, s AS value FROM g UNION ALL SELECT column_name, 'average', a FROM g
UNION ALL SELECT column_name, 'min', mn FROM g UNION ALL SELECT column_name, 'max', mx FROM g
UNION ALL SELECT column_name, 'count', c FROM g
UNION ALL SELECT NULL, 'rows', CAST(count(*) AS DOUBLE) FROM order_lines
"""


def delay_days(lines: DataFrame) -> Column:
    return whole_days(day_first_date("order_date"), day_first_date("ship_date"))


def _sum_aggs(lines: DataFrame) -> list[Column]:
    delay = delay_days(lines)
    return [
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        money_mean("discount").alias("mean_discount"),
        F.try_divide(F.sum(delay).cast("double"), F.count(delay).cast("double")).alias(
            "mean_delay_days"),
    ]


def _kpi_aggs(lines: DataFrame) -> list[Column]:
    return [*_sum_aggs(lines), F.count_distinct("order_id").alias("n_orders"), F.count_distinct("customer_id").alias("n_customers")]


def _distinct_counts(lines: DataFrame, by: str, column: str, name: str) -> DataFrame:
    """Different values of ``column`` per value of ``by``, and over all lines with ``_overall`` 1."""
    pairs = lines.where(F.col(column).isNotNull()).select(by, column).distinct()
    each = pairs.groupBy(by).agg(F.count(F.lit(1)).alias(name)).withColumn("_overall", F.lit(0))
    whole = pairs.select(column).distinct().agg(F.count(F.lit(1)).alias(name))
    return each.where(F.col(by).isNotNull()).unionByName(
        whole.select(F.lit(None).cast(lines.schema[by].dataType).alias(by), name, F.lit(1).alias("_overall")))


def _finish_kpis(agg: DataFrame, keys: list[str]) -> DataFrame:
    return agg.select(
        *keys, "total_sales", "total_profit", "total_quantity", "n_orders", "n_customers",
        safe_div(F.col("total_sales"), F.col("n_orders").cast("double"), 0.0).alias(
            "sales_per_order"),
        "mean_discount", "mean_delay_days")


def sales_kpis(lines: DataFrame, by: str = "category") -> DataFrame:
    """Headline KPIs per stored value of ``by`` plus one overall row with ``by`` NULL.

    Orders and customers are counted one after the other, so no task holds the ids of both for
    every group and for the whole table at once.
    """
    agg = (lines.groupingSets([[F.col(by)], []], F.col(by))
           .agg(F.grouping(by).alias("_overall"), *_sum_aggs(lines))
           .where(F.col(by).isNotNull() | (F.col("_overall") == 1)))
    for column, name in (("order_id", "n_orders"), ("customer_id", "n_customers")):
        counts = _distinct_counts(lines, by, column, name).select(F.col(by).alias("_by"), F.col("_overall").alias("_whole"), name)
        agg = agg.join(counts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_overall") == F.col("_whole")), "left").drop("_by", "_whole")
        agg = agg.withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return _finish_kpis(agg, [by])


def overall_kpis(lines: DataFrame) -> DataFrame:
    return _finish_kpis(lines.agg(*_kpi_aggs(lines)), [])


KPI_CARDS = ["total_sales", "records", "total_profit", "profit_margin_pct", "avg_discount_pct",
             "avg_delay_days", "orders"]


def kpi_card_values(lines: DataFrame, roles=None) -> DataFrame:
    """One row with the seven dashboard cards as columns."""
    delay = delay_days(lines)
    agg = lines.agg(
        money_sum("sales").alias("total_sales"),
        F.count(F.lit(1)).cast("double").alias("records"),
        money_sum("profit").alias("total_profit"),
        (money_mean("discount") * 100.0).alias("avg_discount_pct"),
        F.try_divide(F.sum(delay).cast("double"), F.count(delay).cast("double")).alias(
            "avg_delay_days"),
        F.count_distinct("order_id").cast("double").alias("orders"))
    return agg.withColumn("profit_margin_pct", pct(F.col("total_profit"), F.col("total_sales")))


def dashboard_kpis(lines: DataFrame) -> DataFrame:
    """One row with both the headline KPIs and the dashboard card values, from one aggregate."""
    k = lines.agg(*_kpi_aggs(lines), F.count(F.lit(1)).cast("double").alias("records"))
    k = _finish_kpis(k, ["records"])
    return k.select(
        "*", F.col("n_orders").cast("double").alias("orders"),
        pct(F.col("total_profit"), F.col("total_sales")).alias("profit_margin_pct"),
        (F.col("mean_discount") * 100.0).alias("avg_discount_pct"),
        F.col("mean_delay_days").alias("avg_delay_days"))


def cards_long(wide: DataFrame, cards: list[str]) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("card"),
                                 F.col(c).cast("double").alias("value"))
                        for i, c in enumerate(cards)])
    return wide.select(F.inline(stacked)).select(F.col("position").cast("int"), "card", "value")


def kpi_cards(lines: DataFrame) -> DataFrame:
    return cards_long(kpi_card_values(lines), KPI_CARDS)


def row_weighted_kpis(lines: DataFrame) -> DataFrame:
    """Per-row definitions (mean row value, mean row margin) beside the aggregate margin."""
    s, p = F.col("sales"), F.col("profit")
    row_margin = F.when(s.isNotNull() & p.isNotNull() & (s != 0), p / s * 100.0)
    return lines.agg(
        money_mean("sales").alias("avg_row_sales"),
        F.avg(row_margin).alias("mean_row_margin_pct"),
        pct(money_sum("profit"), money_sum("sales")).alias("aggregate_margin_pct"),
        F.count_distinct("region").alias("active_regions"),
        F.count_distinct("category").alias("active_categories"))


def dimension_long(df: DataFrame, dims: dict[str, Column], keep: list[str]) -> DataFrame:
    """One row per input row and dimension: (dimension, label, kept columns).

    Exploding before a group-by lets one aggregate (and one shuffle) serve several
    dimensions; partial aggregation runs right after the explode, map-side.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("label"))
                      for name, col in dims.items()])
    return (df.select(F.explode(pairs).alias("_d"), *keep)
            .select("_d.dimension", "_d.label", *keep))


def keep_top(totals: DataFrame, dimension: str, value: str, n: int) -> DataFrame:
    """Only the ``n`` largest labels of one dimension, with their ``rank``; other dimensions keep all rows.

    Each row of the others is a group of its own, so the rank test holds for every row and Spark
    limits the labels in each task before the shuffle.
    """
    ranked = F.col("dimension") == dimension
    w = Window.partitionBy("dimension", F.when(~ranked, F.col("label"))).orderBy(F.col(value).desc(), "label")
    return (totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .withColumn("rank", F.when(ranked, F.col("rank"))))


def leaders(lines: DataFrame) -> DataFrame:
    """Best category and region by sales and by profit, and the peak month by sales."""
    month = F.date_format(month_start(day_first_date("order_date")), "yyyy-MM")
    long = dimension_long(lines, {"category": F.col("category"), "region": F.col("region"),
                                  "month": month}, ["sales", "profit"])
    totals = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
              .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit")))
    kinds = totals.select("dimension", "label", F.explode(F.array(
        F.struct(F.lit("sales").alias("measure"), F.col("sales").alias("value")),
        F.struct(F.lit("profit").alias("measure"), F.col("profit").alias("value")))).alias("m"))
    kinds = kinds.select(F.concat_ws("_by_", "dimension", "m.measure").alias("leader_kind"),
                         "label", F.col("m.value").alias("value")).where(
        F.col("leader_kind") != "month_by_profit")
    # Largest value, ties to the smallest label: min over (-value, label).
    best = kinds.groupBy("leader_kind").agg(
        F.min(F.struct((-F.col("value")).alias("neg"), F.col("label").alias("label"))).alias("b"))
    return best.select("leader_kind", F.col("b.label").alias("label"),
                       (-F.col("b.neg")).alias("value"))


def loss_and_discount_share(lines: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return lines.agg(
        F.min("sales").alias("min_sales"), F.max("sales").alias("max_sales"),
        F.min("profit").alias("min_profit"), F.max("profit").alias("max_profit"),
        F.count_if(F.col("profit") < 0).alias("loss_rows"),
        pct(F.count_if(F.col("profit") < 0).cast("double"), n.cast("double"), 2).alias("loss_pct"),
        F.count_if(F.col("discount") > 0).alias("discounted_rows"),
        pct(F.count_if(F.col("discount") > 0).cast("double"), n.cast("double"), 2).alias(
            "discounted_pct"))


def slice_summary(lines: DataFrame) -> DataFrame:
    """Sales sum, mean and rows per lower-cased category or region value."""
    long = dimension_long(lines, {"category": F.lower("category"), "region": F.lower("region")},
                          ["sales"])
    return (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
            .agg(money_sum("sales").alias("total_sales"), money_mean("sales").alias("mean_sales"),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumnRenamed("label", "value_lower"))


SCALAR_COLUMNS = ["sales", "quantity", "discount", "profit"]


def scalar_aggregate(lines: DataFrame, columns: list[str] = SCALAR_COLUMNS) -> DataFrame:
    """sum, average, min, max and count of each numeric column, plus the row count."""
    aggs = []
    for c in columns:
        aggs += [money_sum(c).alias(f"{c}__sum"), money_mean(c).alias(f"{c}__average"),
                 F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                 F.count(c).cast("double").alias(f"{c}__count")]
    wide = lines.agg(*aggs, F.count(F.lit(1)).cast("double").alias("__rows"))
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(op).alias("op"),
                     F.col(f"{c}__{op}").alias("value"))
            for c in columns for op in ("sum", "average", "min", "max", "count")]
    rows.append(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("rows").alias("op"),
                         F.col("__rows").alias("value")))
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct customers and orders per region and overall.

    The sketch is a fixed-size partial aggregate, so it never holds a group's values.
    """
    return (lines.groupingSets([[F.col("region")], []], F.col("region"))
            .agg(F.grouping("region").alias("_overall"), F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 F.approx_count_distinct("order_id", rsd).alias("approx_orders"))
            .where(F.col("region").isNotNull() | (F.col("_overall") == 1))
            .select("region", "n_rows", "approx_customers", "approx_orders"))
