"""Leaderboards and top-k reports over order-line aggregates.

Top-k runs as Spark's distributed ``TakeOrderedAndProject`` (each task keeps its own
k best, the driver merges k per task) or as a ranked window over already-aggregated
groups with a row-number limit that Spark pushes below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import money_sum, pct
from storelens.operators.kpis import dimension_long

# Dimensions reported by top_groups and how many groups each keeps.
TOP_GROUP_SIZES = {"category": 5, "region": 5, "sub_category": 10}

# Reference SQL for top_groups.
TOP_GROUPS_SQL = """
WITH u AS (SELECT 'category' AS dimension, category AS label, sales FROM order_lines
           UNION ALL SELECT 'region', region, sales FROM order_lines
           UNION ALL SELECT 'sub_category', sub_category, sales FROM order_lines),
g AS (SELECT dimension, label,
             coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0)
               AS value
      FROM u WHERE label IS NOT NULL GROUP BY dimension, label),
r AS (SELECT *, CASE WHEN dimension = 'sub_category' THEN 10 ELSE 5 END AS n,
             row_number() OVER (PARTITION BY dimension ORDER BY value DESC, label) AS tr,
             row_number() OVER (PARTITION BY dimension ORDER BY value ASC, label) AS br FROM g)
SELECT dimension, 'top' AS direction, CAST(tr AS INTEGER) AS rank, label, value FROM r WHERE tr <= n
UNION ALL
SELECT dimension, 'bottom', CAST(br AS INTEGER), label, value FROM r WHERE br <= n
"""

# Reference SQL for geo_leaderboards.
GEO_LEADERBOARDS_SQL = """
WITH u AS (SELECT 'state' AS level, state AS name, sales FROM order_lines
           UNION ALL SELECT 'city', city, sales FROM order_lines),
g AS (SELECT level, name,
             coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0)
               AS sales
      FROM u WHERE name IS NOT NULL GROUP BY level, name),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY sales DESC, name) AS rank FROM g)
SELECT level, CAST(rank AS INTEGER) AS rank, name, sales FROM r WHERE rank <= 10
"""

# Reference SQL for ranked_items.
RANKED_ITEMS_SQL = """
WITH g AS (SELECT product_name AS item,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0)
                    AS s,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6))) AS DOUBLE), 0)
                    AS p
           FROM order_lines WHERE product_name IS NOT NULL GROUP BY product_name),
t AS (SELECT *, row_number() OVER (ORDER BY s DESC, item) AS rank FROM g QUALIFY rank <= 16)
SELECT CAST(rank AS INTEGER) AS rank, item, round_even(s, 2) AS sales, round_even(p, 2) AS profit,
       coalesce(round_even(s * 100.0 / nullif(sum(s) OVER (), 0), 1), 0.0) AS sales_share_pct
FROM t
"""

# Reference SQL for product_leaderboards.
PRODUCT_LEADERBOARDS_SQL = """
WITH g AS (SELECT product_id, product_name,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0) AS sales,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6))) AS DOUBLE), 0)
                    AS profit
           FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id, product_name),
b AS (SELECT 'sales' AS board, CAST(row_number() OVER (ORDER BY sales DESC, product_id, product_name NULLS FIRST)
                                    AS INTEGER) AS rank, * FROM g
      UNION ALL
      SELECT 'profit', CAST(row_number() OVER (ORDER BY profit DESC, product_id, product_name NULLS FIRST) AS INTEGER),
             * FROM g)
SELECT board, rank, product_id, product_name, sales, profit FROM b WHERE rank <= 10
"""

# Reference SQL for loss_products.
LOSS_PRODUCTS_SQL = """
WITH g AS (SELECT product_id, product_name,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(profit) THEN NULL ELSE profit END AS DECIMAL(24,6))) AS DOUBLE), 0)
                    AS profit,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0) AS sales
           FROM order_lines WHERE product_id IS NOT NULL GROUP BY product_id, product_name)
SELECT CAST(row_number() OVER (ORDER BY profit, product_id, product_name NULLS FIRST) AS INTEGER) AS rank,
       product_id, product_name, profit, sales
FROM g WHERE profit < 0
QUALIFY rank <= 10
"""

# Reference SQL for customer_leaderboards.
CUSTOMER_LEADERBOARDS_SQL = """
WITH g AS (SELECT customer_id, customer_name,
                  coalesce(CAST(sum(CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6))) AS DOUBLE), 0) AS sales,
                  count(DISTINCT order_id) AS n_orders
           FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id, customer_name),
b AS (SELECT 'sales' AS board, CAST(row_number() OVER (ORDER BY sales DESC, customer_id, customer_name NULLS FIRST)
                                    AS INTEGER) AS rank, * FROM g
      UNION ALL
      SELECT 'orders', CAST(row_number() OVER (ORDER BY n_orders DESC, customer_id, customer_name NULLS FIRST) AS INTEGER),
             * FROM g)
SELECT board, rank, customer_id, customer_name, sales, n_orders FROM b WHERE rank <= 10
"""


def _numbered(df: DataFrame, order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, with a 1-based rank."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_groups(lines: DataFrame, sizes: dict[str, int] = TOP_GROUP_SIZES) -> DataFrame:
    long = dimension_long(lines, {d: F.col(d) for d in sizes}, ["sales"])
    g = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
         .agg(money_sum("sales").alias("value")))
    limit = F.lit(None).cast("int")
    for d, n in sizes.items():
        limit = F.when(F.col("dimension") == d, F.lit(n)).otherwise(limit)
    top_rank = F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("value").desc(), "label"))
    bot_rank = F.row_number().over(Window.partitionBy("dimension").orderBy(F.col("value").asc(), "label"))
    ranked = g.select("dimension", "label", "value", limit.alias("n"), top_rank.alias("tr"),
                      bot_rank.alias("br"))
    tops = ranked.where(F.col("tr") <= F.col("n")).select(
        "dimension", F.lit("top").alias("direction"), F.col("tr").cast("int").alias("rank"), "label", "value")
    bots = ranked.where(F.col("br") <= F.col("n")).select(
        "dimension", F.lit("bottom").alias("direction"), F.col("br").cast("int").alias("rank"), "label", "value")
    return tops.unionByName(bots)


def _product_totals(lines: DataFrame) -> DataFrame:
    return (lines.where(F.col("product_id").isNotNull()).groupBy("product_id", "product_name")
            .agg(money_sum("sales").alias("sales"), money_sum("profit").alias("profit")))


def boards(totals: DataFrame, measures: dict[str, str], ties: list[Column], n: int) -> DataFrame:
    """Top ``n`` groups for each measure from one aggregate: one row per (board, rank).

    The groups are exploded into one copy per board and ranked by a row number per
    board; Spark keeps each task's best ``n`` per board before the shuffle.
    """
    copies = F.explode(F.array(*[F.struct(F.lit(b).alias("board"), F.col(m).cast("double").alias("_key"))
                                 for b, m in measures.items()]))
    long = totals.select("*", copies.alias("_b")).select("*", "_b.board", "_b._key").drop("_b")
    w = Window.partitionBy("board").orderBy(F.col("_key").desc(), *ties)
    return long.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).drop("_key")


def product_leaderboards(lines: DataFrame, n: int = 10) -> DataFrame:
    ties = [F.col("product_id").asc(), F.col("product_name").asc_nulls_first()]
    ranked = boards(_product_totals(lines), {"sales": "sales", "profit": "profit"}, ties, n)
    return ranked.select("board", "rank", "product_id", "product_name", "sales", "profit")


def loss_products(lines: DataFrame, n: int = 10) -> DataFrame:
    losers = _product_totals(lines).where(F.col("profit") < 0)
    top = _numbered(losers, [F.col("profit").asc(), F.col("product_id").asc(),
                             F.col("product_name").asc_nulls_first()], n)
    return top.select("rank", "product_id", "product_name", "profit", "sales")


def customer_leaderboards(lines: DataFrame, n: int = 10) -> DataFrame:
    totals = (lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "customer_name")
              .agg(money_sum("sales").alias("sales"), F.count_distinct("order_id").alias("n_orders")))
    ties = [F.col("customer_id").asc(), F.col("customer_name").asc_nulls_first()]
    ranked = boards(totals, {"sales": "sales", "orders": "n_orders"}, ties, n)
    return ranked.select("board", "rank", "customer_id", "customer_name", "sales", "n_orders")


def geo_leaderboards(lines: DataFrame, n: int = 10) -> DataFrame:
    long = dimension_long(lines, {"state": F.col("state"), "city": F.col("city")}, ["sales"])
    g = (long.where(F.col("label").isNotNull()).groupBy("dimension", "label")
         .agg(money_sum("sales").alias("sales")))
    w = Window.partitionBy("dimension").orderBy(F.col("sales").desc(), "label")
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select(F.col("dimension").alias("level"), "rank", F.col("label").alias("name"), "sales"))


def ranked_items(lines: DataFrame, n: int = 16, item: str = "product_name") -> DataFrame:
    totals = (lines.where(F.col(item).isNotNull()).groupBy(F.col(item).alias("item"))
              .agg(money_sum("sales").alias("s"), money_sum("profit").alias("p")))
    top = _numbered(totals, [F.col("s").desc(), F.col("item").asc()], n)
    listed = F.sum("s").over(Window.partitionBy())
    return top.select("rank", "item", F.bround("s", 2).alias("sales"), F.bround("p", 2).alias("profit"),
                      pct(F.col("s"), listed, 1).alias("sales_share_pct"))
