"""Monthly and yearly series of order lines, grids and rolling means.

Raw rows are reduced to one row per (key, period) by a single aggregate; every
window afterwards runs over that small series, partitioned by its series key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import day_first_date, month_start
from storelens.functions.numeric import money_mean, money_sum

# Reference SQL for the monthly and yearly sales totals.
PERIOD_TOTALS_SQL = """
WITH d AS (SELECT CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) AS dt,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s
           FROM order_lines),
p AS (SELECT 'month' AS grain, CAST(date_trunc('month', dt) AS DATE) AS period,
             coalesce(CAST(sum(s) AS DOUBLE), 0) AS sales FROM d WHERE dt IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'year', CAST(date_trunc('year', dt) AS DATE), coalesce(CAST(sum(s) AS DOUBLE), 0)
      FROM d WHERE dt IS NOT NULL GROUP BY 2)
SELECT grain, period, CAST(row_number() OVER (PARTITION BY grain ORDER BY period) AS INTEGER) AS position,
       sales, row_number() OVER (PARTITION BY grain ORDER BY sales DESC, period) = 1 AS is_peak
FROM p
"""

# Reference SQL for month_of_year_totals.
MONTH_OF_YEAR_TOTALS_SQL = """
WITH d AS (SELECT month(try_strptime(order_date, '%d/%m/%Y')) AS m,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s FROM order_lines),
g AS (SELECT m, CAST(sum(s) AS DOUBLE) AS sales FROM d WHERE m IS NOT NULL GROUP BY m)
SELECT CAST(r.m AS INTEGER) AS month, coalesce(g.sales, 0.0) AS sales
FROM range(1, 13) r(m) LEFT JOIN g ON g.m = r.m
"""

# Reference SQL for the zero-filled year by month grid.
YEAR_MONTH_MATRIX_SQL = """
WITH d AS (SELECT try_strptime(order_date, '%d/%m/%Y') AS dt,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s FROM order_lines),
g AS (SELECT year(dt) AS y, month(dt) AS m, coalesce(CAST(sum(s) AS DOUBLE), 0) AS sales
      FROM d WHERE dt IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT y, r.m FROM (SELECT DISTINCT y FROM g) ys, range(1, 13) r(m)),
f AS (SELECT grid.y, grid.m, coalesce(g.sales, 0.0) AS sales FROM grid LEFT JOIN g ON g.y = grid.y AND g.m = grid.m)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, sales,
       row_number() OVER (ORDER BY sales DESC, y, m) = 1 AS is_peak
FROM f
"""

# Reference SQL for mean_over_time.
MEAN_OVER_TIME_SQL = """
WITH d AS (SELECT CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) AS order_dt,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s FROM order_lines)
SELECT order_dt, CAST(sum(s) AS DOUBLE) / count(s) AS mean_sales, count(*) AS n_rows
FROM d WHERE order_dt IS NOT NULL GROUP BY order_dt
"""

# Reference SQL for mom_growth.
MOM_GROWTH_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', try_strptime(order_date, '%d/%m/%Y')) AS DATE) AS period,
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s FROM order_lines),
m AS (SELECT period, coalesce(CAST(sum(s) AS DOUBLE), 0) AS v FROM d WHERE period IS NOT NULL GROUP BY period),
w AS (SELECT period, v, lag(v) OVER (ORDER BY period) AS prev FROM m)
SELECT period, round_even(v, 2) AS sales,
       CASE WHEN prev IS NULL THEN 0.0 WHEN prev = 0 THEN NULL ELSE round_even((v - prev) / prev, 4) END AS growth
FROM w
"""

# Reference SQL for monthly_volume.
MONTHLY_VOLUME_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', try_strptime(order_date, '%d/%m/%Y')) AS DATE) AS period FROM order_lines),
m AS (SELECT period, count(*) AS n_rows FROM d WHERE period IS NOT NULL GROUP BY period)
SELECT period, n_rows, avg(CAST(n_rows AS DOUBLE)) OVER () AS mean_rows,
       n_rows >= avg(CAST(n_rows AS DOUBLE)) OVER () AS at_or_above_mean,
       CASE WHEN count(*) OVER () >= 3
            THEN avg(CAST(n_rows AS DOUBLE)) OVER (ORDER BY period ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) END
         AS rolling3
FROM m
"""

# Reference SQL for region_month_matrix.
REGION_MONTH_MATRIX_SQL = """
WITH r AS (SELECT DISTINCT region FROM order_lines WHERE region IS NOT NULL ORDER BY region LIMIT 8),
d AS (SELECT region, month(try_strptime(order_date, '%d/%m/%Y')) AS m,
             CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s FROM order_lines),
g AS (SELECT region, m, coalesce(CAST(sum(s) AS DOUBLE), 0) AS sales FROM d
      WHERE m IS NOT NULL AND region IS NOT NULL GROUP BY region, m),
f AS (SELECT r.region, CAST(x.m AS INTEGER) AS month, coalesce(g.sales, 0.0) AS sales
      FROM r CROSS JOIN range(1, 13) x(m) LEFT JOIN g ON g.region = r.region AND g.m = x.m)
SELECT region, month, sales,
       CASE WHEN max(sales) OVER () = 0 THEN 0.0 ELSE sales / max(sales) OVER () END AS intensity
FROM f
"""


def order_dt(lines: DataFrame) -> Column:
    return day_first_date("order_date")


def monthly_series(lines: DataFrame, date: Column | None = None, measure: str = "sales",
                   by: list[str] | None = None) -> DataFrame:
    """(keys..., period, value, n_rows) over observed months; rows without a date drop."""
    date = order_dt(lines) if date is None else date
    by = by or []
    return (lines.select(*by, month_start(date).alias("period"), F.col(measure).alias("_m"))
            .where(F.col("period").isNotNull()).groupBy(*by, "period")
            .agg(money_sum("_m").alias("value"), F.count(F.lit(1)).alias("n_rows")))


def period_totals(lines: DataFrame) -> DataFrame:
    d = order_dt(lines)
    long = (lines.select(d.alias("dt"), "sales").where(F.col("dt").isNotNull())
            .select(F.explode(F.array(
                F.struct(F.lit("month").alias("grain"), F.trunc("dt", "month").alias("period")),
                F.struct(F.lit("year").alias("grain"), F.trunc("dt", "year").alias("period")))).alias("g"),
                "sales")
            .select("g.grain", "g.period", "sales"))
    g = long.groupBy("grain", "period").agg(money_sum("sales").alias("sales"))
    w_pos = Window.partitionBy("grain").orderBy("period")
    w_peak = Window.partitionBy("grain").orderBy(F.col("sales").desc(), "period")
    return g.select("grain", "period", F.row_number().over(w_pos).cast("int").alias("position"),
                    "sales", (F.row_number().over(w_peak) == 1).alias("is_peak"))


def mom_growth(lines: DataFrame) -> DataFrame:
    s = monthly_series(lines)
    prev = F.lag("value").over(Window.orderBy("period"))
    growth = (F.when(prev.isNull(), F.lit(0.0))
              .when(prev == 0, F.lit(None).cast("double"))
              .otherwise(F.bround((F.col("value") - prev) / prev, 4)))
    return s.select("period", F.bround("value", 2).alias("sales"), growth.alias("growth"))


def monthly_volume(lines: DataFrame) -> DataFrame:
    s = monthly_series(lines)
    all_months = Window.partitionBy()
    rolling = F.avg(F.col("n_rows").cast("double")).over(Window.orderBy("period").rowsBetween(-1, 1))
    n_months = F.count(F.lit(1)).over(all_months)
    mean_rows = F.avg(F.col("n_rows").cast("double")).over(all_months)
    return s.select("period", "n_rows", mean_rows.alias("mean_rows"),
                    (F.col("n_rows") >= mean_rows).alias("at_or_above_mean"),
                    F.when(n_months >= 3, rolling).alias("rolling3"))


def month_of_year_totals(lines: DataFrame) -> DataFrame:
    d = order_dt(lines)
    g = (lines.select(F.month(d).alias("month"), "sales").where(F.col("month").isNotNull())
         .groupBy("month").agg(money_sum("sales").alias("sales")))
    spine = lines.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return (F.broadcast(spine).join(g, "month", "left")
            .select("month", F.coalesce("sales", F.lit(0.0)).alias("sales")))


def year_month_matrix(lines: DataFrame) -> DataFrame:
    g = monthly_series(lines).select(F.year("period").alias("year"), F.month("period").alias("month"), F.col("value").alias("sales"))
    years = g.select("year").distinct()
    grid = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    full = grid.join(g, ["year", "month"], "left").select(
        "year", "month", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    w = Window.orderBy(F.col("sales").desc(), "year", "month")
    return full.select("year", "month", "sales", (F.row_number().over(w) == 1).alias("is_peak"))


def latest_vs_prior_year(lines: DataFrame, n_months: int = 6) -> DataFrame:
    d = order_dt(lines)
    g = (lines.select(F.year(d).alias("year"), F.month(d).alias("month"), "sales")
         .where(F.col("year").isNotNull()).groupBy("year", "month")
         .agg(money_sum("sales").alias("sales")))
    # g holds at most years x 12 rows, so the window over all of it is small.
    scoped = (g.withColumn("latest", F.max("year").over(Window.partitionBy()))
              .where(F.col("year") >= F.col("latest") - 1))
    months = (scoped.select("month", "latest").distinct()
              .orderBy(F.col("month").desc()).limit(n_months))
    grid = months.select("month", F.explode(F.array(F.col("latest"), F.col("latest") - 1)).alias("year"))
    return (grid.join(scoped.select("year", "month", "sales"), ["year", "month"], "left")
            .select("month", "year", F.coalesce("sales", F.lit(0.0)).alias("sales")))


def region_month_matrix(lines: DataFrame, n_regions: int = 8) -> DataFrame:
    d = order_dt(lines)
    regions = (lines.where(F.col("region").isNotNull()).select("region").distinct()
               .orderBy("region").limit(n_regions))
    g = (lines.select("region", F.month(d).alias("month"), "sales")
         .where(F.col("month").isNotNull() & F.col("region").isNotNull())
         .groupBy("region", "month").agg(money_sum("sales").alias("sales")))
    grid = regions.select("region", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    full = grid.join(g, ["region", "month"], "left").select(
        "region", "month", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    biggest = F.max("sales").over(Window.partitionBy())
    return full.select("region", "month", "sales",
                       F.when(biggest == 0, F.lit(0.0)).otherwise(F.col("sales") / biggest).alias(
                           "intensity"))


def mean_over_time(lines: DataFrame) -> DataFrame:
    d = order_dt(lines)
    return (lines.select(d.alias("order_dt"), "sales").where(F.col("order_dt").isNotNull())
            .groupBy("order_dt").agg(money_mean("sales").alias("mean_sales"),
                                     F.count(F.lit(1)).alias("n_rows")))
