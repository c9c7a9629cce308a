"""Dashboard filters, filter choices, previews and repeatable samples of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.dates import day_first_date
from storelens.functions.numeric import nan_to_null
from storelens.functions.roles import Roles, dashboard_roles

ALL = "All"
PROFITABLE = "Profitable"
LOSS_WORDS = ("Loss Making", "Unprofitable")

# SQL stating the fixed dashboard filter (Technology, West, 2023, profitable), for tests.
FILTERED_ROWS_SQL = """
SELECT * FROM order_lines
WHERE category = 'Technology' AND region = 'West'
  AND year(try_strptime(order_date, '%d/%m/%Y')) = 2023
  AND (CASE WHEN isnan(profit) THEN NULL ELSE profit END) > 0
"""

# Reference SQL for calendar_columns.
CALENDAR_COLUMNS_SQL = """
WITH d AS (SELECT row_id, CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) AS order_dt, category, region
           FROM order_lines)
SELECT row_id, order_dt, CAST(year(order_dt) AS INTEGER) AS year, CAST(month(order_dt) AS INTEGER) AS month,
       strftime(order_dt, '%Y-%m') AS period, coalesce(category, 'Unknown') AS category,
       coalesce(region, 'Unknown') AS region
FROM d
"""

# Reference SQL for the loose chat filter (region 'west' ignoring case, order year 2024).
FILTER_LOOSE_SQL = """
SELECT row_id, order_id, region, order_date, sales, profit FROM order_lines
WHERE lower(region) = 'west' AND year(try_strptime(order_date, '%d/%m/%Y')) = 2024
"""

# Reference SQL for filter_options.
FILTER_OPTIONS_SQL = """
WITH y AS (SELECT DISTINCT year(try_strptime(order_date, '%d/%m/%Y')) AS v FROM order_lines),
c AS (SELECT DISTINCT category AS v FROM order_lines),
r AS (SELECT DISTINCT region AS v FROM order_lines)
SELECT 'year' AS option_kind, CAST(v AS VARCHAR) AS option_value,
       CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS sort_order FROM y WHERE v IS NOT NULL
UNION ALL
SELECT 'category', v, CAST(row_number() OVER (ORDER BY v) AS INTEGER) FROM c WHERE v IS NOT NULL
UNION ALL
SELECT 'region', v, CAST(row_number() OVER (ORDER BY v) AS INTEGER) FROM r WHERE v IS NOT NULL
"""

# Reference SQL for preview_rows (first 100 lines in export order).
PREVIEW_ROWS_SQL = """
WITH o AS (SELECT *, row_number() OVER (ORDER BY row_id, loaded_at, order_date NULLS FIRST, region NULLS FIRST,
                  category NULLS FIRST, sub_category NULLS FIRST, product_name NULLS FIRST, sales NULLS FIRST,
                  profit NULLS FIRST, quantity NULLS FIRST, discount NULLS FIRST) AS rn FROM order_lines),
t AS (SELECT * FROM o WHERE rn <= 100)
SELECT CAST(rn AS INTEGER) AS position, coalesce(region, '') AS region,
       coalesce(category, '') AS category, coalesce(sub_category, '') AS sub_category,
       coalesce(product_name, '') AS product_name, sales, profit, quantity, discount,
       coalesce(strftime(try_strptime(order_date, '%d/%m/%Y'), '%Y-%m-%d'), '') AS order_date
FROM t
"""


def role_date(df: DataFrame, roles: Roles):
    """The date role as a DATE column (text dates parsed day-first)."""
    if roles.date is None:
        return None
    c = F.col(f"`{roles.date}`")
    return day_first_date(c) if roles.date_is_text else F.to_date(c)


def dashboard_predicate(df: DataFrame, category=ALL, region=ALL, year=ALL, profit=ALL,
                        roles: Roles | None = None):
    """AND of the set filters, bound to the table's role columns; None when nothing is set.

    A filter whose column is absent, or a year that is not an integer, is ignored.
    """
    roles = roles or dashboard_roles(df)
    preds = []
    if category not in (None, ALL) and roles.category:
        preds.append(F.col(f"`{roles.category}`") == F.lit(category))
    if region not in (None, ALL) and roles.region:
        preds.append(F.col(f"`{roles.region}`") == F.lit(region))
    if year not in (None, ALL) and roles.date:
        try:
            y = int(year)
        except (TypeError, ValueError):
            y = None
        if y is not None:
            d = role_date(df, roles)
            # Half-open range on the date keeps the predicate sargable for date-typed columns.
            preds.append((d >= F.make_date(F.lit(y), F.lit(1), F.lit(1)))
                         & (d < F.make_date(F.lit(y + 1), F.lit(1), F.lit(1))))
    profit_col = roles.profit or ("profit" if "profit" in df.columns else None)
    if profit not in (None, ALL) and profit_col:
        p = nan_to_null(F.col(f"`{profit_col}`"))
        if profit == PROFITABLE:
            preds.append(p > 0)
        elif profit in LOSS_WORDS:
            preds.append(p < 0)
    if not preds:
        return None
    # Left bare (no coalesce) so the scan can take the predicates; a NULL predicate drops the row.
    out = preds[0]
    for p in preds[1:]:
        out = out & p
    return out


def filter_dashboard(df: DataFrame, category=ALL, region=ALL, year=ALL, profit=ALL,
                     roles: Roles | None = None) -> DataFrame:
    pred = dashboard_predicate(df, category, region, year, profit, roles)
    return df if pred is None else df.where(pred)


def filtered_rows(raw_lines: DataFrame, category=ALL, region=ALL, year=ALL, profit=ALL) -> DataFrame:
    """Order lines passing the dashboard filters, columns unchanged, repeats kept."""
    return filter_dashboard(raw_lines, category, region, year, profit)


def filter_options(lines: DataFrame) -> DataFrame:
    """Distinct years, categories and regions offered by the dashboard filters."""
    years = lines.select(F.lit("year").alias("option_kind"),
                         F.year(day_first_date("order_date")).alias("num"),
                         F.lit(None).cast("string").alias("text"))
    cats = lines.select(F.lit("category").alias("option_kind"), F.lit(None).cast("int").alias("num"),
                        F.col("category").alias("text"))
    regs = lines.select(F.lit("region").alias("option_kind"), F.lit(None).cast("int").alias("num"),
                        F.col("region").alias("text"))
    opts = (years.unionByName(cats).unionByName(regs)
            .where(F.col("num").isNotNull() | F.col("text").isNotNull())
            .distinct())
    w = Window.partitionBy("option_kind").orderBy(F.col("num"), F.col("text"))
    return opts.select(
        "option_kind",
        F.coalesce(F.col("num").cast("string"), F.col("text")).alias("option_value"),
        F.row_number().over(w).cast("int").alias("sort_order"))


def preview_rows(lines: DataFrame, limit: int = 100) -> DataFrame:
    """First ``limit`` order lines in export order, formatted for the dashboard table.

    Equal row ids are broken by load time, then by the shown values, so the preview is
    the same on every run.
    """
    order = [F.col("row_id"), F.col("loaded_at"), *[F.col(c).asc_nulls_first() for c in PREVIEW_TIES]]
    top = lines.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("region", "category", "sub_category",
                                                             "product_name")],
        "sales", "profit", "quantity", "discount",
        F.coalesce(F.date_format(day_first_date("order_date"), "yyyy-MM-dd"), F.lit("")).alias(
            "order_date"))


PREVIEW_TIES = ["order_date", "region", "category", "sub_category", "product_name", "sales", "profit", "quantity",
                "discount"]


def sample_rows(lines: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Repeatable hash-ordered sample: same seed and input give the same rows."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")))
    return (lines.select("row_id", "sales", "profit", "quantity", "discount", "category", "region",
                         key.alias("_k"), "loaded_at")
            .orderBy("_k", "loaded_at").limit(n)
            .select("row_id", "sales", "profit", "quantity", "discount", "category", "region"))


def filter_loose(lines: DataFrame, region: str = "west", year: int = 2024) -> DataFrame:
    """Rows of one region ignoring case, and one order year, as chat questions filter them."""
    d = day_first_date("order_date")
    return lines.where((F.lower("region") == F.lit(region.lower()))
                       & (d >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                       & (d < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))).select(
        "row_id", "order_id", "region", "order_date", "sales", "profit")


def calendar_columns(lines: DataFrame) -> DataFrame:
    d = day_first_date("order_date")
    return lines.select(
        "row_id", d.alias("order_dt"), F.year(d).alias("year"), F.month(d).alias("month"),
        F.date_format(d, "yyyy-MM").alias("period"),
        F.coalesce("category", F.lit("Unknown")).alias("category"),
        F.coalesce("region", F.lit("Unknown")).alias("region"))

