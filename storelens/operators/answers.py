"""Numbers and groups that answer questions about order lines.

Questions differ in region, year and column, but all of them are answered from one set of
small totals: order lines are summed once per region, year, column and value, and these sums
are rolled up to whole years, whole regions and the whole table. So the cost is one pass over
the lines, however many questions there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import money_sum, numeric_columns, string_columns
from storelens.operators.questions import match_dimension_values, norm_alnum, tag_questions
from storelens.operators.timeseries import order_dt

# Reference SQL for the winning groups of text columns.
TEXT_COLUMN_ANSWERS_SQL = """
WITH l AS (SELECT * EXCLUDE (sales, row_id, quantity, discount, profit, loaded_at),
                  CAST(CASE WHEN isnan(sales) THEN NULL ELSE sales END AS DECIMAL(24,6)) AS s FROM order_lines),
u AS (UNPIVOT l ON COLUMNS(* EXCLUDE s) INTO NAME c VALUE v),
g AS (SELECT c, v, coalesce(CAST(sum(s) AS DOUBLE), 0) AS total, CAST(sum(s) AS DOUBLE) / count(s) AS mean FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY c ORDER BY total DESC, v) AS most, row_number() OVER (PARTITION BY c ORDER BY total, v) AS least,
             row_number() OVER (PARTITION BY c ORDER BY mean DESC NULLS LAST, v) AS top FROM g)
SELECT c, 'sum', v, total FROM r WHERE most = 1
UNION ALL SELECT c, 'max', v, total FROM r WHERE most = 1
UNION ALL SELECT c, 'min', v, total FROM r WHERE least = 1
UNION ALL SELECT c, 'average', v, mean FROM r WHERE top = 1 AND mean IS NOT NULL
"""

ALL = "*"
UNANSWERED_INTENTS = ["schema", "quality", "profiling"]


def winning_groups(groups: DataFrame, keys: list[str]) -> DataFrame:
    """Per keys and op the winning label: sum and max by largest total, min by smallest, average by largest mean.

    `groups` holds label, total and n (values behind the total). Ties go to the smallest label.
    """
    entry = lambda order, value: F.struct(order.alias("order"), F.col("label").alias("label"), value.alias("value"))
    total, mean = F.col("total"), F.try_divide(F.col("total"), F.col("n"))
    found = groups.groupBy(*keys).agg(F.min(entry(-total, total)).alias("most"), F.min(entry(total, total)).alias("least"),
                                      F.min(F.when(F.col("n") > 0, entry(-mean, mean))).alias("mean"))
    ops = F.array(*[F.struct(F.lit(op).alias("op"), F.col(f"{best}.label").alias("label"), F.col(f"{best}.value").alias("value"))
                    for op, best in (("sum", "most"), ("max", "most"), ("min", "least"), ("average", "mean"))])
    return found.select(*keys, F.inline(ops)).where("label IS NOT NULL")


def text_column_answers(lines: DataFrame) -> DataFrame:
    """The group of each text column that wins by sales, for questions like 'highest region'."""
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in string_columns(lines)])
    groups = lines.select(F.inline(values), "sales").where("label IS NOT NULL").groupBy("column_name", "label").agg(
        money_sum("sales").alias("total"), F.count("sales").alias("n"))
    return winning_groups(groups, ["column_name"])


def _rolled_up(table: DataFrame) -> DataFrame:
    """Each row of (region, year, ...) also for all regions, all years and both."""
    places = F.array(*[F.struct(r.alias("region"), y.alias("year")) for r in (F.col("region"), F.lit(ALL)) for y in (F.col("year"), F.lit(ALL))])
    rest = [c for c in table.columns if c not in ("region", "year")]
    return table.select(F.inline(places), *rest).where("region IS NOT NULL AND year IS NOT NULL")


def line_totals(lines: DataFrame, columns: list[str]) -> DataFrame:
    """(region, year, name, label, n_rows, n, total, low, high) over the lines.

    name is `rows`, a numeric column, a text column (label its value, totals of sales), or
    dimension and measure such as `region sales` (label the lower-cased dimension value).
    """
    none, text = F.lit(None).cast("string"), string_columns(lines)
    fact = lambda name, label, value: F.struct(F.lit(name).alias("name"), label.alias("label"), value.cast("double").alias("value"))
    facts = [fact("rows", none, F.lit(None))]
    facts += [fact(c, F.col(c), F.col("sales")) if c in text else fact(c, none, F.col(c)) for c in columns]
    facts += [fact(f"{d} {m}", F.lower(d), F.col(m)) for d in ("category", "region") for m in ("sales", "profit")]
    labelled = [c for c in columns if c in text] + [f"{d} {m}" for d in ("category", "region") for m in ("sales", "profit")]
    rows = lines.select(F.lower("region").alias("region"), F.year(order_dt(lines)).cast("string").alias("year"), F.inline(F.array(*facts)))
    sums = rows.where(F.col("label").isNotNull() | ~F.col("name").isin(labelled)).groupBy("region", "year", "name", "label").agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n"), money_sum("value").alias("total"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    return _rolled_up(sums).groupBy("region", "year", "name", "label").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high"))


def _distinct_ids(lines: DataFrame) -> DataFrame:
    """(region, year, name, ids): different orders and customers."""
    ids = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("id")) for c in ("order_id", "customer_id")])
    rows = lines.select(F.lower("region").alias("region"), F.year(order_dt(lines)).cast("string").alias("year"), F.inline(ids)).distinct()
    return _rolled_up(rows.where("id IS NOT NULL")).groupBy("region", "year", "name").agg(F.count_distinct("id").alias("ids"))


def answer_questions(turns: DataFrame, lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per user question: what kind of answer it gets, how many lines it asks about, and the number or group.

    A question asks about the lines of the region and year it names. status is no_data, other (about
    the table, not its numbers), distinct, rows, number, group, slice or unclear, whichever holds first.
    """
    tags = tag_questions(turns, columns).dropDuplicates(["conv_id", "turn"])
    meant = match_dimension_values(turns, lines, columns).select("conv_id", "turn", "dimension", "matched", "measure")
    simple = F.create_map(*[x for c in columns for x in (F.lit("".join(filter(str.isalnum, c.lower()))), F.lit(c))])
    asked = tags.join(meant, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "intent", "operation", "metric", "dimension", "matched", "measure", F.coalesce("region", F.lit(ALL)).alias("region"),
        F.coalesce("year", F.lit(ALL)).alias("year"), simple[norm_alnum(F.col("metric"))].alias("name"))
    numeric, text = numeric_columns(lines), string_columns(lines)
    # Only columns that some question wants a number or group of are summed; many are just mentioned or counted.
    named = [r.name for r in tags.where("operation NOT IN ('', 'count')").select(simple[norm_alnum(F.col("metric"))].alias("name")).distinct().collect() if r.name in numeric + text]

    totals, place = line_totals(lines, named), ["region", "year"]
    rows = totals.where("name = 'rows'").select(*place, "n_rows")
    numbers = totals.where(F.col("name").isin([c for c in named if c in numeric])).select(*place, "name", "total", "n", "low", "high")
    groups = winning_groups(totals.where(F.col("name").isin([c for c in named if c in text])), [*place, "name"]).select(
        *place, "name", F.col("op").alias("operation"), F.col("label").alias("group"), F.col("value").alias("group_value"))
    slices = totals.where(F.col("name").contains(" ")).select(
        *place, F.split("name", " ")[0].alias("dimension"), F.split("name", " ")[1].alias("measure"), F.col("label").alias("matched"),
        F.col("total").alias("slice"))
    found = (asked.join(rows, place, "left").join(_distinct_ids(lines), [*place, "name"], "left").join(numbers, [*place, "name"], "left")
             .join(groups, [*place, "name", "operation"], "left").join(slices, [*place, "dimension", "measure", "matched"], "left"))

    is_text = lambda names: F.coalesce(F.col("name").isin(names), F.lit(False))
    operation, n_rows = F.coalesce("operation", F.lit("")), F.coalesce("n_rows", F.lit(0))
    status = (F.when(n_rows == 0, "no_data").when(F.col("intent").isin(UNANSWERED_INTENTS), "other")
              .when(operation.isin("sum", "count") & is_text(["order_id", "customer_id"]), "distinct")
              .when((operation == "count") | (F.col("metric") == "records"), "rows")
              .when((operation != "") & is_text(numeric), "number").when((operation != "") & is_text(text), "group")
              .when(F.col("matched").isNotNull(), "slice").otherwise("unclear"))
    number: Column = (F.when(operation == "sum", F.coalesce("total", F.lit(0.0))).when(operation == "average", F.try_divide("total", "n"))
                      .when(operation == "max", F.col("high")).when(operation == "min", F.col("low")))
    kind = F.col("status")
    return found.withColumn("status", status).select(
        "conv_id", "turn", "status", n_rows.cast("long").alias("n_rows"),
        F.when(kind == "group", F.col("group")).when(kind == "slice", F.col("matched")).alias("label"),
        F.when(kind == "distinct", F.coalesce("ids", F.lit(0)).cast("double")).when(kind == "rows", n_rows.cast("double"))
        .when(kind == "number", number).when(kind == "group", F.col("group_value")).when(kind == "slice", F.coalesce("slice", F.lit(0.0))).alias("value"))
