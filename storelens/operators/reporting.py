"""KPI cards for any table and display formatting of metric values.

Generic cards are chosen from the schema and computed with single aggregates; the
card list is bounded (at most twelve), so it is assembled from collected summaries.
Formatting and parsing are column expressions, applied to any number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.numeric import money_mean, money_sum, numeric_columns, string_columns
from storelens.functions.roles import name_tokens
from storelens.operators.correlation import first_top_pair, pair_summary

# Name fragments that mark a numeric column as an amount worth summing.
AMOUNT_FRAGMENTS = ["sales", "revenue", "profit", "amount", "total", "cost", "qty", "quantity", "volume",
                    "budget"]
# Whole name tokens that mark a numeric column as an identifier rather than a measure.
ID_TOKENS = {"id", "index", "code"}

CARD_SCHEMA = "position int, card string, label string, value double"


def generic_kpis(df: DataFrame, max_cards: int = 12) -> DataFrame:
    """Up to ``max_cards`` KPI cards chosen from the schema, from two aggregates: one for the
    card statistics and column pairs, one for the mode of the first varied text column."""
    nums = [c for c in numeric_columns(df) if not (ID_TOKENS & set(name_tokens(c)))]
    amounts = [c for c in nums if any(f in c.lower() for f in AMOUNT_FRAGMENTS)][:3]
    others = [c for c in nums if c not in amounts][:3]
    text = string_columns(df)
    aggs = {"__rows": F.count(F.lit(1))}
    for i, c in enumerate(amounts):
        aggs[f"s{i}"] = money_sum(F.col(f"`{c}`"))
        aggs[f"m{i}"] = money_mean(F.col(f"`{c}`"))
    for i, c in enumerate(others):
        v = F.col(f"`{c}`").cast("double")
        aggs[f"o{i}"] = money_mean(v)
        aggs[f"r{i}"] = F.max(v) - F.min(v)
    lower = {c.lower(): c for c in nums}
    if "revenue" in lower and "cost" in lower:
        aggs["rev"] = money_sum(F.col(f"`{lower['revenue']}`"))
        aggs["cost"] = money_sum(F.col(f"`{lower['cost']}`"))
    if "revenue" in lower and "profit" in lower:
        aggs["rev2"] = money_sum(F.col(f"`{lower['revenue']}`"))
        aggs["prof"] = money_sum(F.col(f"`{lower['profit']}`"))
    for i, c in enumerate(text):
        # More than one distinct value exactly when the smallest differs from the largest.
        aggs[f"t{i}"] = F.min(F.col(f"`{c}`")) < F.max(F.col(f"`{c}`"))
    times = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))][:1]
    for c in times:
        aggs["days"] = F.timestamp_diff("DAY", F.min(F.col(f"`{c}`")), F.max(F.col(f"`{c}`")))
    pairs, stats = pair_summary(df, aggs)
    cards = [("records", None, float(stats["__rows"]))]
    for i, c in enumerate(amounts):
        cards += [("sum", c, stats[f"s{i}"]), ("mean", c, stats[f"m{i}"])]
    if stats.get("rev") and stats["rev"] > 0:
        cards.insert(1, ("gross_margin", None, (stats["rev"] - stats["cost"]) / stats["rev"]))
    if stats.get("rev2") and stats["rev2"] > 0:
        cards.insert(2, ("profit_margin", None, stats["prof"] / stats["rev2"]))
    for i, c in enumerate(others):
        cards += [("mean", c, stats[f"o{i}"]), ("range", c, stats[f"r{i}"])]
    top = first_top_pair(pairs)
    if top:
        cards.append(("top_correlation", f"{top['col_a']},{top['col_b']}", float(top["r"])))
    varied = [c for i, c in enumerate(text) if stats[f"t{i}"]]
    if varied:
        col = F.col(f"`{varied[0]}`")
        counts = df.where(col.isNotNull()).groupBy(col.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        m = counts.agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v").alias("v"))).alias("m")).first()["m"]
        cards.append(("mode", m["v"], float(-m["neg"])))
    cards += [("span", c, stats["days"]) for c in times]
    rows = [(i + 1, card, label, None if value is None else float(value))
            for i, (card, label, value) in enumerate(cards[:max_cards])]
    return df.sparkSession.createDataFrame(rows, CARD_SCHEMA)


PERCENT_FRAGMENTS = ["percentage", "rate", "margin", "discount"]
CURRENCY_FRAGMENTS = ["price", "cost", "revenue", "sales", "amount", "profit"]


def _fixed(v: Column, digits: int) -> Column:
    """Fixed-point text of v rounded half-even to ``digits`` places."""
    return F.format_string(f"%.{digits}f", F.bround(v, digits))


def format_metric(name: Column, value: Column) -> Column:
    """Display text: percent for rate-like names, K/M/B abbreviations, '$' for money names."""
    lname = F.lower(name)
    is_pct = F.exists(F.array(*[F.lit(f) for f in PERCENT_FRAGMENTS]), lambda f: F.instr(lname, f) > 0)
    is_money = F.exists(F.array(*[F.lit(f) for f in CURRENCY_FRAGMENTS]), lambda f: F.instr(lname, f) > 0)
    a = F.abs(value)
    pct_text = F.concat(F.when((a <= 1) & (value != 0), _fixed(value * 100, 1)).otherwise(_fixed(value, 1)),
                        F.lit("%"))
    plain = (F.when(a >= 1e9, F.concat(_fixed(value / 1e9, 2), F.lit("B")))
             .when(a >= 1e6, F.concat(_fixed(value / 1e6, 2), F.lit("M")))
             .when(a >= 1e3, F.concat(_fixed(value / 1e3, 1), F.lit("K")))
             .when(value != F.floor(value), _fixed(value, 2))
             .otherwise(F.format_string("%d", value.cast("long"))))
    plain = F.when(is_money, F.concat(F.lit("$"), plain)).otherwise(plain)
    return F.when(value.isNull(), F.lit(None)).when(is_pct, pct_text).otherwise(plain)


def parse_metric(text: Column) -> Column:
    """Display text back to a number: strip ',', '$', '%'; expand B, M, K; NULL when not a number."""
    t = F.translate(F.trim(text), ",$%", "")
    t = F.regexp_replace(F.regexp_replace(F.regexp_replace(t, "B", "e9"), "M", "e6"), "[Kk]", "e3")
    return t.try_cast("double")


def unpivot_numeric(df: DataFrame, keys: list[str]) -> DataFrame:
    nums = [c for c in numeric_columns(df) if c not in keys]
    return df.select(*keys, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                          F.col(c).cast("double").alias("value"))
                                                 for c in nums])).alias("_x")).select(*keys, "_x.*")


def format_metrics(long: DataFrame) -> DataFrame:
    return long.withColumn("display", format_metric(F.col("column_name"), F.col("value")))


def parse_metrics(formatted: DataFrame) -> DataFrame:
    return formatted.withColumn("parsed", parse_metric(F.col("display")))
