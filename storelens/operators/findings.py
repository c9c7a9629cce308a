"""Rule-based findings and recommendations.

Sales tables get findings from their headline KPIs (per category and overall, as
columns of the KPI table, so any number of groups is handled in Spark). Other tables
get a short list built from whole-table summaries (shape, strongest pair, commonest
value, duplicates, missing cells), each a single aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import money_mean, money_sum, numeric_columns, string_columns
from storelens.functions.roles import dashboard_roles
from storelens.operators.filters import role_date
from storelens.operators.correlation import first_top_pair, pair_summary, strongest_pair
from storelens.operators.profiling import extra_copies, missing_cells_expr


def _fired(rules: list) -> F.Column:
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def insight_rules(kpis: DataFrame) -> F.Column:
    """Array of fired insight rule names for each KPI row, in rule order."""
    c = F.col
    core = [
        F.when(c("total_profit") < 0, "profit_negative").when(c("total_profit") > 0, "profit_positive"),
        F.when(c("mean_discount") > 0.2, "discount_high").when(c("mean_discount") > 0.1, "discount_moderate"),
        F.when(c("mean_delay_days") > 5, "slow_shipping"),
        F.when(c("n_customers") > 500, "broad_customer_base"),
        F.when(c("sales_per_order") > 400, "high_order_value"),
    ]
    fired = _fired(core)
    neutral = F.when((F.size(fired) == 0) & (c("total_sales") > 0) & (c("n_orders") > 0),
                     F.array(F.lit("neutral"))).otherwise(F.array().cast("array<string>"))
    return F.concat(fired, neutral)


def recommendation_rules(kpis: DataFrame) -> F.Column:
    c = F.col
    return _fired([
        F.when(c("mean_discount") > 0.2, "review_discounts"),
        F.when(c("mean_delay_days") > 5, "improve_shipping"),
        F.when(c("total_profit") > 0, "grow_profit").when(c("total_profit") < 0, "fix_losses"),
        F.when(c("sales_per_order") > 400, "raise_order_value"),
        F.when(c("n_customers") > 500, "retain_customers"),
    ])


def _explode_rules(kpis: DataFrame, rules: F.Column, keys: list[str]) -> DataFrame:
    return kpis.select(*keys, F.posexplode(rules).alias("p", "rule")).select(
        *keys, (F.col("p") + 1).cast("int").alias("position"), "rule")


def kpi_insights(kpis: DataFrame, keys: list[str] = ["category"]) -> DataFrame:
    return _explode_rules(kpis, insight_rules(kpis), keys)


def kpi_recommendations(kpis: DataFrame, keys: list[str] = ["category"]) -> DataFrame:
    return _explode_rules(kpis, recommendation_rules(kpis), keys)


def _table_facts(df: DataFrame) -> dict:
    """Whole-table summaries shared by the generic findings: rows, copies and missing cells,
    column pairs with the first numeric mean, and value counts of the first text column."""
    nums = numeric_columns(df)
    text = string_columns(df)
    stats = df.agg(F.count(F.lit(1)).alias("rows"), missing_cells_expr(df).alias("missing")).crossJoin(extra_copies(df)).first()
    facts = {"rows": stats["rows"], "dups": stats["duplicate_rows"], "missing": stats["missing"],
             "columns": len(df.columns), "nums": nums, "text": text}
    extra = {"mean_first": money_mean(F.col(f"`{nums[0]}`"))} if nums else {}
    pairs, extras = pair_summary(df, extra)
    facts["mean_first"] = extras.get("mean_first")
    facts["strongest"] = strongest_pair(pairs)
    facts["top_pair"] = first_top_pair(pairs)
    if text:
        t = F.col(f"`{text[0]}`")
        counts = df.groupBy(t.alias("v")).agg(F.count(F.lit(1)).alias("n"))
        # Most frequent value, ties to the smallest: once over stored values, once with NULL read as 'None'.
        m = counts.agg(
            F.min(F.when(F.col("v").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("v").alias("v"))))
            .alias("stored"),
            F.min(F.when(F.col("v").isNotNull() & (F.col("v") != "None"),
                         F.struct((-F.col("n")).alias("k"), F.col("v").alias("v")))).alias("other"),
            F.coalesce(F.sum(F.when(F.col("v").isNull() | (F.col("v") == "None"), F.col("n"))), F.lit(0))
            .alias("none_n")).first()
        facts["mode_nonnull"] = (m["stored"]["v"], -m["stored"]["k"]) if m["stored"] else None
        candidates = ([(-m["other"]["k"], m["other"]["v"])] if m["other"] else []) + \
            ([(m["none_n"], "None")] if m["none_n"] else [])
        best = min(candidates, key=lambda c: (-c[0], c[1].encode("utf-8"))) if candidates else None
        facts["commonest"] = (best[1], best[0]) if best else None
    roles = dashboard_roles(df)
    facts["date_and_measure"] = bool(roles.date and roles.measure)
    facts["roles"] = roles
    return facts


def _peak_period(df: DataFrame, roles) -> tuple | None:
    period = F.date_format(F.trunc(role_date(df, roles), "month"), "yyyy-MM")
    g = (df.where(period.isNotNull()).groupBy(period.alias("p"))
         .agg(money_sum(F.col(f"`{roles.measure}`")).alias("v")))
    best = g.agg(F.min(F.struct((-F.col("v")).alias("k"), F.col("p").alias("p"))).alias("m")).first()["m"]
    return (best["p"], -best["k"]) if best else None


FINDING_SCHEMA = "position int, rule string, subject string, value double"


def generic_insights(df: DataFrame, limit: int = 6) -> DataFrame:
    f = _table_facts(df)
    cand = [("shape", None, float(f["rows"]))]
    if f["date_and_measure"]:
        peak = _peak_period(df, f["roles"])
        if peak:
            cand.append(("peak_period", peak[0], float(peak[1])))
    if f["nums"] and f["mean_first"] is not None:
        cand.append(("mean_first_numeric", f["nums"][0], float(f["mean_first"])))
    if f["strongest"]:
        s = f["strongest"]
        cand.append(("strongest_pair", f"{s['col_a']},{s['col_b']}", abs(float(s["r"]))))
    if f["text"] and f.get("commonest"):
        cand.append(("commonest_value", f["commonest"][0], float(f["commonest"][1])))
    if f["dups"] > 0:
        cand.append(("duplicates", None, float(f["dups"])))
    if f["missing"] > 0:
        cand.append(("missing_cells", None, float(f["missing"])))
    rows = [(i + 1, r, s, v) for i, (r, s, v) in enumerate(cand[:limit])]
    return df.sparkSession.createDataFrame(rows, FINDING_SCHEMA)


def generic_recommendations(df: DataFrame, limit: int = 5, missing_share: float = 0.05) -> DataFrame:
    f = _table_facts(df)
    cells = f["rows"] * f["columns"]
    cand = []
    if cells and f["missing"] / cells > missing_share:
        cand.append(("fix_missing", None))
    if f["dups"] > 0:
        cand.append(("remove_duplicates", None))
    if f["date_and_measure"]:
        cand.append(("track_over_time", None))
    if f["strongest"]:
        cand.append(("investigate_pair", f"{f['strongest']['col_a']},{f['strongest']['col_b']}"))
    if f["text"]:
        cand.append(("break_down_by", f["text"][0]))
    if not cand:
        cand.append(("stable", None))
    rows = [(i + 1, r, s) for i, (r, s) in enumerate(cand[:limit])]
    return df.sparkSession.createDataFrame(rows, "position int, rule string, subject string")


def statistical_highlights(df: DataFrame) -> DataFrame:
    f = _table_facts(df)
    cand = [("shape", None, float(f["rows"]))]
    if f["top_pair"]:
        t = f["top_pair"]
        cand.append(("top_pair", f"{t['col_a']},{t['col_b']}", float(t["r"])))
    if f["text"] and f.get("mode_nonnull"):
        cand.append(("mode_first_text", f["mode_nonnull"][0], float(f["mode_nonnull"][1])))
    if f["nums"] and f["mean_first"] is not None:
        cand.append(("mean_first_numeric", f["nums"][0], float(f["mean_first"])))
    cand.append(("missing_cells", None, float(f["missing"])))
    rows = [(i + 1, r, s, v) for i, (r, s, v) in enumerate(cand)]
    return df.sparkSession.createDataFrame(rows, FINDING_SCHEMA)

