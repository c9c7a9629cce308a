"""One key holding a third of all rows: results stay exact and aggregates combine map-side.

The order lines here are made up for the test.
"""

from __future__ import annotations

import pandas as pd
import pytest

from storelens.operators import breakdowns, kpis, rankings


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        rows.append((i, f"O{i // 2}", "C-HOT" if hot else f"C{i % 97}", "HOT Co" if hot else f"Name {i % 97}",
                     ["Consumer", "Corporate", None][i % 3 if not hot else 0], ["East", "West"][i % 2],
                     "Tech" if i % 5 else None, float(i % 50) + 0.25, float(i % 7) - 2.5, i % 4 + 1, 0.1 * (i % 3),
                     "01/02/2024", "05/02/2024"))
    schema = ("row_id long, order_id string, customer_id string, customer_name string, segment string, "
              "region string, category string, sales double, profit double, quantity long, discount double, "
              "order_date string, ship_date string")
    return spark.createDataFrame(rows, schema).repartition(6), pd.DataFrame(rows, columns=[
        c.split()[0] for c in schema.split(", ")])


def test_customer_boards_under_skew(skewed):
    df, frame = skewed
    got = {(r.board, r.rank): r for r in rankings.customer_leaderboards(df).collect()}
    per = frame.groupby(["customer_id", "customer_name"]).agg(sales=("sales", "sum"), n_orders=("order_id", "nunique"))
    top = per.sort_values(["sales"], ascending=False).iloc[0]
    assert got[("sales", 1)].customer_id == "C-HOT"
    assert got[("sales", 1)].sales == pytest.approx(top["sales"])
    assert got[("orders", 1)].n_orders == per.loc[("C-HOT", "HOT Co"), "n_orders"]


def test_segment_counts_under_skew(skewed):
    df, frame = skewed
    got = {r.segment: r for r in breakdowns.segment_performance(df).collect()}
    for seg, part in frame.dropna(subset=["segment"]).groupby("segment"):
        assert got[seg].n_customers == part["customer_id"].nunique()
        assert got[seg].n_orders == part["order_id"].nunique()
        assert got[seg].total_sales == pytest.approx(part["sales"].sum())


def test_kpis_combine_partially(skewed):
    df, _ = skewed
    plan = kpis.sales_kpis(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan


def test_top_labels_are_limited_before_the_shuffle(spark):
    rows = [("item", f"i{k}", float(k % 7)) for k in range(20)] + [("region", f"r{k}", 1.0) for k in range(9)]
    top = kpis.keep_top(spark.createDataFrame(rows, "dimension string, label string, value double"), "item", "value", 3)
    got = sorted((r.dimension, r.label, r["rank"]) for r in top.collect())
    assert got == [("item", "i12", 3), ("item", "i13", 1), ("item", "i6", 2)] + [("region", f"r{k}", None) for k in range(9)]
    assert "WindowGroupLimit" in top._jdf.queryExecution().executedPlan().toString()


def test_orders_and_customers_are_counted_apart(skewed):
    plan = kpis.sales_kpis(skewed[0])._jdf.queryExecution().executedPlan().toString()
    keys = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert keys and not any("order_id" in line and "customer_id" in line for line in keys)
