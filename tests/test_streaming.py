"""Live aggregates equal the batch result, and a restart never counts a file twice."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.operators import findings, kpis
from storelens.functions.numeric import nan_to_null_columns
from storelens.operators.filters import filter_dashboard
from storelens.sources.tables import order_lines, raw_order_lines
from storelens.streaming import live


@pytest.fixture()
def landing(spark, sf001, tmp_path):
    """The order lines split into three landed files, plus one held back for later."""
    raw = raw_order_lines(spark, sf001).withColumn("_part", F.col("row_id") % 4)
    folder = tmp_path / "landing"
    for part in range(3):
        raw.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(str(folder / f"batch{part}"))
    later = raw.where(F.col("_part") == 3).drop("_part")
    return folder, later


def _land_all(spark, folder):
    return spark.read.parquet(str(folder / "batch*"))


def test_live_kpis_equal_batch_and_resume(spark, landing, tmp_path):
    folder, later = landing
    source = str(folder / "batch*")
    query, state = live.run_live_kpis(spark, source, str(tmp_path / "state"), {"region": "West"})
    query.awaitTermination()
    seen = _land_all(spark, folder)
    expected = kpis.overall_kpis(filter_dashboard(order_lines_like(seen), region="West")).first()
    got = live.read_snapshot(spark, state).first()
    for c in kpis.SALES_KPI_COLUMNS:
        assert got[c] == pytest.approx(expected[c]), c

    later.coalesce(1).write.parquet(str(folder / "batch3"))
    query, state = live.run_live_kpis(spark, source, str(tmp_path / "state"), {"region": "West"})
    query.awaitTermination()
    everything = _land_all(spark, folder)
    expected = kpis.overall_kpis(filter_dashboard(order_lines_like(everything), region="West")).first()
    got = live.read_snapshot(spark, state).first()
    for c in kpis.SALES_KPI_COLUMNS:
        assert got[c] == pytest.approx(expected[c]), c
    overall = kpis.overall_kpis(filter_dashboard(order_lines_like(everything), region="West"))
    rules = [r.rule for r in findings.kpi_insights(overall, keys=[]).orderBy("position").collect()]
    assert list(got["findings"]) == rules


def order_lines_like(df):
    return nan_to_null_columns(df)


def test_live_breakdowns_equal_batch(spark, landing, tmp_path):
    folder, _ = landing
    query, state = live.run_live_breakdowns(spark, str(folder / "batch*"), str(tmp_path / "state2"))
    query.awaitTermination()
    got = {(r.dimension, r.label): (r.sales, r.rank) for r in live.read_snapshot(spark, state).collect()}
    lines = order_lines_like(_land_all(spark, folder))
    by_cat = {r.category: r.s for r in lines.where(F.col("category").isNotNull()).groupBy("category")
              .agg(F.sum("sales").alias("s")).collect()}
    for cat, s in by_cat.items():
        assert got[("category", cat)][0] == pytest.approx(s or 0.0)
    tops = [k for k, v in got.items() if k[0] == "top_items"]
    assert len(tops) == 5 and sorted(v[1] for k, v in got.items() if k[0] == "top_items") == [1, 2, 3, 4, 5]


def test_reads_table_file(spark, sf001):
    assert order_lines(spark, sf001).count() == raw_order_lines(spark, sf001).count()


def test_huge_and_tiny_sales_keep_the_streams_running(spark, sf001, tmp_path):
    lines = raw_order_lines(spark, sf001).limit(40).withColumn("sales", F.when(F.col("row_id") % 3 == 0, 1e19).when(
        F.col("row_id") % 3 == 1, 1e-9).otherwise(F.col("sales"))).withColumn("category", F.lit("Technology"))
    lines.write.parquet(str(tmp_path / "landing" / "one"))
    expected = spark.read.parquet(str(tmp_path / "landing" / "one")).agg(F.sum("sales")).first()[0]
    query, state = live.run_live_kpis(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "kpis"))
    query.awaitTermination()
    assert live.read_snapshot(spark, state).first().total_sales == pytest.approx(expected)
    query, state = live.run_live_breakdowns(spark, str(tmp_path / "landing" / "*"), str(tmp_path / "groups"))
    query.awaitTermination()
    assert live.read_snapshot(spark, state).where("dimension = 'category'").first().sales == pytest.approx(expected)


def test_a_repeated_batch_changes_nothing_and_keys_count_once(spark, sf001, tmp_path):
    lines, state = raw_order_lines(spark, sf001), str(tmp_path / "state")
    handle = live.kpi_batch_handler(state, {})
    first, second = lines.where("row_id % 2 = 0"), lines.where("row_id % 3 = 0")
    handle(first, 0)
    handle(second, 1)
    expected = first.unionByName(second).select("order_id").distinct().where("order_id IS NOT NULL").count()
    files = live.read_snapshot(spark, state).inputFiles()
    handle(second, 1)
    assert live.read_snapshot(spark, state).first().n_orders == expected and live.read_snapshot(spark, state).inputFiles() == files
    # A stop between the totals and the snapshot: the batch runs again from the same base.
    live._write_batch(live.kpi_partial(second).withColumns({"n_orders": F.lit(99), "n_customers": F.lit(99)}), f"{state}/totals", 2)
    handle(second, 2)
    assert live.read_snapshot(spark, state).first().n_orders == expected
