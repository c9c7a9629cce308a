"""Plan properties: filters reach the scan, no Python in aggregate plans, results ignore partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.operators import breakdowns, kpis
from storelens.plans import retail
from storelens.sources.tables import order_lines
from tests.conftest import assert_rows_close, rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark, sf01):
    plan = _plan(retail.filtered_rows(spark, sf01, "Technology", "West", "All", "All"))
    assert "PushedFilters" in plan and "EqualTo(category,Technology)" in plan and "EqualTo(region,West)" in plan


def test_projection_is_pruned(spark, sf01):
    plan = _plan(retail.region_performance(spark, sf01))
    assert "ReadSchema: struct<region:string,sales:double,profit:double>" in plan


@pytest.mark.parametrize("job", [retail.sales_kpis, retail.breakdown, retail.top_groups, retail.period_totals])
def test_no_python_workers(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_partitioning_does_not_change_results(spark, sf01):
    lines = order_lines(spark, sf01)
    spread = lines.repartition(13)
    assert_rows_close(rows_of(kpis.sales_kpis(spread)), rows_of(kpis.sales_kpis(lines)))
    assert_rows_close(rows_of(breakdowns.breakdown(spread)), rows_of(breakdowns.breakdown(lines)))


def test_shares_sum_to_100(spark, sf01):
    shares = retail.share_of_total(spark, sf01).groupBy("dimension").agg(F.sum("share_pct").alias("s")).collect()
    for r in shares:
        assert r.s == pytest.approx(100.0, abs=0.5)


def test_csv_export_round_trips(spark, sf01, tmp_path):
    from storelens.plans import reports
    from storelens.sources.tables import raw_order_lines

    out = str(tmp_path / "export")
    back = reports.export_filtered_csv(spark, sf01, "Technology", "West", 2023, "Profitable", output_dir=out)
    stored = retail.filtered_rows(spark, sf01, "Technology", "West", 2023, "Profitable")
    assert back.count() == stored.count() > 0
    by_id = {r.row_id: r for r in stored.collect()}
    for r in back.collect():
        original = by_id[int(r.row_id)]
        assert r.order_date == original.order_date and r.product_name == original.product_name
        assert float(r.sales) == original.sales and float(r.profit) == original.profit
    header = open(next(p for p in (tmp_path / "export").iterdir() if p.suffix == ".csv")).readline().strip()
    assert header == ",".join(f'"{c}"' for c in raw_order_lines(spark, sf01).columns)


def test_quality_csv_round_trip(spark, sf01, tmp_path):
    from storelens.operators import quality
    from storelens.plans import reports
    from storelens.sources.tables import raw_order_lines

    back = reports.export_quality_csv(spark, sf01, output_dir=str(tmp_path / "q"))
    direct = quality.missing_report(raw_order_lines(spark, sf01))
    assert_rows_close(rows_of(back), rows_of(direct))
    assert (tmp_path / "q" / "profile").exists()


def test_report_tables_by_month_start_from_one_sum(spark, sf001, tmp_path, monkeypatch):
    from storelens.plans import reports

    starts, build = {}, reports.report_tables

    def watched(lines):
        tables = build(lines)
        for name, table in tables.items():
            leaves = table._jdf.queryExecution().withCachedData().collectLeaves()
            starts[name] = {leaves.apply(i).output().mkString(",").split("#")[0] for i in range(leaves.size())}
        return tables

    monkeypatch.setattr(reports, "report_tables", watched)
    counts = {r.table_name: r.n_rows for r in reports.scheduled_report_tables(spark, sf001, output_dir=str(tmp_path)).collect()}
    by_month = ["monthly_growth", "monthly_volume", "year_month", "forecast"]
    assert [starts[name] for name in by_month] == [{"period"}] * 4 and starts["profit_vs_sales"] == {"row_id"}
    assert counts["year_month"] == retail.year_month_matrix(spark, sf001).count() and counts["forecast"] == 6
