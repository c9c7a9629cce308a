"""Live dashboard jobs: streaming KPIs and breakdowns over order lines as they land.

Run with ``once=False`` for a service that refreshes every 30 seconds; the default
processes everything that has landed and stops, which also resumes a stopped stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.session import job_output_dir
from storelens.sources.tables import stream_source
from storelens.streaming import current_lines, live


def _filters(category, region, year, profit) -> dict:
    return {"category": category, "region": region, "year": year, "profit": profit}


def live_kpis(spark: SparkSession, tables_dir: str, category="All", region="All", year="All", profit="All",
              state_root: str | None = None, once: bool = True) -> DataFrame:
    root = state_root or job_output_dir(spark, "live_kpis")
    query, state = live.run_live_kpis(spark, stream_source(spark, tables_dir, "order_lines"), root,
                                      _filters(category, region, year, profit), once=once)
    if once:
        query.awaitTermination()
    return live.read_snapshot(spark, state)


def live_breakdowns(spark: SparkSession, tables_dir: str, category="All", region="All", year="All",
                    profit="All", state_root: str | None = None, once: bool = True) -> DataFrame:
    root = state_root or job_output_dir(spark, "live_breakdowns")
    query, state = live.run_live_breakdowns(spark, stream_source(spark, tables_dir, "order_lines"), root,
                                            _filters(category, region, year, profit), once=once)
    if once:
        query.awaitTermination()
    return live.read_snapshot(spark, state)


def current_order_lines(spark: SparkSession, tables_dir: str, state_root: str | None = None, once: bool = True) -> DataFrame:
    """The newest version of every order and product among all order lines landed so far."""
    root = state_root or job_output_dir(spark, "current_order_lines")
    query, state = current_lines.run_current_lines(spark, stream_source(spark, tables_dir, "order_lines"), root, once=once)
    if once:
        query.awaitTermination()
    return current_lines.read_current_lines(spark, state)
