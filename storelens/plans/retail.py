"""Retail analysis jobs over the order-line table.

Each job takes a session and the folder holding the service's Parquet tables and
returns a lazy DataFrame; nothing is computed until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import answers, breakdowns, correlation, customers, filters, kpis, rankings, timeseries
from storelens.sources.tables import order_lines, raw_order_lines


def breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.breakdown(order_lines(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.category_performance(order_lines(spark, tables_dir))


def segment_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.segment_performance(order_lines(spark, tables_dir))


def region_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.region_performance(order_lines(spark, tables_dir))


def margin_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.margin_by_group(order_lines(spark, tables_dir))


def ship_mode_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.ship_mode_performance(order_lines(spark, tables_dir))


def discount_brackets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.discount_brackets(order_lines(spark, tables_dir))


def group_impacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.group_impacts(order_lines(spark, tables_dir))


def share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.share_of_total(order_lines(spark, tables_dir))


def frequency_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.frequency_share(order_lines(spark, tables_dir))


def mean_by_group(spark: SparkSession, tables_dir: str, group_col: str = "segment",
                  measure: str = "sales") -> DataFrame:
    return breakdowns.mean_by_group(order_lines(spark, tables_dir), group_col, measure)


def fact_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.fact_sheet(order_lines(spark, tables_dir))


def filtered_rows(spark: SparkSession, tables_dir: str, category="All", region="All", year="All",
                  profit="All") -> DataFrame:
    return filters.filtered_rows(raw_order_lines(spark, tables_dir), category, region, year, profit)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.filter_options(order_lines(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.preview_rows(raw_order_lines(spark, tables_dir))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return filters.sample_rows(raw_order_lines(spark, tables_dir), n, seed)


def filter_loose(spark: SparkSession, tables_dir: str, region: str = "west",
                 year: int = 2024) -> DataFrame:
    return filters.filter_loose(raw_order_lines(spark, tables_dir), region, year)


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.calendar_columns(raw_order_lines(spark, tables_dir))


def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.sales_kpis(order_lines(spark, tables_dir))


def kpi_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.kpi_cards(order_lines(spark, tables_dir))


def row_weighted_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.row_weighted_kpis(order_lines(spark, tables_dir))


def leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.leaders(order_lines(spark, tables_dir))


def loss_and_discount_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.loss_and_discount_share(order_lines(spark, tables_dir))


def slice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.slice_summary(order_lines(spark, tables_dir))


def scalar_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.scalar_aggregate(order_lines(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.approx_distinct_counts(order_lines(spark, tables_dir))


def top_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_groups(order_lines(spark, tables_dir))


def product_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.product_leaderboards(order_lines(spark, tables_dir))


def loss_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.loss_products(order_lines(spark, tables_dir))


def customer_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.customer_leaderboards(order_lines(spark, tables_dir))


def geo_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.geo_leaderboards(order_lines(spark, tables_dir))


def ranked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.ranked_items(order_lines(spark, tables_dir))


def period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.period_totals(order_lines(spark, tables_dir))


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.mom_growth(order_lines(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.monthly_volume(order_lines(spark, tables_dir))


def month_of_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.month_of_year_totals(order_lines(spark, tables_dir))


def year_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.year_month_matrix(order_lines(spark, tables_dir))


def latest_vs_prior_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.latest_vs_prior_year(order_lines(spark, tables_dir))


def region_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.region_month_matrix(order_lines(spark, tables_dir))


def mean_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.mean_over_time(order_lines(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.correlation_matrix(order_lines(spark, tables_dir))


def top_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.top_correlations(order_lines(spark, tables_dir))


def strongest_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.strongest_correlation(order_lines(spark, tables_dir))


def linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.linear_fit(order_lines(spark, tables_dir))


def order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.order_cohorts(order_lines(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_value_scores(order_lines(spark, tables_dir))


def product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.product_pairs(order_lines(spark, tables_dir))


def text_column_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answers.text_column_answers(order_lines(spark, tables_dir))
