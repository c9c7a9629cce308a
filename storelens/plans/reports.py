"""Report-building jobs: KPI cards, metric display, quality assessment, exports and the scheduled build.

Jobs that produce several tables read the input once (persisted) and write each table
to its own folder under one run folder; a rerun of the same run replaces that folder.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions.aliases import conform_names
from storelens.functions.roles import dashboard_roles
from storelens.operators import breakdowns, catalog, correlation, filters, findings, profiling, quality, rankings
from storelens.operators import reporting, timeseries
from storelens.operators.breakdowns import category_performance
from storelens.plans.forecasting import KEY, sales_series
from storelens.operators import forecast as fc
from storelens.session import job_output_dir
from storelens.sources.tables import order_lines, raw_order_lines


def generic_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.generic_kpis(order_lines(spark, tables_dir))


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = reporting.unpivot_numeric(category_performance(order_lines(spark, tables_dir)), ["category"])
    return reporting.format_metrics(long).select("category", "column_name", "value", "display")


def parse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.parse_metrics(format_metrics(spark, tables_dir)).select(
        "category", "column_name", "display", "parsed")


def quality_assessment(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """All quality checks on one persisted read of the table; writes the part tables and a summary."""
    out = output_dir or job_output_dir(spark, "quality_assessment")
    df = raw_order_lines(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parts = quality.quality_parts(df)
        score = quality.score_from_parts(parts)
        warnings = quality.warnings_from_parts(parts, score)
        missing = quality.missing_report(df)
        missing.write.mode("overwrite").parquet(f"{out}/missing")
        spark.createDataFrame([tuple(o[k] for k in ("column_name", "q1", "q3", "iqr", "lower_fence", "upper_fence",
                                                     "outlier_count", "outlier_pct")) for o in parts["outliers"]],
                              "column_name string, q1 double, q3 double, iqr double, lower_fence double, "
                              "upper_fence double, outlier_count long, outlier_pct double") \
            .write.mode("overwrite").parquet(f"{out}/outliers")
        spark.createDataFrame([(i["column_name"], i["issue"], i["count"], i["share"]) for i in parts["issues"]],
                              "column_name string, issue string, count long, share double") \
            .write.mode("overwrite").parquet(f"{out}/inconsistencies")
        spark.createDataFrame(warnings, "position int, severity string, rule string, column_name string") \
            .write.mode("overwrite").parquet(f"{out}/warnings")
        missing_cells = sum(m for _, m in parts["missing"])
        summary = spark.createDataFrame(
            [(score["score"], score["grade"], len(warnings), sum(1 for w in warnings if w[1] == "Critical"),
              parts["duplicate_rows"], missing_cells, sum(1 for o in parts["outliers"] if o["outlier_count"] > 0),
              len(parts["issues"]))],
            "score double, grade string, n_warnings long, n_critical long, duplicate_rows long, "
            "missing_cells long, outlier_columns long, n_issues long")
        summary.write.mode("overwrite").parquet(f"{out}/summary")
    finally:
        df.unpersist()
    return spark.read.parquet(f"{out}/summary")


EXPORT_COLUMNS = ["row_id", "order_id", "order_date", "region", "category", "product_name", "sales", "profit"]


def _plain_decimal(name: str) -> Column:
    """A double's shortest text without an exponent."""
    text = F.col(name).cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def export_filtered_csv(spark: SparkSession, tables_dir: str, category="All", region="All", year="All",
                        profit="All", output_dir: str | None = None) -> DataFrame:
    """Write all filtered order lines as fully quoted CSV with a header; return the records read back."""
    out = output_dir or job_output_dir(spark, "filtered_csv")
    rows = filters.filtered_rows(raw_order_lines(spark, tables_dir), category, region, year, profit)
    rows = rows.withColumns({c: _plain_decimal(c) for c, kind in rows.dtypes if kind == "double"})
    (rows.write.mode("overwrite").option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(out))
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("inferSchema", False).csv(out))
    return back.select(*EXPORT_COLUMNS)


def export_summary_json(spark: SparkSession, tables_dir: str, category="All", region="All", year="All",
                        profit="All", output_dir: str | None = None) -> DataFrame:
    """One JSON summary of the dataset: filters, filtered row count, type, roles, warnings, recommendations."""
    out = output_dir or job_output_dir(spark, "summary_json")
    raw = order_lines(spark, tables_dir)
    named = raw.toDF(*conform_names(raw.columns))
    roles = dashboard_roles(named)
    rows = filters.filter_dashboard(named, category, region, year, profit, roles)
    names = named.columns
    norm = [n.strip().lower().replace(" ", "_").replace("-", "_") for n in names]
    meta = spark.createDataFrame([(names, norm)], "names array<string>, norm array<string>")
    kind = meta.select(catalog.domain_of(F.col("norm")).alias("d"),
                       catalog.role_warnings(F.col("names")).alias("w")).first()
    recs = [r["rule"] for r in findings.generic_recommendations(named).orderBy("position").collect()]
    filters_json = json.dumps({"category": category, "region": region, "year": year, "profit": profit})
    summary = rows.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(filters_json).alias("filters"), "row_count", F.lit(kind["d"]).alias("dataset_type"),
        F.lit(roles.date).alias("date_role"), F.lit(roles.measure).alias("measure_role"),
        F.lit(roles.region).alias("region_role"), F.lit(roles.category).alias("category_role"),
        F.lit(roles.item).alias("item_role"),
        F.array(*[F.lit(w) for w in kind["w"]]).cast("array<string>").alias("warnings"),
        F.array(*[F.lit(r) for r in recs]).cast("array<string>").alias("recommendations"))
    summary.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(summary.schema).json(out)


def report_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """Every table behind the PDF and Excel reports, from one input."""
    s = sales_series(lines)
    return {
        "kpis": reporting.generic_kpis(lines),
        "sales_by_category": breakdowns.share_of_total(lines, ("category",)),
        "sales_by_region": breakdowns.share_of_total(lines, ("region",)),
        "top_items": rankings.ranked_items(lines, 16),
        "monthly_growth": timeseries.mom_growth(lines),
        "monthly_volume": timeseries.monthly_volume(lines),
        "year_month": timeseries.year_month_matrix(lines),
        "profit_vs_sales": correlation.linear_fit(lines),
        "forecast": fc.linear_forecast(s, KEY).drop("series"),
        "insights": findings.generic_insights(lines),
        "sample": filters.sample_rows(lines, 500),
    }


def scheduled_report_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            run_id: str | None = None, schedule_id: int | None = None) -> DataFrame:
    """Build and write the report tables of one run, log the run, return (table_name, n_rows)."""
    root = output_dir or job_output_dir(spark, "scheduled_reports")
    run = run_id or uuid.uuid4().hex[:12]
    out = f"{root}/runs/run={run}"
    started = time.time()
    lines = order_lines(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    # One row per month. Four of the tables start from these sums, and Spark takes them from here.
    months = timeseries.monthly_series(lines).persist(StorageLevel.MEMORY_AND_DISK)
    status, error = "success", None
    counts = []
    try:
        for name, table in report_tables(lines).items():
            table.write.mode("overwrite").parquet(f"{out}/{name}")
            counts.append((name, spark.read.parquet(f"{out}/{name}").count()))
    except Exception as exc:
        status, error = "failure", str(exc)[:500]
        raise
    finally:
        months.unpersist()
        lines.unpersist()
        log = spark.createDataFrame(
            [(run, schedule_id, "scheduled_report", status, error, out,
              time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime(started)), int((time.time() - started) * 1000))],
            T.StructType([T.StructField("run_id", T.StringType()), T.StructField("schedule_id", T.LongType()),
                          T.StructField("report_type", T.StringType()), T.StructField("status", T.StringType()),
                          T.StructField("error_message", T.StringType()), T.StructField("pdf_path", T.StringType()),
                          T.StructField("executed_at", T.StringType()),
                          T.StructField("duration_ms", T.LongType())]))
        log.coalesce(1).write.mode("overwrite").parquet(f"{root}/delivery_log/run={run}")
    return spark.createDataFrame(counts, "table_name string, n_rows long")


def export_quality_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the column profile and the missing-value report as quoted CSV files with headers.

    Returns the missing-value report read back from its CSV, typed as written.
    """
    out = output_dir or job_output_dir(spark, "quality_csv")
    lines = raw_order_lines(spark, tables_dir)
    for name, table in (("profile", profiling.profile_columns(lines)), ("missing", quality.missing_report(lines))):
        (table.coalesce(1).write.mode("overwrite").option("header", True).option("quoteAll", True)
         .option("escape", '"').csv(f"{out}/{name}"))
    schema = "column_name string, missing_count long, missing_pct double, severity string"
    return spark.read.schema(schema).option("header", True).option("escape", '"').csv(f"{out}/missing")
