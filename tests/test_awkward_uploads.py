"""Files, numbers and batches that used to lose data or stop a job. All file bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import math
import zipfile

from pyspark.sql import functions as F

from storelens.functions.dates import iso_date
from storelens.functions.numeric import money_mean, money_sum
from storelens.operators.breakdowns import group_impacts
from storelens.plans import live, reports

DAY = dt.datetime(2024, 1, 1)


def listing(spark, folder, files):
    rows = [(path, DAY + dt.timedelta(days=day), len(body), bytearray(body)) for path, day, body in files]
    schema = "path string, modified_at timestamp_ntz, length long, content binary"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/landed_files.parquet")
    return str(folder)


def test_sums_keep_tiny_huge_and_infinite_values(spark):
    df = spark.createDataFrame([(1e-7, 1e19, math.inf), (3e-7, 1e19, 1.0)], "a double, b double, c double")
    row = df.agg(money_mean("a"), money_sum("b"), money_sum("c")).first()
    assert math.isclose(row[0], 2e-7) and row[1] == 2e19 and row[2] == math.inf


def test_iso_fallback_needs_a_date(spark):
    df = spark.createDataFrame([("12:30",), ("2023",), ("2023-05-06T07:08:09",)], "t string")
    assert [r[0] for r in df.select(iso_date("t")).collect()] == [None, None, dt.date(2023, 5, 6)]


def test_equal_impacts_rank_by_name(spark):
    df = spark.createDataFrame([("x", "x", 1.0), ("y", "y", 3.0)], "zone string, area string, amount double")
    assert [r.text_column for r in group_impacts(df).orderBy("rank").collect()] == ["area", "zone"]


def test_stream_without_a_matching_row_reports_zeros(spark, sf001, tmp_path):
    kpis = live.live_kpis(spark, sf001, region="Nowhere", state_root=str(tmp_path / "kpis")).first()
    assert (kpis.n_orders, kpis.total_sales) == (0, 0.0)
    assert live.live_breakdowns(spark, sf001, region="Nowhere", state_root=str(tmp_path / "parts")).count() == 0


def test_csv_export_returns_padding_and_plain_decimals(spark, sf001, tmp_path):
    from storelens.sources.tables import raw_order_lines

    back = reports.export_filtered_csv(spark, sf001, output_dir=str(tmp_path / "csv"))
    lines = raw_order_lines(spark, sf001)
    assert back.where(F.col("sales").contains("E") | F.col("profit").contains("E")).count() == 0
    padded = lines.where("region <> trim(region)").count()
    assert padded and back.where("region <> trim(region)").count() == padded
