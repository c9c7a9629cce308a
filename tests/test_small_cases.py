"""Hand-worked cases: the quality example table and the six-month forecast series."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from storelens.operators import forecast, quality

# A made-up table with one copy, missing cells, an outlier and text issues.
QUALITY_ROWS = [
    (10.0, "1", "Yes", "US", "2024-01-01"),
    (11.0, "2", "yes", "US", "2024-01-02"),
    (12.0, "x", "No", "US", "2024-01-03"),
    (13.0, "4", " No", "US", "2024-01-04"),
    (14.0, "5", "No", "US", "2024-01-05"),
    (15.0, "6", "Yes", "US", "2024-01-06"),
    (None, "7", "No", "US", "2024-01-07"),
    (1000.0, "8", None, "US", "2024-01-08"),
    (10.0, "1", "Yes", "US", "2024-01-01"),
    (16.0, "9", "No", "US", "2024-01-09"),
]
QUALITY_SCHEMA = "amount double, code string, flag string, country string, seen string"


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(QUALITY_ROWS, QUALITY_SCHEMA)


def test_duplicates(small):
    r = quality.duplicate_summary(small).first()
    assert (r.n_rows, r.duplicate_rows, r.duplicate_pct) == (10, 1, 10.0)
    assert quality.duplicate_rows(small).count() == 2


def test_missing_report(small):
    got = {r.column_name: (r.missing_count, r.missing_pct, r.severity) for r in quality.missing_report(small).collect()}
    assert got == {"amount": (1, 10.0, "Moderate"), "flag": (1, 10.0, "Moderate")}


def test_outliers(small):
    r = quality.outlier_report(small).first()
    assert (r.q1, r.q3, r.lower_fence, r.upper_fence, r.outlier_count, r.outlier_pct) == (11.0, 15.0, 5.0, 21.0, 1, 10.0)
    rows = quality.outlier_rows(small.withColumn("row_id", F.monotonically_increasing_id())
                                .select("row_id", "amount")).collect()
    assert [(r.value, r.side) for r in rows] == [(1000.0, "high")]


def test_text_issues(small):
    got = {(r.column_name, r.issue) for r in quality.text_inconsistencies(small).collect()}
    assert got == {("code", "mixed_types"), ("seen", "dates_as_text"), ("flag", "whitespace_padding"),
                   ("flag", "inconsistent_casing"), ("country", "near_constant")}


def test_scores(small):
    s = quality.quality_score(small).first()
    assert (s.completeness, s.uniqueness, s.consistency, s.validity) == pytest.approx((28.8, 22.5, 5.0, 18.0))
    assert (s.score, s.grade) == (74.3, "Good")
    assert quality.quick_quality_score(small).first().score == 74.0


MONTHS = [100.0, 120.0, 90.0, 150.0, 160.0, 140.0]


@pytest.fixture(scope="module")
def series(spark):
    rows = [("s", dt.date(2024, m + 1, 1), y) for m, y in enumerate(MONTHS)]
    return spark.createDataFrame(rows, "series string, period date, y double")


def test_decomposition(series):
    d = forecast.decomposition(series, ["series"]).orderBy("t").collect()
    assert [round(r.trend, 2) for r in d] == [110.0, 103.33, 120.0, 133.33, 150.0, 150.0]
    idx = {r.month: round(r.seasonal_index, 2) for r in forecast.seasonal_indices(series, ["series"]).collect()}
    assert [idx[m] for m in range(1, 8)] == [-9.44, 17.22, -29.44, 17.22, 10.56, -9.44, 0.56]


def test_growth(series):
    g = forecast.growth_summary(series, ["series"]).first()
    assert round(g.avg_growth, 4) == 0.1117 and g.direction == "upward"
    assert (g.peak_month, g.trough_month) == (2, 3)


def test_linear(series):
    f = forecast.linear_forecast(series, ["series"]).orderBy("h").first()
    assert (round(f.slope, 4), round(f.intercept, 4), round(f.rmse, 4), round(f.r2, 4)) == (
        10.8571, 99.5238, 17.6563, 0.5245)
    assert (f.period, f.forecast, f.lower, f.upper) == (dt.date(2024, 7, 1), 165.22, 127.84, 202.6)


def test_smoothing_and_targets(series):
    s = forecast.ses_forecast(series, ["series"]).orderBy("h").first()
    assert round(s.level, 4) == 132.3616 and s.forecast == 132.92
    t = forecast.target_alerts(series, ["series"]).orderBy("h").first()
    assert (t.target, t.gap_pct, t.status) == (165.0, 0.13, "warning")


def test_ensemble(series):
    e = forecast.ensemble_forecast(series, ["series"]).orderBy("h").first()
    assert (e.forecast, e.lower, e.upper) == (161.69, 144.03, 179.35)
