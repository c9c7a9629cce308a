"""Jobs without reference SQL, checked against direct computations with pandas and NumPy."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest

from storelens.plans import quality as quality_jobs
from storelens.plans import retail

NUMERIC = ["row_id", "sales", "quantity", "discount", "profit"]


@pytest.fixture(scope="module")
def frame(sf01) -> pd.DataFrame:
    return pd.read_parquet(f"{sf01}/order_lines.parquet")


def _num(frame, c):
    return frame[c].astype(float)


def test_correlation_matrix(spark, sf01, frame):
    got = {(r.col_a, r.col_b): (r.r, r.n) for r in retail.correlation_matrix(spark, sf01).collect()}
    for a in NUMERIC:
        for b in NUMERIC:
            both = frame[[a, b]].astype(float).dropna()
            r, n = got[(a, b)]
            assert n == len(both)
            expected = 1.0 if a == b else float(np.corrcoef(both[a], both[b])[0, 1])
            assert r == pytest.approx(expected, rel=1e-9, abs=1e-12)


def test_linear_fit(spark, sf01, frame):
    got = retail.linear_fit(spark, sf01).first()
    both = frame[["sales", "profit"]].dropna()
    slope, intercept = np.polyfit(both["sales"], both["profit"], 1)
    resid = both["profit"] - (intercept + slope * both["sales"])
    assert got.n == len(both)
    assert (got.slope, got.intercept) == (pytest.approx(slope, rel=1e-9), pytest.approx(intercept, rel=1e-9))
    assert got.band == pytest.approx(float(resid.std(ddof=1)), rel=1e-6)
    assert (got.x_min, got.x_max) == (both["sales"].min(), both["sales"].max())


def test_describe_and_outliers(spark, sf01, frame):
    desc = {r.column_name: r for r in quality_jobs.describe_numeric(spark, sf01).collect()}
    outl = {r.column_name: r for r in quality_jobs.outlier_report(spark, sf01).collect()}
    for c in NUMERIC:
        v = _num(frame, c).dropna()
        q1, q2, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        d = desc[c]
        assert d["count"] == len(v)
        assert (d.q25, d.q50, d.q75) == (pytest.approx(q1), pytest.approx(q2), pytest.approx(q3))
        assert d.std == pytest.approx(float(v.std(ddof=1)), rel=1e-9)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert outl[c].outlier_count == int(((v < lo) | (v > hi)).sum())
        assert outl[c].outlier_pct == round(outl[c].outlier_count * 100.0 / len(frame), 2)


def test_histograms(spark, sf01, frame):
    got = {}
    for r in quality_jobs.histograms(spark, sf01).collect():
        got.setdefault(r.column_name, {})[r.bin] = r["count"]
    for c in NUMERIC:
        v = _num(frame, c).dropna()
        counts, _ = np.histogram(v, bins=25, range=(v.min(), v.max()))
        assert [got[c][b] for b in range(1, 26)] == list(counts)


def test_top_values(spark, sf01, frame):
    got = quality_jobs.top_values(spark, sf01).collect()
    for c in {r.column_name for r in got}:
        counts = frame[c].dropna().value_counts()
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
        mine = sorted((r for r in got if r.column_name == c), key=lambda r: r.rank)
        assert [(r.value, r["count"]) for r in mine] == ranked
        assert all(r.n_distinct == len(counts) for r in mine)


def test_approximations_within_bounds(spark, sf01, frame):
    for r in retail.approx_distinct_counts(spark, sf01).collect():
        part = frame if r.region is None else frame[frame["region"] == r.region]
        assert r.n_rows == len(part)
        for got, col in ((r.approx_customers, "customer_id"), (r.approx_orders, "order_id")):
            exact = part[col].nunique()
            assert abs(got - exact) <= 0.05 * exact
    for r in quality_jobs.approx_outlier_report(spark, sf01).collect():
        v = np.sort(_num(frame, r.column_name).dropna().to_numpy())
        n = len(v)
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = np.nonzero(v == q)[0]
            assert ranks.size and np.min(np.abs(ranks - p * (n - 1))) <= 0.01 * n
        assert r.outlier_count == int(((v < r.lower_fence) | (v > r.upper_fence)).sum())


def test_sample_order(spark, sf01, frame):
    got = [r.row_id for r in retail.sample_rows(spark, sf01, n=50).collect()]
    keyed = frame.assign(_k=[hashlib.md5(f"42:{i}".encode()).hexdigest() for i in frame["row_id"]])
    expected = keyed.sort_values(["_k", "loaded_at"], kind="stable")["row_id"].head(50).tolist()
    assert got == expected


def test_preview(spark, sf01, frame):
    got = retail.preview_rows(spark, sf01).orderBy("position").collect()
    first = frame.sort_values("row_id", kind="stable").head(100)
    assert [r.sales for r in got[:20]] == pytest.approx(list(first["sales"].head(20)), nan_ok=True)
    assert [r.position for r in got] == list(range(1, 101))
