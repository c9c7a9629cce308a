"""The forecast back-test against forecasts made one cut-off at a time."""

from __future__ import annotations

import random
from datetime import date

import pytest

from storelens.operators.backtest import forecast_backtest
from storelens.operators.forecast import linear_forecast, ses_forecast

SCHEMA = "name string, period date, y double"


def months(name, count, seed, missing=()):
    draw = random.Random(seed)
    return [(name, date(2021 + k // 12, k % 12 + 1, 1), float(draw.randint(50, 200)) if k % 9 else 0.0)
            for k in range(count) if k not in missing]


def test_scores_equal_forecasts_from_shortened_series(spark):
    rows = months("a", 18, 1) + months("b", 17, 2, missing=(5, 14)) + months("short", 11, 3)
    actual = {(name, period): y for name, period, y in rows}
    errors = {}
    for name in ("a", "b"):
        own = [r for r in rows if r[0] == name]
        for size in range(12, len(own) + 1):
            known = spark.createDataFrame(own[:size], SCHEMA)
            for method, made in (("linear", linear_forecast), ("ses", ses_forecast)):
                for r in made(known, ["name"]).collect():
                    if (name, r.period) in actual:
                        errors.setdefault((name, method, r.h), []).append((r.forecast, r.lower, r.upper, actual[name, r.period]))
    found = {(r.name, r.method, r.h): r for r in forecast_backtest(spark.createDataFrame(rows, SCHEMA), "name").collect()}
    assert set(found) == set(errors) and len(found) == 20
    for key, scored in errors.items():
        r, sizes = found[key], [abs(f - y) / abs(y) for f, _, _, y in scored if y]
        assert r.n_scored == len(scored)
        assert r.mae == pytest.approx(sum(abs(f - y) for f, _, _, y in scored) / len(scored))
        assert r.mape == (pytest.approx(100 * sum(sizes) / len(sizes)) if sizes else None)
        assert r.coverage_pct == pytest.approx(100 * sum(low <= y <= high for _, low, high, y in scored) / len(scored))
        other = found[key[0], "ses" if key[1] == "linear" else "linear", key[2]]
        assert r.is_best == (r.mae < other.mae or r.mae == other.mae and key[1] == "linear")
