"""Delivery-log jobs checked by brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from storelens.sources.tables import report_runs


def test_iso_timestamps(spark):
    from storelens.functions.dates import iso_timestamp

    # Made-up log times in the layouts the delivery log uses, and broken ones.
    texts = ["2024-03-05T10:11:12.123456", "2024-03-05 10:11:12", "2024-03-05T10:11:12.5",
             "2024-03-05T10:11:12", "2024-02-30 10:00:00", "soon", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(iso_timestamp("t").alias("ts")).collect()
    import datetime as dt
    assert [r.ts for r in rows] == [dt.datetime(2024, 3, 5, 10, 11, 12, 123456), dt.datetime(2024, 3, 5, 10, 11, 12),
                                    dt.datetime(2024, 3, 5, 10, 11, 12, 500000), dt.datetime(2024, 3, 5, 10, 11, 12),
                                    None, None, None]


def test_generic_findings_match_pandas(spark, sf01):
    import itertools

    import pandas as pd

    from storelens.operators import findings

    frame = pd.read_parquet(f"{sf01}/report_runs.parquet")
    runs = report_runs(spark, sf01)
    got = {r.rule: (r.subject, r.value) for r in findings.generic_insights(runs).collect()}
    assert got["shape"][1] == len(frame)
    assert got["mean_first_numeric"] == ("run_id", pytest.approx(frame["run_id"].mean()))
    nums = ["run_id", "schedule_id", "duration_ms"]
    best = None
    for a, b in itertools.combinations(nums, 2):
        both = frame[[a, b]].dropna().astype(float)
        r = abs(float(np.corrcoef(both[a], both[b])[0, 1]))
        if best is None or r > best[2]:
            best = (a, b, r)
    assert got["strongest_pair"] == (f"{best[0]},{best[1]}", pytest.approx(best[2]))
    counts = frame["report_type"].fillna("None").value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert got["commonest_value"] == (top[0], top[1])
    assert got["missing_cells"][1] == int(frame.isna().sum().sum())
    assert ("duplicates" in got) == bool(frame.duplicated().any())
