"""The current order lines equal a plain replay of all rows, however they land."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from storelens.streaming.current_lines import merge_batch, read_current_lines, run_current_lines

SCHEMA = ("row_id long, order_id string, product_id string, loaded_at timestamp_ntz, sales double, quantity long, discount double, "
          "profit double, note string")


def row(row_id, order, product, day, sales=1.0, quantity=1, discount=0.0, profit=0.5):
    return row_id, order, product, datetime(2024, 1, 1) + timedelta(days=day), sales, quantity, discount, profit, "x"


ROWS = [
    row(1, "o1", "p1", 1), row(2, "o1", "p1", 9, sales=7.0, profit=None), row(3, "o1", "p1", 5, sales=100.0),  # late, but older
    row(4, "o1", "p2", 1), row(4, "o1", "p2", 1),  # loaded twice
    row(5, "o2", "p1", 2), row(6, "o2", "p1", 2, quantity=None),  # tie in time: the larger row_id
    row(7, "o3", "p1", 3, sales=1e300), row(7, "o3", "p1", 3, sales=float("nan")), row(7, "o3", "p1", 3, sales=None),
    row(8, None, "p1", 1), row(9, "o4", None, 1), row(10, "O1 ", "p1", 1),
]


def replay(rows):
    found = {}
    for r in rows:
        if r[1] is not None and r[2] is not None:
            clean = [None if isinstance(v, float) and math.isnan(v) else v for v in r]
            found.setdefault((r[1], r[2]), []).append(clean)
    low = lambda v: (v is not None, v if v is not None else 0)
    out = set()
    for key, versions in found.items():
        best = max(versions, key=lambda v: [low(v[k]) for k in (3, 0, 4, 5, 6, 7)])
        out.add((*key, best[0], *best[3:8], len({v[0] for v in versions})))
    return out


def current(spark, state):
    return {tuple(r) for r in read_current_lines(spark, state).collect()}


def test_any_split_gives_the_same_table(spark, tmp_path):
    for name, batches in {"whole": [ROWS], "late": [ROWS[6:], ROWS[:6]], "single": [[r] for r in ROWS[::-1]][:5] + [ROWS]}.items():
        state = str(tmp_path / name)
        for number, rows in enumerate(batches):
            merge_batch(spark.createDataFrame(rows, SCHEMA), state, number, buckets=3)
        assert current(spark, state) == replay(ROWS), name


def test_a_repeated_or_broken_batch_changes_nothing(spark, tmp_path):
    state = str(tmp_path)
    merge_batch(spark.createDataFrame(ROWS[:5], SCHEMA), state, 0, buckets=2)
    before = current(spark, state)
    merge_batch(spark.createDataFrame(ROWS[:5], SCHEMA), state, 0, buckets=2)
    assert current(spark, state) == before == replay(ROWS[:5])
    # A batch that stopped before it published its index, as a stop half-way leaves it.
    spark.createDataFrame(ROWS[5:6], SCHEMA).write.parquet(f"{state}/versions/batch=1/bucket=0")
    assert current(spark, state) == before
    merge_batch(spark.createDataFrame(ROWS[5:], SCHEMA), state, 1, buckets=2)
    assert current(spark, state) == replay(ROWS)
    assert spark.read.parquet(f"{state}/quarantine").count() == 2


def test_stream_resumes_with_new_files(spark, tmp_path):
    files, state_root = tmp_path / "landing", str(tmp_path / "state")
    for part, rows in enumerate((ROWS[:4], ROWS[4:])):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(str(files / f"load{part}"))
        query, state = run_current_lines(spark, str(files / "load*"), state_root)
        query.awaitTermination()
        assert current(spark, state) == replay(ROWS[:4] if part == 0 else ROWS)


def test_no_rows(spark, tmp_path):
    merge_batch(spark.createDataFrame([], SCHEMA), str(tmp_path), 0)
    assert current(spark, str(tmp_path)) == set()
