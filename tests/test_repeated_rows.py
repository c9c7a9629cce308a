"""Repeated rows are told apart exactly, and only rows that may have a copy are compared whole."""

from __future__ import annotations

import pytest

from storelens.operators import profiling

NAN = float("nan")


@pytest.fixture(scope="module")
def table(spark):
    # The first two rows differ, though a hash that skips NULL can't tell them apart.
    rows = [("x", None, 1.0), (None, "x", 1.0), ("y", "z", NAN), ("y", "z", NAN), ("y", "z", NAN), ("a", "b", 0.0), ("a", "b", -0.0), ("c", "d", 2.0)]
    return spark.createDataFrame(rows, "first string, second string, amount double")


def test_rows_that_occur_once_are_not_compared(table):
    assert {(r.first, r.second) for r in profiling.recurring_rows(table).collect()} == {("x", None), (None, "x"), ("y", "z"), ("a", "b")}
    assert [r.first for r in profiling.recurring_rows(table, "left_anti").collect()] == ["c"]


def test_counting_copies_moves_no_whole_rows(table):
    plan = profiling.extra_copies(table)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "hashpartitioning(first" not in plan
    assert profiling.extra_copies(table.union(table)).first().duplicate_rows == 11


def test_larger_tables_are_counted_in_more_tasks(table):
    copies = profiling.extra_copies(table, rows_per_task=2)
    plan = copies._jdf.queryExecution().executedPlan().toString()
    spread = plan[plan.index("hashpartitioning(a#"):]
    assert ", 4)" in spread.splitlines()[0] and "Aggregate" not in spread
    assert copies.first().duplicate_rows == 3
