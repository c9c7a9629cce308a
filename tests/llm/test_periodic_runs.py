"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import pytest

from storelens.llm.periodic_runs import find_runs, periodic_runs, run_report

SCHEMA = "doc_id long, text string, runs string, length long"


def plain_runs(words, shortest=6, repeats=4):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for k in range(period, len(words) + 1):
            if k == len(words) or words[k] != words[k - period]:
                if k - start >= max(shortest, repeats * period) and (start, k) not in found:
                    found[start, k] = period
                start = k - period + 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def looping_words(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < 150:
        part = draw.choices("abc", k=draw.randint(1, 6))
        words += (part * draw.randint(1, 7))[:draw.randint(1, 40)]
    return words


@pytest.mark.parametrize("repeats", [3, 4])
def test_runs_match_a_plain_search(repeats):
    for seed in range(150):
        words = looping_words(seed)
        assert find_runs(words, 6, repeats) == plain_runs(words, 6, repeats)


def test_documents_with_runs(spark):
    texts = [(k, " ".join(looping_words(k)[:5 * k])) for k in range(60)]
    texts += [(100, None), (101, ""), (102, " \n\t"), (103, "x  x\nx x"), (104, "x x x"), (105, "x x é é é é é é\x0bé"), (106, "no no No no no no"),
              (107, "ab " * 50_000), (108, " ".join(map(str, range(3000))) * 2), (0, "a b c a b c"), (None, "a b " * 9)]
    found = periodic_runs(spark.createDataFrame([(*t, "x", 7) for t in texts], SCHEMA)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (row.text or "").split()
        runs = [(0, 50_000, 1)] if row.doc_id == 107 else plain_runs(words) if len(words) < 1000 else []
        gone = {k for start, size, period in runs for k in range(start + period, start + size)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_report_names_the_longest_run(spark):
    rows = run_report(spark.createDataFrame([(1, "a " * 7 + "b " * 7 + "c d " * 3), (2, None)], "doc_id long, text string")).collect()
    assert [tuple(r)[1:6] for r in sorted(rows)] == [(2, 0, 7, 1, 7000), (0, None, None, None, None)]
    assert run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
