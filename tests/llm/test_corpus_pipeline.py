"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string"


def test_texts_stay_when_no_row_has_a_language(spark):
    rows = [(1, "one text", None, "a"), (2, "日本", None, "a"), (3, None, None, "a"), (4, "12 - 3", None, "b"), (5, "", None, "b")]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(tuple(r) for r in kept) == rows[:2]


def test_one_row_stays_of_each_group(spark):
    one, two = " ".join(f"w{k}" for k in range(40)), " ".join(f"v{k}" for k in range(40))
    rows = [(1, one, "en", "a"), (1, one, "en", "a"), (1, f"{one} more", "en", "b"), (2, one, "en", "a"), (None, one, "en", "a"),
            (None, two, "en", "a"), (None, two, "en", "a"), (None, "other text", "en", "a"), (1, "third text", "en", "a")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert len(kept) == 4 and {(r.doc_id, r.text.split()[0]) for r in kept} == {(1, "w0"), (None, "v0"), (None, "other"), (1, "third")}
