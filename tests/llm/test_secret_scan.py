"""Secrets compared with a plain search by Python's `re`. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from storelens.llm.secret_scan import find_secrets

SCHEMA = "doc_id long, source string, text string"
RULES = [("assign", r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
         ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)]


def plain_search(text):
    found = [(m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(RULES)
             for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    counts = [sum(k == kind for _, k, _ in found) for kind in range(3)]
    return (*counts, hashlib.sha256(",".join(f"{RULES[k][0]}:{a}:{b}" for a, k, b in sorted(found)).encode()).hexdigest())


def test_base_spans_equal_a_plain_search(spark, tmp_path):
    draw = random.Random(5)
    parts = ["token=", "API_KEY: '", "passwd", "secret\"= ", "AKIA", "ABCDEFGH12345678", "deadbeef", "0123456789abcdef", " ", "\n", "é", "\U0001f600", "x", "=", "Zz9_"]
    texts = ["".join(draw.choices(parts, k=draw.choice([0, 3, 40, 900]))) for _ in range(150)] + [None, ""]
    rows = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in find_secrets(rows, str(tmp_path)).collect()}
    assert found == {i: plain_search(t) for i, t in enumerate(texts)}
    assert max(f[0] for f in found.values()) > 20


def test_a_text_full_of_matches(spark, tmp_path):
    text = "".join(f"token=abc{i:06d} xY{i:09d}Zabcdefghij " for i in range(20_000))
    row = find_secrets(spark.createDataFrame([(1, "s", text)], SCHEMA), str(tmp_path)).first()
    assert (row.n_assign, row.n_live, row.base_sha256) == (20_000, 40_000, plain_search(text)[3])
    assert row.spans.count("owned:") == 20_000
