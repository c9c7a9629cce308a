"""MinHash duplicates against all pairs of small texts, odd ones included."""

from __future__ import annotations

import random
import re

import numpy as np

from storelens.llm.minhash_duplicates import least_agreements, minhash_duplicates, signatures

SCHEMA = "doc_id long, text string, class_id long, kept string, shingles long"


def words(count, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefg", k=5)) for _ in range(count)]


def edited(base, edits, seed):
    draw, out = random.Random(seed), list(base)
    for at in draw.sample(range(len(out)), edits):
        out[at] = f"new{draw.random()}"
    return " ".join(out)


def test_groups_match_all_pairs(spark):
    base, other = words(120, 1), words(200, 2)
    texts = [(1, None), (2, ""), (3, " \n "), (4, "One two"), (5, "one\tTWO"), (6, " ".join(base)), (7, " ".join(base).upper()), (7, "seven")]
    texts += [(100 + k, edited(base, k % 8, k)) for k in range(60)]  # some link with the base, some with nothing
    texts += [(200 + k, " ".join(other[4 * k:] + words(4 * k, 3))) for k in range(12)]  # neighbours link, ends may not
    texts += [(300 + k, " ".join(words(90, 50 + k) + base[:40])) for k in range(20)] + [(None, " ".join(other))]
    sets = []
    for _, text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((k for (k, _), h in zip(texts, group) if h == g and k is not None), default=None) for g in group}
    expected = [(k, len(s), first[g], k == first[g]) for (k, _), s, g in zip(texts, sets, group)]
    found = [tuple(r) for r in minhash_duplicates(spark.createDataFrame([(*t, 7, "x", 7) for t in texts], SCHEMA)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert 40 < len(set(group)) < len(texts) - 20


def test_agreements_follow_similarity():
    draw = np.random.default_rng(5)
    common, *own = np.split(draw.integers(0, 1 << 63, 1000, dtype=np.uint64), [850, 925])
    one, two = signatures([np.concatenate((common, part)) for part in own], 2000)
    assert abs((one == two).mean() - 0.85) < 0.04
    assert least_agreements(30, 0.85, 1e-7) < least_agreements(30, 0.85, 1e-3) < 26 and least_agreements(180, 0.85, 1e-7) > 120


def test_empty_table(spark):
    assert minhash_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
