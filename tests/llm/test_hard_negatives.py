"""Hard negatives against plain loops over small rows, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest

from storelens.llm.hard_negatives import Nearest, bit_planes, hard_negatives, inner_products

SCHEMA = "vec_id long, label int, embedding array<double>, block long, rank string"


@pytest.mark.parametrize("largest, dimensions", [(1, 3), (150, 64), (1 << 24, 17)])
def test_table_lookups_give_exact_products(largest, dimensions):
    draw = np.random.default_rng(largest)
    rows, anchors = (draw.integers(-largest, largest + 1, (n, dimensions)) for n in (200, 9))
    assert (inner_products(bit_planes(rows), anchors) == rows @ anchors.T).all()


def expected(rows, every):
    own = [(k, label, [int(np.floor(256 * x)) for x in v]) for k, label, v in rows]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for key, label, anchor in own:
        if key % every:
            continue
        scored = sorted((-score(anchor, v), k, other == label) for k, other, v in own if k != key)
        for best, positive, _ in [x for x in scored if x[2]][:5]:
            fit = [(s, k) for s, k, same in scored if not same and 80 * -best <= 100 * -s <= 100 * -best]
            out |= {(key, positive, rank, k, -best, -s) for rank, (s, k) in enumerate(fit[:5], 1)}
    return out


def test_negatives_match_plain_loops(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(3, 12))
    rows = [(k, k % 3, (centres[k % 2] + draw.normal(size=12)).tolist()) for k in range(300)]
    rows += [(k, k % 4, [0.5] * 12) for k in range(300, 420)]  # equal vectors tie everywhere
    odd = [(1000, None, [1.0] * 12), (1010, 1, None), (1020, 1, []), (1030, 1, [None] * 12), (1040, 1, [float("nan")] * 12),
           (1050, 1, [float("inf")] * 12), (1060, 1, [1.0]), (None, 1, [1.0] * 12), (1070, 2, [1e300] * 12), rows[0], rows[7]]
    table = spark.createDataFrame([(*r, 5, "x") for r in rows + odd], SCHEMA)
    found = hard_negatives(table, anchor_every=10, block_rows=50).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 10)


def test_no_rows_give_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, 1, [1.0], 1, "")], SCHEMA)).count() == 0


def test_a_task_passes_on_only_the_best_of_all_its_blocks():
    draw = np.random.default_rng(7)
    rows, anchors = draw.integers(-90, 91, (600, 16)), draw.integers(-90, 91, (3, 16))
    every, limits = np.arange(3), np.iinfo(np.int64)
    search = Nearest(-1 - every, np.zeros(3, np.int64), anchors, every, np.full(3, limits.min), np.full(3, limits.max), 4, same=False)
    for part in np.array_split(np.arange(600), 12):
        search.meet(part, np.ones(len(part), np.int64), bit_planes(rows[part]))
    wanted, ids, scores = search.best()
    exact = rows @ anchors.T
    assert list(zip(wanted, ids, scores)) == [(a, k, exact[k, a]) for a in every for k in np.lexsort((np.arange(600), -exact[:, a]))[:4]]
