"""Hard negatives against brute force; all rows are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from streamsift.llm import hard_negatives
from streamsift.llm.hard_negatives import Anchor, Best, MultiIndex, codebook, halves, search

SCHEMA = "vec_id bigint, label int, embedding array<float>, parts string"


def brute_force(rows):
    """(anchor, positive, rank, negative, scores) over all pairs of (vec_id, label, vector)."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    width = max(len(r[2]) for r in rows)
    vectors = np.array([np.pad(np.floor(np.array(r[2], np.float32).astype(float) * 256), (0, width - len(r[2]))) for r in rows])
    for a in np.flatnonzero(ids % 50 == 0):
        scores = (vectors @ vectors[a]).astype(int)
        ranked = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in ranked if labels[i] == labels[a]][:5]:
            fit = [i for i in ranked if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            yield from ((ids[a], ids[p], k, ids[n], scores[p], scores[n]) for k, n in enumerate(fit[:3], 1))


@pytest.mark.parametrize("indexed", [50_000, 100])
def test_negatives_match_brute_force(spark, monkeypatch, indexed):
    monkeypatch.setattr(hard_negatives, "INDEXED", indexed)
    draw = np.random.default_rng(4)
    rows = [(i, int(draw.integers(4)), [float(x) for x in draw.normal(size=5 + i % 2).round(1)]) for i in range(900)]
    rows += [(1000 + i, (r[1] + 1) % 4, r[2]) for i, r in enumerate(rows[:60])]  # ties
    rows += [(2000, 1, []), (2050, 9, [1.0] * 6)]  # no positives
    odd = [(None, 1, [1.0] * 6), (2100, None, [1.0] * 6), (2150, 1, None), (2200, 1, [None] * 6), (2250, 1, [float("nan")] * 6), (2300, 1, [float("inf")] * 6)]
    table = hard_negatives.usable(spark.createDataFrame([(*r, "clash") for r in rows + odd], SCHEMA))
    found = hard_negatives.mine(table, table.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, found.collect())) == sorted(tuple(map(int, r)) for r in brute_force(rows))
    assert hard_negatives.mine(table.where("false"), table.where("false")).count() == 0


def test_cells_come_in_falling_order_of_true_bounds():
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(3000, 9)) * 50
    index = MultiIndex(vectors, [codebook(half) for half in halves(vectors)])
    visited, before = 0, np.inf
    for bound, rows in index.visit(vectors[7]):
        scores = vectors[index.order[rows]] @ vectors[7]
        assert scores.max() <= bound <= before
        visited, before = visited + len(scores), bound
    assert visited == len(vectors)


def test_clustered_vectors_are_mostly_left_out():
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(40, 32))
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    vectors = np.floor(256 * (centres[draw.integers(40, size=50_000)] + draw.normal(size=(50_000, 32)) * 0.01))
    ids, labels = np.arange(len(vectors)), draw.integers(5, size=len(vectors))
    index = MultiIndex(vectors, [codebook(half) for half in halves(vectors[:10_000])])
    order, compared = index.order, 0
    for a in range(50):
        anchor = Anchor(a, labels[a], vectors[a], True, {0: Best(5)})
        compared += search(anchor, index, ids[order], labels[order], vectors[order])
        scores = vectors @ vectors[a]
        same = np.flatnonzero((labels == labels[a]) & (ids != a))
        assert [i for _, i in anchor.wanted[0].rows] == same[np.lexsort((same, -scores[same]))[:5]].tolist()
    assert compared < 0.3 * 50 * len(vectors)
