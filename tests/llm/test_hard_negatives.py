"""Mined negatives of made-up vectors against a comparison with every row."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from textenrich.llm import hard_negatives as hn
from textenrich.llm.scratch import Scratch

SCHEMA = "id long, label long, vector array<long>, cell string, block string"


def brute_force(rows, anchors, positives=5, negatives=3):
    out = []
    for a, label, x in anchors:
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows)
        for s, p, _ in [r for r in scored if r[2] == label and r[1] != a][:positives]:
            fit = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s]
            out += [(a, p, n, r[1], -s, -r[0]) for n, r in enumerate(fit[:negatives], 1)]
    return sorted(out)


def mined(spark, rows, where="id % 10 = 0"):
    frame = spark.createDataFrame([(*r, "own", None) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hn.hard_negatives(frame, F.expr(where), Scratch(spark, "test-negatives")).collect()))


def clustered(rng, n, clusters=12, width=8):
    centres = [[rng.randrange(-90, 90) for _ in range(width)] for _ in range(clusters)]
    return [(i, rng.randrange(3), [c + rng.randrange(-9, 9) for c in rng.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("block", [40, 8192])
def test_results_equal_those_of_all_comparisons(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "BLOCK_ROWS", block)
    monkeypatch.setattr(hn, "FIRST_ROWS", block)
    rng = random.Random(6)
    rows = clustered(rng, 500)
    # Ties, zeros, a long vector, a shorter one, and a label with few rows.
    rows += [(i, i % 2, rows[3][2]) for i in range(500, 560)]
    rows += [(560, 0, [0] * 8), (561, 1, [700] * 8), (562, 1, [5, 5]), (570, 9, rows[5][2]), (571, 9, rows[6][2])]
    assert mined(spark, rows) == brute_force(rows, [r for r in rows if r[0] % 10 == 0])


def test_certified_windows_skip_cells(monkeypatch):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hn, "FIRST_ROWS", 100)
    vectors = np.array([v for _, _, v in clustered(random.Random(7), 3000, 40)], float)
    index = hn.MultiIndex(vectors)
    cell, away, away2 = index.place(vectors)
    index.set_cells([(c, int((cell == c).sum()), away[cell == c].max(), away2[cell == c].max()) for c in np.unique(cell).tolist()])
    scores = vectors[:50] @ vectors.T
    least = np.sort(scores, axis=1)[:, -5]
    for i, (visit, bar) in enumerate(zip(index.visits(vectors[:50]), least)):
        bounds = dict((c, b) for b, c in visit)
        assert list(bounds.values()) == sorted(bounds.values(), reverse=True) and set(bounds) == set(cell.tolist())
        assert all(scores[i, cell == c].max() <= b for c, b in bounds.items())
    searched = [len(x) + len(y) for x, y in zip(index.blocks_to_search(vectors[:50], None), index.blocks_to_search(vectors[:50], least))]
    assert np.mean(searched) < 0.5 * (index.first_block + index.blocks).max()


def test_few_and_no_rows(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [10, 1]), (2, 2, [8, 0]), (3, 2, [-8, 0])]
    assert mined(spark, rows) == [(0, 1, 1, 2, 100, 80)]
    assert mined(spark, rows, "id > 5") == []
    assert mined(spark, []) == []


def test_unusable_embeddings_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [1.0, 0.25], 1), (2, [0.75, 0.0], 2), (3, None, 2), (4, [nan, 1.0], 2), (5, [inf, 1.0], 2)]
    rows += [(6, [0.8, None], 2), (7, [0.8, 0.0], None), (None, [0.8, 0.0], 2), (8, [], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hn.embedding_negatives(frame, F.col("id") == 0, Scratch(spark, "test-negatives")).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256 + 128 * 64, 256 * 192)]
