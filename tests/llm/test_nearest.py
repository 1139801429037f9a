"""Best inner products against a comparison with every vector."""

import random

from textenrich.llm import nearest


def brute_force(queries, vectors, k):
    out = {}
    for q, x in queries:
        scored = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors if i != q)
        out[q] = [(i, -s) for s, i in scored[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_results_equal_those_of_all_comparisons(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    rng = random.Random(4)
    centres = [[rng.randrange(-60, 60) for _ in range(8)] for _ in range(6)]
    vectors = [(i, [c + rng.randrange(-9, 9) for c in rng.choice(centres)]) for i in range(600)]
    # Ties, zeros, one very long vector and a shorter one.
    vectors += [(i, vectors[0][1]) for i in range(600, 640)] + [(640, [0] * 8), (641, [900] * 8), (642, [5, 5])]
    frame = spark.createDataFrame(vectors, "id long, vector array<long>").repartition(3)
    queries = [v for v in vectors if v[0] % 20 == 0]
    assert found(nearest.top_products(frame.where("id % 20 = 0"), frame, 10)) == brute_force(queries, vectors, 10)


def test_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "id long, vector array<long>")
    assert found(nearest.top_products(frame, frame, 5)) == {0: [(1, 11)], 1: [(0, 11)]}
    assert nearest.top_products(frame.where("id < 0"), frame.where("id < 0"), 5).count() == 0
    assert nearest.top_products(frame.where("id < 0"), frame, 5).count() == 0
