"""The pruned search for related documents finds what comparing all pairs finds."""

import math
import random

import pyarrow as pa

from textenrich.jobs import related
from textenrich.jobs.related import related_by_entities


def brute_force(held, k):
    holders = {}
    for key, names in held.items():
        for name in names:
            holders.setdefault(name, set()).add(key)
    weight = {name: math.log(len(held) / len(keys)) ** 2 for name, keys in holders.items()}
    size = {key: sum(weight[n] for n in names) for key, names in held.items()}
    rows = []
    for a in held:
        scores = []
        for b in held:
            both = held[a] & held[b]
            if a != b and sum(weight[n] for n in both) > 0:
                scores.append((-round(sum(weight[n] for n in both) / math.sqrt(size[a] * size[b]), 9), b, len(both)))
        rows += [(a, rank, b, shared, -score) for rank, (score, b, shared) in enumerate(sorted(scores)[:k], 1) if score]
    return sorted(rows)


def check(spark, held, k):
    rows = [(key, name[0], name) for key, names in held.items() for name in names]
    found = related_by_entities(spark.createDataFrame(rows, "row_key string, family string, qualifier string"), k)
    got = sorted(tuple(r) for r in found.collect())
    want = brute_force(held, k)
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert all(abs(a[4] - b[4]) < 2e-9 for a, b in zip(got, want))


def test_copies_common_and_rare_entities(spark):
    draw = random.Random(5)
    held = {f"d{i:03}": {f"{draw.choice('PL')}{int(draw.paretovariate(0.7)) % 40}" for _ in range(draw.randint(1, 8))} for i in range(150)}
    # Many equal documents, and one entity that most documents have.
    held |= {f"e{i:03}": {"P1", "L2"} for i in range(40)}
    for k in (1, 3):
        check(spark, held, k)


def test_what_all_documents_have_relates_none(spark):
    check(spark, {"a": {"P1"}, "b": {"P1"}, "c": {"P1", "P2"}}, 2)
    check(spark, {"a": {"P1"}}, 2)
    check(spark, {}, 2)


def test_classes_in_many_blocks(spark, monkeypatch):
    # Each task hands on only the best of its block, though all documents share an entity with half of the others.
    monkeypatch.setattr(related, "BLOCK_ENTITIES", 100)
    monkeypatch.setattr(related, "PARTS", 2)
    draw = random.Random(8)
    held = {f"d{i:03}": {f"P{i % 2}", *(f"L{draw.randrange(60)}" for _ in range(3))} for i in range(120)}
    handed = []
    best = related._best_classes
    monkeypatch.setattr(related, "_best_classes", lambda classes, k: handed.append((classes.count(), k, best(classes, k))) or handed[-1][2])
    check(spark, held, 2)
    (classes, k, found), = handed
    assert found.count() <= classes * k


def test_classes_that_cannot_reach_the_best_are_not_scored():
    sizes = [4.0, 4.0, 16.0, 4.0, 4.0]
    rows = pa.table({"node": range(5), "size": sizes, "entities": [[i] for i in range(5)], "squares": [[s] for s in sizes]})
    block = related._Block(related._Vectors(rows))
    block.sums[:] = [4, 3, 3, 0.1, 0]
    # Of a vector of size 10, 2 is left.  The third class is too long and the fourth shares too little.
    assert block._within_reach(2.0, 10.0, 0.0, 1).tolist() == [0, 1]
    assert block._within_reach(2.0, 10.0, 0.0, 4).tolist() == [0, 1, 2, 3]


def test_entities_without_a_key_or_name_relate_none(spark):
    rows = [("a", "P", "x"), ("b", "P", "x"), (None, "P", "x"), ("c", "P", "y"), ("d", "P", None), ("e", "P", None)]
    found = related_by_entities(spark.createDataFrame(rows, "row_key string, family string, qualifier string"), 2)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, "b", 1, 1.0), ("b", 1, "a", 1, 1.0)]
