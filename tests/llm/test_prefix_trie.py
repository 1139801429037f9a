"""The trie of made-up conversations against one built in plain Python."""

import hashlib
import random
import re

from textenrich.llm.prefix_trie import prefix_trie
from textenrich.llm.scratch import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node long"


def brute_force(turns, more=()):
    convs = {i: [] for i in more}
    for i, turn, role, text in turns:
        convs.setdefault(i, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {i: tuple(t[2:] for t in sorted(x)) for i, x in convs.items()}
    members = {}
    for i, path in convs.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(i)
    words = {p: len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) if p else 0 for p in members}
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[: len(p)] == p] for p in members}
    out = []
    for p, ids in members.items():
        below = [q for q in members if q[: len(p)] == p]
        ends = ",".join(map(str, sorted(i for i in ids if convs[i] == p)))
        out.append((
            min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]),
            sum(not children[q] for q in below), sum((len(members[q]) - 1) * words[q] for q in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


def found(spark, turns, more=None):
    rows = spark.createDataFrame([(*t, "own", 7) for t in turns], SCHEMA).repartition(3)
    ids = None if more is None else spark.createDataFrame([(i,) for i in more], "conv_id long")
    return sorted(map(tuple, prefix_trie(rows, Scratch(spark, "test-trie"), ids).collect()), key=str)


def test_nodes_equal_those_of_a_plain_trie(spark):
    rng = random.Random(5)
    # Long conversations part at every place of a block; some are copies or beginnings of others.
    trunk = [rng.choice(["one", "two  words", "", None, "a b c"]) for _ in range(40)]
    turns = []
    for i in range(60):
        path = trunk[: rng.randrange(0, 41)] + [f"end {rng.randrange(3)}" for _ in range(rng.randrange(3))]
        turns += [(i, t, rng.choice([None, ""]) if t % 2 else "user", x) for t, x in enumerate(path)]
    turns += [(i, t, "user", x) for i in range(900, 1500, 3) for t, x in enumerate(["same", "for all"])]
    assert found(spark, turns, [5, 7, 70, 71]) == brute_force(turns, [5, 7, 70, 71])


def test_ties_missing_numbers_and_repeated_rows(spark):
    turns = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, None, "system", "first"), (1, 3, None, None), (1, 3, None, None)]
    turns += [(2, 5, "system", "first"), (2, 6, "user", "a"), (3, 1, "system", "firs"), (-4, None, None, None)]
    assert found(spark, turns) == brute_force(turns)


def test_no_conversations(spark):
    assert found(spark, []) == []
    assert found(spark, [(None, 1, "user", "x")]) == []
    assert found(spark, [], [3, 4]) == brute_force([], [3, 4])
