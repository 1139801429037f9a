"""Near duplicates against a comparison of all pairs."""

import re
from itertools import combinations

import pytest
from samples import documents, prose, texts

from textenrich.llm import near_duplicates as nd


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, percent):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in combinations(sets, 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * len(x & y) >= percent * len(x | y):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in df.collect()}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    rows = list(enumerate(texts(), 1))
    assert found(nd.near_duplicates(documents(spark, rows), percent=percent)) == brute_force(rows, percent)


def test_chains_within_a_bucket_are_joined(spark, monkeypatch):
    # Each text differs from the next in one more word, so the first and last are unlike,
    # and small blocks spread one bucket over many tasks.
    import random

    monkeypatch.setattr(nd, "BLOCK_NODES", 4)
    rng = random.Random(5)
    words = prose(rng, 120)
    rows = []
    for i in range(40):
        rows.append((100 - i, " ".join(words)))
        words[3 * i] = f"other{i}"
    got = found(nd.near_duplicates(documents(spark, rows), percent=85))
    assert got == brute_force(rows, 85)
    assert len({component for _, component, _ in got.values()}) == 1


def test_empty_table_and_missing_ids(spark):
    assert nd.near_duplicates(documents(spark, [])).count() == 0
    text = "a b c d e f g"
    got = nd.near_duplicates(documents(spark, [(None, text), (4, text), (4, text), (9, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"], r["kept"]) for r in got) == [(0, None, True), (4, 4, True), (4, 4, True), (9, 4, False)]
