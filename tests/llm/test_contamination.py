"""Benchmark passages against a plain search of every window."""

import re

import pytest
from samples import documents, prose, texts

from textenrich.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, items, size=13):
    out = {}
    for i, text in rows:
        own, hit, names = words(text), set(), set()
        for name, item in items:
            parts = words(item)
            for start in range(max(1, len(parts) - size + 1) if parts else 0):
                window = parts[start : start + size]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(name))
        out[i] = (len(own), len(hit), sorted(names))
    return out


@pytest.mark.parametrize("block", [contamination.BLOCK_WINDOWS, 20])
def test_hits_equal_those_of_a_plain_search(spark, monkeypatch, block):
    import random

    monkeypatch.setattr(contamination, "BLOCK_WINDOWS", block)
    rng = random.Random(9)
    rows = list(enumerate(texts(), 1))
    long = [t for _, t in rows if t and len(t.split()) > 40]
    items = [(i, " ".join(t.split()[5:30]).title()) for i, t in enumerate(long[:6])]
    items += [(50, None), (51, "--"), (52, "one"), (53, "two one"), (54, " ".join(prose(rng, 40))), (55, "漢字"), (56, items[0][1])]
    found = contamination.benchmark_hits(documents(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    got = {r["doc_id"]: (r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), sorted(r["items"])) for r in found.collect()}
    assert got == brute_force(rows, items)


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.benchmark_hits(documents(spark, []), items).count() == 0
    assert [r["items"] for r in contamination.benchmark_hits(documents(spark, [(1, "a b")]), items).collect()] == [[]]
