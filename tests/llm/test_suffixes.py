"""Repeated passages against a plain scan of every 50-byte string."""

import random

import numpy as np
import pyarrow as pa
import pytest
from samples import documents, texts

from textenrich.llm import suffixes


def brute_force(rows):
    first = {}
    raw = {i: (t or "").encode() for i, t in rows}
    for i in sorted(raw):
        for at in range(len(raw[i]) - 49):
            first.setdefault(raw[i][at : at + 50], i)
    out = {}
    for i, text in raw.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - 49):
            if first[text[at : at + 50]] < i:
                gone[at : at + 50] = True
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
        out[i] = (len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("common", [suffixes.COMMON, 3])
def test_removed_bytes_equal_those_of_a_plain_scan(spark, monkeypatch, common):
    monkeypatch.setattr(suffixes, "COMMON", common)
    rows = list(enumerate([*texts(), "a" * 49, "a" * 50, "ab" * 200, "ab" * 24 + "a", "é" * 60], 1))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in suffixes.drop_repeats(documents(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_suffix_array_orders_all_suffixes():
    rng = random.Random(2)
    for size in (1, 2, 30, 300):
        for letters in (b"a", b"ab", bytes(range(256))):
            raw = bytes(rng.choices(letters, k=size))
            order = suffixes.suffix_array(np.frombuffer(raw, np.uint8), 50).tolist()
            assert sorted(order) == list(range(size))
            padded = [raw[i : i + 50] for i in order]
            assert padded == sorted(padded)


def test_empty_table_and_missing_ids(spark):
    assert suffixes.drop_repeats(documents(spark, [])).count() == 0
    text = "made up for the test, and more than fifty bytes long"
    got = suffixes.drop_repeats(documents(spark, [(None, text), (1, text), (2, text)])).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["score"], r["gone"]) for r in got) == [
        (0, 0, "own", 7), (1, 0, "own", 7), (2, len(text), "own", 7)
    ]


def test_windows_in_a_row_make_one_span():
    passage, other = bytes(range(120)), bytes(range(120, 200))
    group = pa.table({"id": [1, 2, 3], "start": pa.array([0, 7, 5], pa.int32()), "run": [passage, passage[:60] + other + passage[60:], other]})
    # The second document has both halves of the first one's passage, the third has what stands between them.
    got = suffixes._repeats(group).to_pylist()
    assert got == [{"id": 2, "start": 7, "end": 67}, {"id": 2, "start": 147, "end": 207}, {"id": 3, "start": 5, "end": 85}]
    assert suffixes._repeats(group.slice(0, 1)).num_rows == 0


def test_spans_are_grouped_by_the_shuffle_that_joins_them_to_the_texts(spark):
    plan = suffixes.drop_repeats(documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" in plan and plan.count("Exchange hashpartitioning") == 2


def test_texts_that_share_an_id_lose_the_same_places(spark):
    text = "made up for the test, and more than fifty bytes long"
    other = "0123456789" * 6
    got = suffixes.drop_repeats(documents(spark, [(1, text), (2, text), (2, other), (2, None), (3, "")])).collect()
    assert sorted((r["doc_id"], r["n_bytes"], r["n_removed"], bytes(r["kept"]).decode()) for r in got) == [
        (1, 52, 0, text), (2, 0, 0, ""), (2, 52, 52, ""), (2, 60, 52, other[52:]), (3, 0, 0, "")
    ]
