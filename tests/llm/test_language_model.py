"""Scores of made-up texts against counts in plain Python."""

import math
import re
import zlib
from collections import Counter

import pytest
from samples import documents, texts

from textenrich.llm import language_model as lm
from textenrich.llm.scratch import Scratch


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def base_score(text, counts):
    total = sum(counts.values()) + len(counts) + 1
    return sum(math.log10((counts[t] + 1) / total) for t in tokens(text))


def scored(spark, train, docs):
    scratch = Scratch(spark, "test-language-model")
    return lm.score_texts(docs, lm.train(train, scratch), scratch).collect()


@pytest.mark.parametrize("dictionary, segment, part", [(1 << 20, 1 << 20, 1 << 27), (20, 200, 1500), (0, 500, 1)])
def test_counts_are_exact_for_any_dictionary_and_number_of_parts(spark, monkeypatch, dictionary, segment, part):
    monkeypatch.setattr(lm, "DICTIONARY_WORDS", dictionary)
    monkeypatch.setattr(lm, "SEGMENT_TOKENS", segment)
    monkeypatch.setattr(lm, "PART_BYTES", part)
    rows = dict(enumerate(texts(), 1))
    docs = documents(spark, list(rows.items()))
    counts = Counter(t for i, x in rows.items() if i % 3 for t in tokens(x))
    found = scored(spark, docs.where("doc_id % 3 > 0"), docs)
    assert sorted(r["doc_id"] for r in found) == sorted(rows)
    for r in found:
        own = tokens(rows[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[t] > 0 for t in own))
        assert r["train_tokens"] == sum(counts.values())
        assert math.isclose(r["base_score"], base_score(rows[r["doc_id"]], counts), rel_tol=1e-9)
        assert r["lang"] is None and r["gone"] == 7


def test_scores_follow_smoothed_pairs(spark):
    # Counts of 0, 1 and 2^k - 1 equal the middle of their level or are close to it.
    rows = {1: "a b", 2: "a c", 3: "b a", 4: None}
    counts = Counter(t for x in rows.values() for t in tokens(x))
    pairs = Counter(p for x in rows.values() for p in zip([None, *tokens(x)], tokens(x)))
    total = sum(counts.values()) + len(counts) + 1
    middle = {0: 0, 1: 1, 2: 2.5, 3: 2.5}

    def chance(before, t):
        pair = min(middle[pairs[before, t]], counts[before])
        return math.log10((pair + lm.PRIOR * (counts[t] + 1) / total) / (counts[before] + lm.PRIOR))

    for r in scored(spark, documents(spark, list(rows.items())), documents(spark, list(rows.items()))):
        own = tokens(rows[r["doc_id"]])
        assert math.isclose(r["score"], sum(chance(*p) for p in zip([None, *own], own)), rel_tol=1e-9)


def test_filter_never_finds_less_than_was_stored(spark):
    docs = documents(spark, [(i, f"word{i % 700} next{i % 30}") for i in range(3000)])
    model = lm.train(docs, Scratch(spark, "test-filter"))
    part = model.part(*model.parts[0])
    seen, _ = lm._tokens(docs.select("text").toArrow().column(0).combine_chunks())
    levels = dict(zip(seen.tolist(), part.levels(seen).tolist()))
    counts = Counter(seen.tolist())
    assert all(levels[h] >= n.bit_length() for h, n in counts.items())
    assert sum(levels[h] > n.bit_length() for h, n in counts.items()) < 0.1 * len(counts)


def test_no_texts_to_learn_from_or_to_score(spark):
    (only,) = scored(spark, documents(spark, []), documents(spark, [(1, "a b")]))
    assert (only["n_tokens"], only["n_known"], only["train_tokens"], only["base_score"], only["score"]) == (3, 0, 0, 0, 0)
    assert scored(spark, documents(spark, [(1, "a b")]), documents(spark, [])) == []


def test_registered_query_leaves_a_seventh_out(spark, tmp_path):
    rows = list(enumerate(texts(3), 1)) + [(None, "no id"), (90, "same id"), (90, "same id")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = lm.document_scores(spark, str(tmp_path)).collect()
    held = {i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    counts = Counter(t for i, x in rows if not held[i] for t in tokens(x))
    assert len(found) == len(rows) and {r["train_tokens"] for r in found} == {sum(counts.values())}
    assert all(r["held_out"] == held[r["doc_id"]] for r in found)
