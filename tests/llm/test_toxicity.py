"""Toxicity scores on texts whose toxic words are made up for the test."""

import random

import numpy as np
from samples import documents, prose

from textenrich.llm import toxicity

INSULTS = ["zorgface", "blarghead", "snotgrub", "vilemunch"]


def corpus():
    rng = random.Random(8)
    rows, toxic = [], {}
    for i in range(1, 1201):
        words = prose(rng, rng.randrange(10, 80), 60)
        toxic[i] = i % 6 == 0
        if toxic[i]:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words)))
    return rows, toxic


def test_held_out_texts_are_told_apart(spark):
    rows, toxic = corpus()
    docs = documents(spark, [*rows, (2000, None), (2001, "")])
    labels = spark.createDataFrame([(i, int(t)) for i, t in toxic.items() if i % 7], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, ~toxicity.held_out())
    scored = toxicity.score_texts(docs, model).withColumn("held", toxicity.held_out()).collect()
    assert len(scored) == len(rows) + 2 and all(0 <= r["score"] <= 1 for r in scored)
    held = [(r["score"] >= 0.5) == toxic[r["doc_id"]] for r in scored if r["held"] and r["doc_id"] < 2000]
    assert np.mean(held) > 0.95


def test_without_toxic_labels_all_is_clean(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    model = toxicity.train(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"))
    assert all(r["score"] < 0.5 for r in toxicity.score_texts(docs, model).collect())
    assert toxicity.score_texts(documents(spark, []), model).count() == 0


def test_confirmed_texts_are_among_the_unlabelled_too(spark, monkeypatch):
    marks = []
    monkeypatch.setattr(toxicity, "fit", lambda features, offsets, toxic, prior: marks.extend(toxic.tolist()))
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "doc_id long, toxic int")
    toxicity.train(documents(spark, [(i, f"text {i}") for i in range(1, 9)]), labels)
    assert (marks.count(True), marks.count(False)) == (2, 8)
