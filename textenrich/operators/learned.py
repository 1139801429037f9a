"""A tagger that learns from labelled tokens.

The model is a decision list.  Each token has a few features: the word, the word with
its neighbours, and the shapes of all three, which also unseen words have.  Training
counts how often each feature goes with each label, which is one aggregation.  A token
takes the label of its most reliable feature.

The list is kept as a table.  Its most frequent features, ``ENTRIES`` at most, reach
the tasks as a broadcast, so its size doesn't grow with the training data.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textenrich.functions.ordering import global_rank
from textenrich.operators.inference import Model
from textenrich.schemas import OUTSIDE
from textenrich.session import kept

ENTRIES = 1 << 20


@lru_cache(1 << 16)
def word_shape(word: str) -> str:
    """``Aa`` for Kessa, ``0-0`` for 2024-06: the kinds of characters, without repeats."""
    kinds = ("0" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c for c in word)
    return "".join(kind for kind, _ in groupby(kinds))


def token_features(words: list[str]) -> list[list[str]]:
    """The features of each word of a sentence; the first is the word itself.

    Tokens hold no spaces, so joined ones can't be mistaken for others.
    """
    near = ["", "", *words, "", ""]
    shapes = [word_shape(w) for w in near]
    return [
        [
            f"word {near[i]}",
            f"before {near[i - 1]} {near[i]}",
            f"after {near[i]} {near[i + 1]}",
            f"shape {shapes[i]}",
            f"shape before {near[i - 1]} {shapes[i]}",
            f"shape after {shapes[i]} {near[i + 1]}",
            f"shapes {shapes[i - 1]} {shapes[i]} {shapes[i + 1]}",
            f"wide shapes {' '.join(shapes[i - 2 : i + 3])}",
        ]
        for i in range(2, len(words) + 2)
    ]


def feature_counts(sents: DataFrame, *keys: str) -> DataFrame:
    """How often each feature goes with each label in sentence rows with ``labels``.

    The features of a batch are counted before they leave the Python worker.
    """
    rows = sents.select(*keys, "labels", "words")
    schema = T.StructType([*rows.schema.fields[: len(keys)], T.StructField("label", T.StringType()), T.StructField("feature", T.StringType()), T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, Counter] = defaultdict(Counter)
            for *group, labels, words in zip(*[column.to_pylist() for column in batch.columns]):
                for label, features in zip(labels, token_features(words)):
                    found[(*group, label)].update(features)
            for group, features in found.items():
                same = [pa.array([value] * len(features), batch.schema.types[i]) for i, value in enumerate(group[:-1])]
                label = pa.array([group[-1]] * len(features), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*same, label, pa.array(features.keys(), pa.string()), pa.array(features.values(), pa.int64())], names=schema.names
                )

    return rows.mapInArrow(count, schema).groupBy(*keys, "feature", "label").agg(F.sum("n").alias("n"))


def decision_list(counts: DataFrame) -> DataFrame:
    """The commonest label of each feature: (feature, label, n, total).

    Equal counts go to the label that sorts first.
    """
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "label"))
    rows = kept(counts.groupBy("feature").agg(best.alias("best"), F.sum("n").alias("total")))
    if rows.count() > ENTRIES:
        rows = global_rank(rows.sparkSession, rows, [F.desc("total"), F.col("feature")]).where(F.col("rank") <= ENTRIES)
    return rows.select("feature", F.col("best.label").alias("label"), (-F.col("best.fewer")).alias("n"), "total")


def list_tagger(decisions: DataFrame, doubt: float | None) -> Callable[[], Model]:
    """A model for ``tag_sentences`` from a decision list.

    A feature's reliability is ``n / (total + doubt)``, so rare ones count less the
    higher ``doubt`` is.  With None only the words themselves decide.
    """
    load_all = list_taggers(decisions if doubt is not None else decisions.where(F.col("feature").startswith("word ")), (doubt,))

    def load() -> Model:
        label = load_all()
        return lambda words: label(words)[0]

    return load


def list_taggers(decisions: DataFrame, doubts: tuple[float | None, ...]) -> Callable[[], Callable[[list[str]], list[list[str]]]]:
    """Like ``list_tagger`` for several doubts at once: the labels under each of them.

    The features of a sentence are made and looked up once for all.
    """
    scores = [(F.col("n") / (F.col("total") + F.lit(doubt or 0.0))).alias(f"score {i}") for i, doubt in enumerate(doubts)]
    table = decisions.select("feature", "label", *scores).toPandas()
    entries = zip(table["label"], *[table[f"score {i}"] for i in range(len(doubts))])
    shared = decisions.sparkSession.sparkContext.broadcast(dict(zip(table["feature"], entries)))
    unknown = (OUTSIDE, *[0.0] * len(doubts))
    # Features to look at; the first is the word itself.
    sizes = [1 if doubt is None else None for doubt in doubts]

    def load() -> Callable[[list[str]], list[list[str]]]:
        known = shared.value

        def label(words: list[str]) -> list[list[str]]:
            found = [[known.get(f, unknown) for f in features] for features in token_features(words)]
            # The first of equally reliable features counts.
            return [[max(hits[:size], key=itemgetter(i))[0] for hits in found] for i, size in enumerate(sizes, 1)]

        return label

    return load
