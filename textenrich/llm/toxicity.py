"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only positive labels are needed.  The unlabelled texts are a mixture of both
classes, so the risk of calling clean text toxic is estimated from them and
corrected by the share of toxic text, the class prior.  That correction can
turn negative when the model overfits; a non-negative estimator then steps back
instead of following it.

The model is linear in the distinct words and word beginnings of a text, and in
which of them repeat, hashed to a fixed number of features.  It uses only features whose frequency in toxic
texts clearly differs from the rest.  It is fitted with numpy on a bounded
sample and applied to whole texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.sources.tables import load_table

FEATURES = 1 << 22
# Largest samples that the model is fitted on, in texts.
MAX_TOXIC = 5_000
MAX_UNLABELLED = 20_000
# Bytes of the word beginnings that count as features beside whole words.
BEGINNINGS = (4, 6)
# How often a word or beginning must occur in a text for each further feature.
# Clean text can hold a toxic word's beginning by chance, but seldom repeats it.
REPEATS = (2, 3, 5)
# Standard deviations by which a feature must differ between the samples.
CLEAR = 3.5

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FEATURES)).astype(np.int64)


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, and those that
    repeat, with offsets."""
    data, offsets = words.utf8(column)
    data = words.LOWER[data]
    starts, ends, firsts = words.split(data, offsets, _WORD)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) * FEATURES
    found = [text + _bucket(words.hash_spans(data, starts, ends))]
    for size in BEGINNINGS:
        longer = ends - starts >= size
        begin = starts[longer]
        found.append(text[longer] + _bucket(words.mix(words.hash_spans(data, begin, begin + size) + np.uint64(size))))
    pairs, counts = np.unique(np.concatenate(found), return_counts=True)
    found = [pairs]
    for least in REPEATS:
        often = pairs[counts >= least]
        hashed = words.mix((often % FEATURES * 8 + least).astype(np.uint64))
        found.append(often // FEATURES * FEATURES + _bucket(hashed))
    pairs = np.unique(np.concatenate(found))
    return (pairs % FEATURES).astype(np.int32), np.searchsorted(pairs, np.arange(len(firsts)) * FEATURES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _telling(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weight from 0 to 1 of each feature by how clearly its frequencies differ."""
    inside = np.bincount(features[toxic[text]], minlength=FEATURES)
    outside = np.bincount(features[~toxic[text]], minlength=FEATURES)
    expected = (outside + 1) * toxic.sum() / max(1, (~toxic).sum())
    clear = np.abs(inside - expected) / np.sqrt(np.maximum(inside, expected) + 1)
    return np.where(clear >= CLEAR, np.minimum(1, clear / (3 * CLEAR)), 0.0)


def fit(
    features: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, prior: float, rounds: int = 400, decay: float = 3e-4
) -> np.ndarray:
    """Weights of a linear classifier by non-negative positive-unlabelled risk.

    ``toxic`` marks the confirmed texts, all others are unlabelled, and
    ``prior`` is the share of toxic texts among the unlabelled.  Returns one
    weight for each feature and the intercept at the end.
    """
    text = np.repeat(np.arange(len(toxic)), np.diff(offsets))
    scale = _telling(features, text, toxic)
    telling = scale[features] > 0
    text = text[telling]
    used, columns = np.unique(features[telling], return_inverse=True)
    values = scale[used][columns]
    weights, first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share_toxic = toxic / max(1, toxic.sum())
    share_other = ~toxic / max(1, (~toxic).sum())
    for step in range(1, rounds + 1):
        margin = np.bincount(text, weights[columns] * values, len(toxic)) + weights[-1]
        score = _sigmoid(margin)
        # Logistic loss: -log(score) for toxic, -log(1 - score) for clean.
        as_clean = np.logaddexp(0, margin)
        clean_risk = share_other @ as_clean - prior * (share_toxic @ as_clean)
        clean_slope = (share_other - prior * share_toxic) * score
        slope = prior * share_toxic * (score - 1) + clean_slope if clean_risk >= 0 else -clean_slope
        gradient = np.append(np.bincount(columns, slope[text] * values, len(used)), slope.sum())
        gradient[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    out = np.zeros(FEATURES + 1)
    out[used], out[-1] = weights[:-1] * scale[used], weights[-1]
    return out


def _rate(limit: int, rows: int) -> float:
    return min(1.0, limit / max(1, rows))


def _drawn(id_column: str, rate: float) -> Column:
    # A fixed pseudo-random share of the ids, the same on every run.
    return F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1_000_000)) < int(rate * 1_000_000)


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> np.ndarray:
    """Fit a model on documents (doc_id, text) and labels (doc_id, toxic).

    ``usable`` restricts the ids that may be learned from.  The prior is the
    share of toxic rows among usable labels.  Without any toxic label the
    model rates every text as clean.
    """
    usable = F.lit(True) if usable is None else usable
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    total, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return np.append(np.zeros(FEATURES), -20.0)
    confirmed = known.where((F.col("toxic") == 1) & _drawn("doc_id", _rate(MAX_TOXIC, toxic)))
    confirmed = confirmed.select("doc_id", F.lit(True).alias("confirmed")).distinct()
    # At most about MAX_TOXIC ids, so they fit every executor.
    texts = docs.select("doc_id", "text").where(usable).join(F.broadcast(confirmed), "doc_id", "left")
    # Confirmed texts can be drawn as unlabelled ones too, so that the prior holds for these at every size.
    drawn = _drawn("doc_id", _rate(MAX_UNLABELLED, docs.count()))
    roles = F.array_compact(F.array(F.when(F.col("confirmed"), True), F.when(drawn, False)))
    chosen = texts.select("text", F.explode(roles).alias("confirmed"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            found, offsets = word_features(part.column("text"))
            lists = pa.ListArray.from_arrays(offsets.astype(np.int32), found)
            yield pa.record_batch({"confirmed": part.column("confirmed"), "features": lists})

    sample = chosen.mapInArrow(features, "confirmed boolean, features array<int>").toArrow()
    lists = sample.column("features").combine_chunks()
    offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))))
    marks = sample.column("confirmed").fill_null(False).to_numpy()
    return fit(lists.flatten().to_numpy(), offsets, marks, min(0.99, max(0.001, toxic / total)))


def score_texts(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``score``, from 0 for clean to 1 for toxic, to documents.

    The whole text counts.  A null or empty text gets the score of a text
    without known words.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.astype(np.float32))
    rest = [c for c in docs.columns if c != "score"]
    text_at = rest.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, "text"):
            found, offsets = word_features(part.column(text_at))
            text = np.repeat(np.arange(part.num_rows), np.diff(offsets))
            margin = np.bincount(text, weights.value[found], part.num_rows) + weights.value[-1]
            yield pa.record_batch([*part.columns, pa.array(_sigmoid(margin))], [*rest, "score"])

    return docs.select(*rest).mapInArrow(score, docs.select(*rest, F.lit(0.5).alias("score")).schema)


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of the ids that no model learns from."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labels."""
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    model = train(docs, load_table(spark, base, "labels"), ~held_out())
    return score_texts(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
