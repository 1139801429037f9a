"""Log probabilities of texts under a word-pair model learned from a corpus.

The counts of words and word pairs live in a log-frequency Bloom filter.  An
n-gram whose count has the level q (1 for once, 2 for up to 3 times, 3 for up to
7 times, and so on) is stored as the q keys (n-gram, 1) to (n-gram, q).  A lookup
probes these keys in turn, and the first one missing tells the level.  A lookup
never finds less than was stored, and seldom more.

The filter grows with the corpus.  It is built on the executors in segments, each
holding the n-grams of one range of hashes, and broadcast in parts of a bounded
size.  A corpus whose filter exceeds one part is scored in several passes, each
of which looks up the n-grams of its part; the result is the same.

Exact word counts come from a bounded dictionary of the most frequent words, which
is broadcast too, and from a join for all other words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

# Filter bits for each stored key.
KEY_BITS = 12
# Training tokens whose n-grams make up one segment of the filter, on average.
SEGMENT_TOKENS = 1 << 20
# Largest part of the filter that is broadcast at once, in bytes.
PART_BYTES = 128 << 20
# Most words of the broadcast dictionary of exact counts.
DICTIONARY_WORDS = 1 << 20
# Weight of the word distribution against the pairs seen after a word, in tokens.
PRIOR = 300.0
# N-grams that a task counts before it passes them on.
_BUFFER = 1 << 22

SCORES = ("n_tokens", "n_known", "train_tokens", "base_score", "score")

# Stands after the last word of each text, and so before the first word of the next.
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.ones(256, bool)
_WORD[[32, *range(9, 14)]] = False

# Middle of the counts of each level.
_COUNTS = np.array([0.0] + [(2.0 ** (q - 1) + 2.0**q - 1) / 2 for q in range(1, 65)])


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of each text, each followed by an end, with offsets."""
    data, offsets = words.utf8(column)
    data = words.LOWER[data]
    starts, ends, firsts = words.split(data, offsets, _WORD)
    offsets = firsts + np.arange(len(firsts))
    out = np.full(offsets[-1], _END)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    out[np.arange(len(starts)) + text] = words.hash_spans(data, starts, ends)
    return out, offsets


def _pairs(tokens: np.ndarray) -> np.ndarray:
    return words.mix(np.concatenate(([_END], tokens[:-1])) * _STEP + tokens)


def _counted(hashes: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in ascending order and how often each occurs."""
    flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
    if counts is None:
        return np.unique(flat, return_counts=True)
    order = np.argsort(flat)
    flat = flat[order]
    first = np.flatnonzero(np.concatenate(([True], flat[1:] != flat[:-1]))[: len(flat)])
    weights = np.concatenate([np.zeros(0, np.int64), *counts])[order]
    return flat[first], np.add.reduceat(weights, first) if len(first) else weights


def _count(docs: DataFrame, pairs: bool) -> DataFrame:
    """Partial counts (hash, n) of all words, or of all word pairs, of the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            found, n = _counted(held)
            return pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["hash", "n"])

        for part in words.slices(batches, "text"):
            tokens, _ = _tokens(part.column(0))
            held.append(_pairs(tokens) if pairs else tokens)
            size += len(tokens)
            if size >= _BUFFER:
                yield flush()
                held, size = [], 0
        yield flush()

    return docs.select("text").mapInArrow(count, "hash long, n long")


def _key(hashes: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Place of a key within a segment of any size, and the four bits it sets there."""
    x = words.mix(hashes + np.uint64(level * int(_STEP) % (1 << 64)))
    bits = np.zeros(len(x), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << ((x >> np.uint64(shift)) & np.uint64(63))
    return x >> np.uint64(24), bits


def _segment(hashes: np.ndarray, segments: int) -> np.ndarray:
    """Segments cut the range of hashes evenly; ``segments`` is a power of two."""
    return (hashes >> np.uint64(1) >> np.uint64(64 - segments.bit_length())).astype(np.int64)


def _build(segments: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filter words of the segments whose n-grams this task holds."""
        held, counts = [], []
        for batch in batches:
            held.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            counts.append(batch.column(1).to_numpy(zero_copy_only=False))
        hashes, n = _counted(held, counts)
        levels = np.frexp(n.astype(float))[1]
        owner = _segment(hashes, segments)
        for segment in np.unique(owner).tolist():
            low, high = np.searchsorted(owner, [segment, segment + 1])
            level = levels[low:high]
            out = np.zeros(int(level.sum()) * KEY_BITS // 64 + 1, np.uint64)
            for q in range(1, int(level.max()) + 1):
                place, bits = _key(hashes[low:high][level >= q], q)
                np.bitwise_or.at(out, (place % np.uint64(len(out))).astype(np.int64), bits)
            yield pa.record_batch([pa.array([segment]), pa.array([len(out)]), pa.array([out.tobytes()])], ["segment", "size", "bits"])

    return build


@dataclass
class Filter:
    """Some consecutive segments of the filter."""

    segments: int
    first: int
    # Where each segment begins in ``bits``, with the end of the last.
    begins: np.ndarray
    bits: np.ndarray

    def levels(self, hashes: np.ndarray) -> np.ndarray:
        """Level of each n-gram's count; 0 for unseen ones and other parts' ones."""
        out = np.zeros(len(hashes), np.uint8)
        segment = _segment(hashes, self.segments) - self.first
        left = np.flatnonzero((segment >= 0) & (segment < len(self.begins) - 1))
        begin = self.begins[:-1][segment[left]]
        size = np.diff(self.begins)[segment[left]].astype(np.uint64)
        left, begin, size = (x[size > 0] for x in (left, begin, size))
        level = 0
        while len(left) and level < 64:
            level += 1
            place, bits = _key(hashes[left], level)
            there = self.bits[begin + (place % size).astype(np.int64)] & bits == bits
            left, begin, size = left[there], begin[there], size[there]
            out[left] = level
        return out


@dataclass
class LanguageModel:
    """Counts of a corpus: exact ones of its words, and the filter of all n-grams."""

    tokens: int
    distinct: int
    segments: int
    # First and last segment of each part that is broadcast at once.
    parts: list[tuple[int, int]]
    filter: DataFrame
    # The most frequent words in order of their hashes, and the counts of all others.
    frequent: np.ndarray
    frequent_counts: np.ndarray
    others: DataFrame

    def part(self, first: int, last: int) -> Filter:
        rows = self.filter.where(F.col("segment").between(first, last)).toArrow().sort_by("segment")
        sizes = np.zeros(last - first + 1, np.int64)
        sizes[rows.column("segment").to_numpy() - first] = rows.column("size").to_numpy()
        bits = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_py(), np.uint64) for x in rows.column("bits"))])
        return Filter(self.segments, first, np.concatenate(([0], np.cumsum(sizes))), bits)


def train(docs: DataFrame, scratch: Scratch) -> LanguageModel:
    """Count the words and word pairs of all texts (column ``text``).

    A null text is an empty one; it still counts as one end.  Words are compared
    by a 64-bit hash.
    """
    spark = docs.sparkSession
    counts = scratch.table(_count(docs, False).groupBy("hash").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    # The dictionary takes whole classes of counts, the highest first, while they fit.
    size_class = F.floor(F.log2("n") * 8)
    classes = counts.groupBy(size_class.alias("class")).count().orderBy(F.desc("class")).collect()
    least, total = math.inf, 0
    for row in classes:
        total += row["count"]
        if total > DICTIONARY_WORDS:
            break
        least = row["class"]
    frequent = counts.where(size_class >= F.lit(float(least))).toArrow()
    hashes, n = _counted([frequent.column("hash").to_numpy().view(np.uint64)], [frequent.column("n").to_numpy()])

    segments = 1 << max(0, math.ceil(math.log2(max(1, tokens) / SEGMENT_TOKENS)))
    grams = counts.union(_count(docs, True))
    owner = F.shiftrightunsigned(F.shiftrightunsigned("hash", 1), 64 - segments.bit_length())
    built = grams.repartition(segments, owner).mapInArrow(_build(segments), "segment long, size long, bits binary")
    built = scratch.table(built)
    parts, first, held = [], 0, 0
    for segment, size in sorted(map(tuple, built.select("segment", "size").collect())):
        if held and held + 8 * size > PART_BYTES:
            parts.append((first, segment - 1))
            first, held = segment, 0
        held += 8 * size
    parts.append((first, segments - 1))
    others = counts.where(size_class < F.lit(float(least)))
    return LanguageModel(tokens, distinct, segments, parts, built, hashes, n, others)


def score_texts(docs: DataFrame, model: LanguageModel, scratch: Scratch, text: str = "text") -> DataFrame:
    """Score whole texts; returns the columns of ``docs`` but the text, and:

    ``n_tokens``: words and one end; ``n_known``: those that the model has seen;
    ``train_tokens``: tokens that it has learned from; ``base_score``: log10
    probability under its word counts alone, plus one for each; ``score``: the
    same under its word pairs, smoothed with the words.  A null text is scored as
    an empty one.  Columns of ``docs`` with these names are replaced.
    """
    spark = docs.sparkSession
    rest = [c for c in docs.columns if c != text and c not in SCORES]
    rows = docs.select(
        *rest, F.monotonically_increasing_id().alias("row of text"), F.col(text).alias("text to score"), F.lit(b"").alias("levels found")
    )
    going = rows.schema
    done = docs.select(
        *rest,
        *[F.lit(0).cast("long").alias(c) for c in ("row of text", "n_tokens", "n_known")],
        F.lit(0.0).alias("base_score"),
        F.lit(0.0).alias("score"),
        F.array().cast("array<long>").alias("other words"),
    ).schema
    frequent = spark.sparkContext.broadcast((model.frequent, model.frequent_counts))
    total = model.tokens + model.distinct + 1

    def look_up(part, first: bool, last: bool):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, known_counts = frequent.value
            for batch in words.slices(batches, "text to score"):
                kept = batch.columns[: len(rest) + 1]
                tokens, offsets = _tokens(batch.column(len(rest) + 1))
                levels = np.stack((part.value.levels(tokens), part.value.levels(_pairs(tokens))), axis=1)
                if not first:
                    levels |= words.utf8(batch.column(len(rest) + 2))[0].reshape(-1, 2)
                if not last:
                    ends = pa.array(2 * offsets, pa.int64())
                    found = pa.LargeBinaryArray.from_buffers(
                        pa.large_binary(), batch.num_rows, [None, ends.buffers()[1], pa.py_buffer(levels.tobytes())]
                    )
                    yield pa.record_batch([*kept, batch.column(len(rest) + 1), found.cast(pa.binary())], going.names)
                    continue
                at = np.searchsorted(known, tokens)
                exact = np.zeros(len(tokens), bool) if not len(known) else known[np.minimum(at, len(known) - 1)] == tokens
                count = _COUNTS[levels[:, 0]]
                count[exact] = known_counts[at[exact]]
                word = (count + 1) / total
                before = np.concatenate(([0.0], count[:-1]))
                # An end comes before each text's first word.
                before[offsets[:-1]] = count[offsets[1:] - 1]
                pair = np.minimum(_COUNTS[levels[:, 1]], before)
                chance = np.log10((pair + PRIOR * word) / (before + PRIOR))
                others = np.concatenate(([0], np.cumsum(~exact)))[offsets]
                made = [
                    pa.array(np.diff(offsets)),
                    pa.array(np.diff(offsets) - np.diff(others)),
                    pa.array(np.add.reduceat(np.where(exact, np.log10(word), 0.0), offsets[:-1])),
                    pa.array(np.add.reduceat(chance, offsets[:-1])),
                    pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(tokens[~exact].view(np.int64))),
                ]
                yield pa.record_batch([*kept, *made], done.names)

        return score

    for i, (low, high) in enumerate(model.parts):
        part = spark.sparkContext.broadcast(model.part(low, high))
        last = i == len(model.parts) - 1
        rows = scratch.table(rows.mapInArrow(look_up(part, i == 0, last), done if last else going))
        part.destroy()
    frequent.destroy()

    # Counts of the words outside the dictionary; unseen ones have none.
    other = rows.select("row of text", F.explode("other words").alias("hash")).join(model.others, "hash", "left")
    other = other.groupBy("row of text").agg(
        F.count("n").alias("others known"),
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(total)))).alias("others score"),
    )
    return rows.join(other, "row of text", "left").select(
        *rest,
        "n_tokens",
        (F.col("n_known") + F.coalesce("others known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("others score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def held_out(id_column: str = "doc_id") -> Column:
    """The seventh of the ids that no model learns from; a missing id is not held out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    scratch = Scratch(spark, "language-model")
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out()), scratch)
    return score_texts(docs, model, scratch).select("doc_id", held_out().alias("held_out"), *SCORES)
