"""Benchmark passages that occur in documents.

Each benchmark item is a set of windows of consecutive words.  A window can only
occur where its rarest shingle occurs, so shingles are ordered by their number
of occurrences in all documents and each window is looked up by its rarest one
alone.  The shingle's place in the window fixes where the window would start;
places that don't fit into the document are dropped, and the rest is verified
word by word.

The windows are a query set: they are sent to the documents in blocks of
bounded size, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

SHINGLE = 3
# Windows that are sent to the executors at once.
BLOCK_WINDOWS = 500_000

_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

SPANS = "spans array<struct<start:int,end:int>>, items array<string>"


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each text, with offsets."""
    data, offsets = words.utf8(column)
    data = words.LOWER[data]
    starts, ends, firsts = words.split(data, offsets, _WORD)
    return words.hash_spans(data, starts, ends), firsts


def _shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    # Shingle hash at every position; the last ones run into zeros.
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    out = np.full(len(hashes), size, np.uint64)
    for i in range(size):
        out = words.mix(out + padded[i : i + len(hashes)])
    return out


def _item_windows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        hashes, firsts = word_hashes(part.column("text"))
        item, rows = [], []
        for name, a, b in zip(part.column("item").to_pylist(), firsts[:-1].tolist(), firsts[1:].tolist()):
            for start in range(a, max(b - size, a) + 1 if b > a else a):
                item.append(name)
                rows.append(hashes[start : min(b, start + size)].tobytes())
        yield pa.record_batch({"item": pa.array(item, pa.string()), "words": pa.array(rows, pa.binary())})


class Windows:
    """One block of benchmark windows, indexed by their rarest shingle."""

    def __init__(self, items: list[str], rows: list[bytes], size: int):
        self.items = np.array(items, object)
        self.lengths = np.array([len(r) // 8 for r in rows])
        self.words = np.frombuffer(b"".join(r.ljust(8 * size, b"\0") for r in rows), np.uint64).reshape(-1, size)
        # Shingles of every window: (shingle size, hash) with the place in the window.
        self.sizes = np.minimum(self.lengths, SHINGLE)
        places = max(1, size - SHINGLE + 1)
        self.keys = np.zeros((len(rows), places), np.uint64)
        for n in np.unique(self.sizes).tolist():
            of = np.flatnonzero(self.sizes == n)
            for place in range(places):
                key = np.full(len(of), n, np.uint64)
                for i in range(n):
                    key = words.mix(key + self.words[of, min(place + i, size - 1)])
                self.keys[of, place] = key
        self.inside = np.arange(places) <= (self.lengths - self.sizes)[:, None]
        self.distinct = np.unique(self.keys[self.inside])

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Occurrences of each distinct shingle in a run of words."""
        total = np.zeros(len(self.distinct), np.int64)
        for n in np.unique(self.sizes).tolist():
            _, found = self._look_up(_shingles(hashes, n), self.distinct)
            total += np.bincount(found, minlength=len(total))
        return total

    @staticmethod
    def _look_up(shingles: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
        places = np.flatnonzero(keys[at] == shingles)
        return places, at[places]

    def order(self, counts: np.ndarray) -> None:
        """Choose each window's rarest shingle."""
        seen = np.where(self.inside, counts[np.minimum(np.searchsorted(self.distinct, self.keys), len(counts) - 1)], 2**62)
        self.place = seen.argmin(axis=1)
        prefix = self.keys[np.arange(len(self.keys)), self.place]
        self.by_prefix = np.argsort(prefix, kind="stable")
        self.prefixes, self.first = np.unique(prefix[self.by_prefix], return_index=True)
        self.first = np.append(self.first, len(prefix))

    def find(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows in the words of many texts, and which window it is."""
        starts, which = [], []
        for n in np.unique(self.sizes).tolist():
            places, prefix = self._look_up(_shingles(hashes, n), self.prefixes)
            many = self.first[prefix + 1] - self.first[prefix]
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            window = self.by_prefix[np.repeat(self.first[prefix], many) + step]
            start = np.repeat(places, many) - self.place[window]
            text = np.searchsorted(firsts, np.repeat(places, many), "right") - 1
            fits = (start >= firsts[text]) & (start + self.lengths[window] <= firsts[text + 1])
            start, window = start[fits], window[fits]
            for i in range(self.words.shape[1]):
                long = self.lengths[window] > i
                same = ~long | (hashes[np.minimum(start + i, len(hashes) - 1)] == self.words[window, i])
                start, window = start[same], window[same]
            starts.append(start)
            which.append(window)
        return np.concatenate(starts), np.concatenate(which)


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    size: int = 13,
) -> DataFrame:
    """Find the words of each document that lie in a passage of a benchmark item.

    A passage is any ``size`` consecutive words of an item, or a shorter item as
    a whole.  Words are runs of letters, digits and non-ASCII characters, with
    A-Z lower-cased.  Replaces the text by ``n_words``, the merged ``spans`` of
    hit words (numbered from 0, end excluded) and the ids of the ``items``.
    Null and empty texts have no words.  An item without an id counts as ''.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark-hits")
    items = benchmark.select(
        F.coalesce(F.col(item_column).cast("string"), F.lit("")).alias("item"), F.col(item_text_column).alias("text")
    )
    windows = scratch.table(items.mapInArrow(lambda b: _item_windows(b, size), "item string, words binary").distinct())
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    rest = [c for c in docs.columns if c not in (text_column, "n_words", "spans", "items")]
    texts = docs.select(*[F.col(c) for c in rest], F.col(text_column).cast("string").alias(text_column))
    if blocks > 1:
        texts = scratch.table(texts.withColumn("row of text", F.monotonically_increasing_id()))
        rest = [*rest, "row of text"]
    out_schema = texts.select(
        *rest, F.lit(0).cast("long").alias("n_words"), F.from_json(F.lit("{}"), SPANS).alias("s")
    ).select(*rest, "n_words", "s.spans", "s.items").schema

    def scan(block: Windows) -> DataFrame:
        if len(block.items):
            sent = spark.sparkContext.broadcast(block)

            def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros(len(sent.value.distinct), np.int64)
                for part in words.slices(batches, text_column):
                    total += sent.value.count(word_hashes(part.column(text_column))[0])
                seen = np.flatnonzero(total)
                yield pa.record_batch({"shingle": seen, "n": total[seen]})

            counted = texts.select(text_column).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
            counts = np.zeros(len(block.distinct), np.int64)
            counts[counted.column("shingle").to_numpy()] = counted.column("n").to_numpy()
            block.order(counts)
        sent = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = sent.value
            for part in words.slices(batches, text_column):
                hashes, firsts = word_hashes(part.column(text_column))
                spans, names = [[] for _ in range(part.num_rows)], [set() for _ in range(part.num_rows)]
                if len(known.items) and len(hashes):
                    starts, which = known.find(hashes, firsts)
                    text = np.searchsorted(firsts, starts, "right") - 1
                    for t, start, window in zip(text.tolist(), (starts - firsts[text]).tolist(), which.tolist()):
                        spans[t].append((start, start + int(known.lengths[window])))
                        names[t].add(known.items[window])
                found = [
                    pa.array(np.diff(firsts), pa.int64()),
                    pa.array([_merged(s) for s in spans], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))),
                    pa.array([sorted(n) for n in names], pa.list_(pa.string())),
                ]
                yield pa.record_batch([*(part.column(c) for c in rest), *found], [*rest, "n_words", "spans", "items"])

        return texts.mapInArrow(find, out_schema)

    parts = []
    for i in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == i).toArrow()
        parts.append(scan(Windows(rows.column("item").to_pylist(), rows.column("words").to_pylist(), size)))
    if blocks == 1:
        return parts[0]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [_merged([(s["start"], s["end"]) for s in spans]) for spans in batch.column("spans").to_pylist()]
            spans = pa.array(merged, batch.column("spans").type)
            yield batch.set_column(batch.schema.get_field_index("spans"), "spans", spans)

    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    # Only documents with hits in a later block travel; the first block has every row.
    hits = found.where(F.size("items") > 0).groupBy("row of text").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
    rows = parts[0].drop("spans", "items").join(hits, "row of text", "left")
    none = parts[0].schema
    rows = rows.select(
        *[F.col(c) for c in rest],
        "n_words",
        *[F.coalesce(F.col(c), F.array().cast(none[c].dataType)).alias(c) for c in ("spans", "items")],
    )
    return rows.mapInArrow(join, rows.schema).drop("row of text")


def hit_words() -> Column:
    """Number of hit words of a row of ``benchmark_hits``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated() -> Column:
    """True when at least one word and a twentieth of all words are hit."""
    return (hit_words() > 0) & (20 * hit_words() >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Share of each document that repeats passages of benchmark items."""
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    return benchmark_hits(docs, load_table(spark, base, "benchmark")).select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
