"""Removing every passage that an earlier document holds, to the byte.

Equal passages are found by suffix arrays, built in two stages: only suffixes
that are smaller than the one after them are sorted, the others follow from these
by scanning the buckets of equal first bytes.  Neighbours in the array with a
long enough common prefix are repeats.

No machine can hold the suffixes of a whole collection.  So texts are first cut
into runs of windows that share the smallest hash among their short substrings.
Equal windows always have the same key, wherever they stand.  Runs whose key
occurs in one document only can't repeat, and runs that equal a run of an earlier
document repeat as a whole.  What is left are different runs with the same key,
as at the edges of a repeated passage.  They are brought together by key, and each
group gets its own suffix array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

WINDOW = 50
# Bytes of the substrings that choose a window's key.
ANCHOR = 24
# If more different runs than this share a key, they are compared window by window.
COMMON = 5_000
# Runs that share one suffix array, about.
GROUP_RUNS = 20_000


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, in order of at least their first ``depth`` bytes."""
    size = len(data)
    # A suffix is smaller than the next one if its first different byte is.
    step = np.diff(data.astype(np.int16), append=-1)
    turn = np.minimum.accumulate(np.where(step != 0, np.arange(size), size)[::-1])[::-1]
    rising = step[turn] > 0
    padded = np.concatenate((data, np.zeros(depth, np.uint8)))
    places = np.flatnonzero(rising)
    prefixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, depth)[places])
    places = places[np.argsort(prefixes.view(f"S{depth}").ravel(), kind="stable")]
    ends = np.searchsorted(data[places], np.arange(257))
    falling: list[list[np.ndarray]] = [[] for _ in range(256)]
    # The last suffix has none after it that could place it.
    falling[data[-1]].append(np.array([size - 1]))
    out = []
    for byte in range(256):
        found = falling[byte]
        for batch in found:
            # Longer runs of the same byte follow the shorter ones.
            before = batch[batch > 0] - 1
            before = before[(data[before] == byte) & ~rising[before]]
            if len(before):
                found.append(before)
        bucket = np.concatenate([*found, places[ends[byte] : ends[byte + 1]]]).astype(np.int64)
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        first = data[before]
        for start, stop in zip(cuts := np.flatnonzero(np.diff(first, prepend=-1)) if len(first) else [], [*cuts[1:], len(first)]):
            falling[first[start]].append(before[start:stop])
    return np.concatenate(out)


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length, up to ``depth``, of what each suffix shares with the one before it."""
    padded = np.concatenate((data, np.zeros(depth, np.uint8)))
    shared = np.zeros(len(order), np.int64)
    alike = np.arange(1, len(order))
    for i in range(depth):
        alike = alike[padded[order[alike] + i] == padded[order[alike - 1] + i]]
        shared[alike] += 1
    return shared


def first_holders(texts: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each window of each text, the smallest id of a text that holds it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    order = suffix_array(data, WINDOW)
    text = np.searchsorted(ends, order, "right")
    whole = order + WINDOW <= ends[text]
    order, text = order[whole], text[whole]
    fresh = np.flatnonzero(common_prefixes(data, order, WINDOW) < WINDOW)
    lowest = np.minimum.reduceat(ids[text], fresh)
    holder = np.zeros(len(data), np.int64)
    holder[order] = np.repeat(lowest, np.diff(fresh, append=len(order)))
    return [holder[e - len(t) : e - WINDOW + 1] for t, e in zip(texts, ends.tolist())]


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: their text, first window, end and key."""
    count = len(data) - WINDOW + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    starts = np.arange(len(data) - ANCHOR + 1)
    keys = words.hash_spans(data, starts, starts + ANCHOR)
    width, lowest, span = 1, keys, WINDOW - ANCHOR + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:count], lowest[span - width : span - width + count])
    text = np.searchsorted(offsets, np.arange(count), "right") - 1
    inside = np.arange(count) + WINDOW <= offsets[text + 1]
    fresh = np.ones(count, bool)
    fresh[1:] = (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    first = np.flatnonzero(fresh & inside)
    closes = np.ones(count, bool)
    closes[:-1] = fresh[1:] | ~inside[1:]
    return text[first], first, np.flatnonzero(closes & inside) + WINDOW, lowest[first]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        text, _, _, key = window_runs(*words.utf8(part.column("text")))
        order = np.lexsort((key, text))
        again = (np.diff(key[order], prepend=0) == 0) & (np.diff(text[order], prepend=-1) == 0)
        yield pa.record_batch({"key": key[order][~again].view(np.int64)})


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        data, offsets = words.utf8(part.column("text"))
        text, first, end, key = window_runs(data, offsets)
        yield pa.record_batch(
            {
                "key": key.view(np.int64),
                "digest": words.hash_spans(data, first, end).view(np.int64),
                "id": part.column("id").take(pa.array(text)),
                # Start and length of a run fit into one number.
                "place": (first - offsets[text] << 32) | (end - first),
            }
        )


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        out: dict[str, list] = {"id": [], "key": [], "common": [], "start": [], "run": []}
        for name, text, runs in zip(*(part.column(c).to_pylist() for c in ("id", "text", "runs"))):
            raw = text.encode()
            for run in runs:
                # Of texts that share an id, some may be shorter.
                if run["end"] <= len(raw):
                    out["id"].append(name)
                    out["key"].append(run["key"])
                    out["common"].append(run["common"])
                    out["start"].append(run["start"])
                    out["run"].append(raw[run["start"] : run["end"]])
        types = {"id": pa.int64(), "key": pa.int64(), "common": pa.bool_(), "start": pa.int32(), "run": pa.binary()}
        yield pa.record_batch({c: pa.array(values, types[c]) for c, values in out.items()})


def _repeats(group: pa.Table) -> pa.Table:
    """Spans of a group of runs whose windows also stand in a run of an earlier document."""
    ids, starts = (group.column(c).to_numpy() for c in ("id", "start"))
    found = first_holders(group.column("run").to_pylist(), ids)
    run = np.repeat(np.arange(len(ids)), [len(f) for f in found])
    window = np.concatenate([np.arange(len(f)) for f in found])
    taken = np.concatenate(found) < ids[run]
    run, window = run[taken], window[taken]
    # Windows that follow one another in a run make one span.
    fresh = (np.diff(run, prepend=-1) != 0) | (np.diff(window, prepend=-1) != 1)
    last = np.append(fresh[1:], True)[: len(fresh)]
    run, first, end = run[fresh], window[fresh], window[last] + WINDOW
    return pa.table({"id": ids[run], "start": (starts[run] + first).astype(np.int32), "end": (starts[run] + end).astype(np.int32)})


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, row, place = [], [], []
        for i, run in enumerate(batch.column("run").to_pylist()):
            for start in range(len(run) - WINDOW + 1):
                digests.append(hashlib.blake2b(run[start : start + WINDOW], digest_size=16).digest())
                row.append(i)
                place.append(start)
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        row = np.array(row, np.int64)
        start = batch.column("start").to_numpy()[row] + np.array(place, np.int32)
        yield pa.record_batch({"id": batch.column("id").take(pa.array(row)), "start": start.astype(np.int32), "a": halves[:, 0], "b": halves[:, 1]})


def repeated_spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Bytes of each document (id, text) that lie in a 50-byte string which also
    stands in a document with a smaller id, as (id, start, end)."""
    keys = docs.select("text").mapInArrow(_keys, "key long")
    shared = scratch.table(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"))
    runs = docs.mapInArrow(_runs, "key long, digest long, id long, place long")
    placed = scratch.table(runs.join(shared, "key"))
    scratch.drop(shared)
    first = scratch.table(placed.groupBy("key", "digest").agg(F.min("id").alias("first")))
    variants = first.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1")
    contents = scratch.table(first.join(variants, "key", "left"))
    scratch.drop(first)
    start = F.shiftright("place", 32).cast("int")
    settled = scratch.table(
        placed.join(contents, ["key", "digest"])
        .where("first < id or variants > 1")
        .select("id", "key", start.alias("start"), (start + F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("end"), (F.col("first") < F.col("id")).alias("copied"), (F.col("variants") > COMMON).alias("common"))
    )
    scratch.drop(placed, contents)

    unlike = settled.where("not copied").groupBy("id").agg(F.collect_list(F.struct("key", "common", "start", "end")).alias("runs"))
    cut = scratch.table(
        docs.join(unlike.hint("merge"), "id")
        .select("id", "text", "runs")
        .mapInArrow(_cut_runs, "id long, key long, common boolean, start int, run binary")
    )
    groups = F.pmod(F.xxhash64("key"), F.lit(-(-cut.count() // GROUP_RUNS) or 1))
    rare = cut.where("not common").groupBy(groups.alias("group")).applyInArrow(_repeats, "id long, start int, end int")
    windows = scratch.table(cut.where("common").mapInArrow(_windows, "id long, start int, a long, b long"))
    lowest = scratch.table(windows.groupBy("a", "b").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    common = windows.join(lowest, ["a", "b"]).where("first < id")
    compared = scratch.table(rare.union(common.select("id", "start", (F.col("start") + WINDOW).alias("end"))))
    scratch.drop(cut, windows, lowest)
    return settled.where("copied").select("id", "start", "end").union(compared)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut repeated passages out of each text.

    Every byte goes that is part of a 50-byte string which also starts in a
    document with a smaller id.  Replaces the text by ``n_bytes``,
    ``n_removed``, ``n_spans`` (the pieces cut out) and ``kept``, the remaining
    bytes.  A null text counts as empty.  Rows that share an id count as one
    document, whose texts lose every place found in any of them.  Rows without
    an id stay whole.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = repeated_spans(texts.where("id is not null and text is not null"), scratch)
    # Starts and ends are only counted, so they need not stay in pairs.  Grouped by document,
    # they meet the texts without another shuffle.
    gone = found.groupBy(F.col("id").alias("id of text")).agg(F.collect_list("start").alias("starts of text"), F.collect_list("end").alias("ends of text"))
    rest = [c for c in docs.columns if c not in (text_column, "n_bytes", "n_removed", "n_spans", "kept")]
    joined = docs.join(gone.hint("merge"), F.col(id_column).cast("long") == F.col("id of text"), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches, text_column):
            data, offsets = words.utf8(part.column(text_column))
            edges = np.zeros(len(data) + 1, np.int64)
            for side, step in (("starts of text", 1), ("ends of text", -1)):
                places = part.column(side)
                text = np.repeat(np.arange(part.num_rows), places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                place = offsets[text] + places.flatten().to_numpy()
                edges += step * np.bincount(np.minimum(place, offsets[text + 1]), minlength=len(edges))
            gone = np.cumsum(edges[:-1]) > 0
            left = np.concatenate(([0], np.cumsum(~gone)))[offsets]
            _, _, cuts = words.split(gone.view(np.uint8), offsets, np.arange(256) == 1)
            kept = [None, pa.py_buffer(left.astype(np.int32)), pa.py_buffer(data[~gone])]
            columns = [
                pa.array(np.diff(offsets)),
                pa.array(np.diff(offsets) - np.diff(left)),
                pa.array(np.diff(cuts)),
                pa.Array.from_buffers(pa.binary(), part.num_rows, kept),
            ]
            yield pa.record_batch([*(part.column(c) for c in rest), *columns], [*rest, "n_bytes", "n_removed", "n_spans", "kept"])

    zero = F.lit(0).cast("long")
    schema = docs.select(*rest, zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.lit(b"").alias("kept")).schema
    return joined.select(*rest, text_column, "starts of text", "ends of text").mapInArrow(remove, schema)


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of the rest."""
    cleaned = drop_repeats(load_table(spark, base, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
