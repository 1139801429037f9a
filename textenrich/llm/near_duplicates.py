"""Near-duplicate documents by MinHash.

A document is its set of distinct word shingles.  Documents with equal sets
form one node.  For each node the minima of many universal hash functions are
cut into bands; nodes that agree on a band are candidates, their signatures
give an estimate, and pairs that pass it are confirmed on the full sets.
Confirmed links are closed into components.

Within a band's bucket all nodes are first compared with the smallest one.
That joins ordinary groups of copies in linear time.  Only buckets whose nodes
then still lie in different components are compared in full.  Such a bucket is
cut into blocks, each pair of blocks is one task's work, and a task returns
only links that join components, never the pairs it has tested.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.llm.components import connected_components
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

BAND_ROWS = 5
# Chance that a pair just at the threshold shares no band.
MISSED = 1e-5
# Nodes of a bucket that are compared with each other at once.
BLOCK_NODES = 512

_SPACE = np.ones(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with chance ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, with offsets."""
    data, offsets = words.utf8(column)
    data = words.LOWER[data]
    starts, ends, firsts = words.split(data, offsets, _SPACE)
    hashes, begins = words.shingles(words.hash_spans(data, starts, ends), firsts, size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(begins[:-1].tolist(), begins[1:].tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def _reduce(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    # reduceat over the non-empty texts only; empty ones get 0.
    out = np.zeros(len(offsets) - 1, values.dtype)
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = ufunc.reduceat(values, offsets[:-1][full])
    return out


def _sign(batches: Iterator[pa.RecordBatch], size: int, bands: int) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(20240501)
    factors = rng.integers(0, 1 << 63, (bands * BAND_ROWS, 2), np.uint64) * np.uint64(2) + np.uint64(1)
    for part in words.slices(batches, "text"):
        sets, offsets = shingle_sets(part.column("text"), size)
        minima = np.empty((len(offsets) - 1, len(factors)), np.uint32)
        for i, (a, b) in enumerate(factors):
            minima[:, i] = _reduce(np.minimum, ((sets * a + b) >> np.uint64(32)).astype(np.uint32), offsets)
        keys = np.empty((len(minima), bands), np.uint64)
        for i in range(bands):
            key = np.full(len(minima), i, np.uint64)
            for j in range(BAND_ROWS):
                key = words.mix(key * factors[j, 0] + minima[:, i * BAND_ROWS + j])
            keys[:, i] = key
        yield pa.record_batch(
            {
                "id": part.column("id"),
                "n_shingles": np.diff(offsets),
                "set_a": _reduce(np.add, words.mix(sets), offsets).view(np.int64),
                "set_b": _reduce(np.add, words.mix(sets ^ factors[0, 0]), offsets).view(np.int64),
                "minima": pa.array([row.tobytes() for row in minima], pa.binary()),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1, dtype=np.int32) * bands, keys.view(np.int64).ravel()
                ),
            }
        )


def _write_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        sets, offsets = shingle_sets(part.column("text"), size)
        rows = [sets[a:b].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.record_batch({"id": part.column("id"), "shingles": pa.array(rows, pa.binary())})


def agreement(percent: int, hashes: int) -> float:
    """Share of equal minima below which a pair is no candidate: five standard
    deviations under the threshold."""
    return percent / 100 - 5 * math.sqrt(percent / 100 * (1 - percent / 100) / hashes)


def _overlap(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate((x, y)))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _keep_pairs(batches: Iterator[pa.RecordBatch], test) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = (batch.column(c).to_pylist() for c in ("left", "right"))
        yield batch.filter(pa.array([test(x, y) for x, y in zip(left, right)], pa.bool_())).select(["a", "b"])


def _compare_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Links between components within one pair of blocks of a bucket."""
    ids = group.column("id").to_pylist()
    minima = np.stack([np.frombuffer(x, np.uint32) for x in group.column("minima").to_pylist()])
    sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
    block, component = (group.column(c).to_numpy() for c in ("block", "component"))
    band = group.column("at")[0].as_py()
    crossing = len(np.unique(block)) > 1 or group.column("one")[0] != group.column("two")[0]
    least = agreement(percent, minima.shape[1]) * minima.shape[1]
    of = {c: c for c in component.tolist()}

    def root(c: int) -> int:
        while of[c] != c:
            of[c] = c = of[of[c]]
        return c

    links = []
    for i in range(len(ids) - 1):
        other = component[i + 1 :] != component[i]
        if crossing:
            other &= block[i + 1 :] != block[i]
        others = np.flatnonzero(other) + i + 1
        same = minima[others] == minima[i]
        near = same.sum(axis=1) >= least
        # Each pair is left to the first band that it shares.
        shared = same[near].reshape(-1, minima.shape[1] // BAND_ROWS, BAND_ROWS).all(axis=2)
        for j in others[near][shared.argmax(axis=1) == band].tolist():
            x, y = root(int(component[i])), root(int(component[j]))
            if x != y and _overlap(sets[i], sets[j], percent):
                of[x] = y
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _with_both(pairs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    one = values.select(F.col("id").alias("a"), F.col(name).alias("left"))
    two = values.select(F.col("id").alias("b"), F.col(name).alias("right"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "left", "right")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, size: int = 5
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    Words are separated by ASCII white space and compared with A-Z lower-cased.
    Returns (id, n_shingles, component_id, kept) for every row of ``docs``:
    ``component_id`` is the smallest id of the group and ``kept`` marks the row
    that carries it.  Null and empty texts have no shingles and link with
    nothing.  Rows that share an id count as one document.  A row without an id
    takes no part: its component is null and it is kept.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    bands = band_count(percent)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = scratch.table(
        rows.mapInArrow(
            lambda batches: _sign(batches, size, bands),
            "id long, n_shingles long, set_a long, set_b long, minima binary, bands array<long>",
        )
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = scratch.table(signed.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("node")).where("node is not null"))
    first = scratch.table(
        signed.withColumnRenamed("id", "node").join(classes, [*same, "node"], "left_semi").select(F.col("node").alias("id"), "minima", "bands")
    )

    banded = first.select("id", F.posexplode("bands").alias("at", "band"))
    shared = scratch.table(
        banded.groupBy("band").agg(F.min("id").alias("pivot"), F.max("id").alias("last")).where("pivot < last").select("band", "pivot")
    )
    members = scratch.table(banded.join(shared, "band").distinct())
    pairs = members.where("pivot <> id").select(F.col("pivot").alias("a"), F.col("id").alias("b")).distinct()

    least = agreement(percent, bands * BAND_ROWS)

    def similar(x: bytes, y: bytes) -> bool:
        return np.mean(np.frombuffer(x, np.uint32) == np.frombuffer(y, np.uint32)) >= least

    def confirmed(x: bytes, y: bytes) -> bool:
        return _overlap(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)

    def full_sets(ids: DataFrame) -> DataFrame:
        return scratch.table(
            rows.join(scratch.table(ids.distinct()), "id", "left_semi").mapInArrow(
                lambda b: _write_sets(b, size), "id long, shingles binary"
            )
        )

    likely = scratch.table(
        _with_both(pairs, first, "minima").mapInArrow(lambda b: _keep_pairs(b, similar), "a long, b long")
    )
    sets = full_sets(likely.select(F.col("a").alias("id")).union(likely.select("b")))
    links = scratch.table(
        _with_both(likely, sets, "shingles").mapInArrow(lambda b: _keep_pairs(b, confirmed), "a long, b long")
    )
    scratch.drop(sets, likely)
    joined = scratch.table(connected_components(links, scratch))

    placed = members.join(joined, members["id"] == joined["node"], "left").select(
        "at", "band", "id", F.coalesce("component", "id").alias("component")
    )
    apart = scratch.table(
        placed.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
        .where("n > 2 and x < y")
        .select("band", F.ceil(F.col("n") / BLOCK_NODES).alias("blocks"))
    )
    unsettled = scratch.table(placed.join(apart, "band").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")))
    sets = full_sets(unsettled.select("id"))
    paired = (
        unsettled.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"one": F.least("block", "with"), "two": F.greatest("block", "with")})
        .join(first.select("id", "minima"), "id")
        .join(sets, "id")
    )
    more = paired.groupBy("band", "one", "two").applyInArrow(
        lambda group: _compare_blocks(group, percent), "a long, b long"
    )
    joined = scratch.table(connected_components(links.union(scratch.table(more)), scratch))

    grouped = (
        signed.select("id", *same)
        .join(classes, same, "left")
        .join(joined.select("node", "component"), "node", "left")
        .select("id", "n_shingles", F.coalesce("component", "node", "id").alias("component_id"))
    )
    return grouped.select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(load_table(spark, base, "documents"), percent=85)
