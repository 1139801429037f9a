"""Removing repeated passages by content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash
of the last bytes has a certain pattern.  So the same passage is cut at the same
places wherever it stands, and an insertion only changes the chunks around it.
Chunks are compared by a 128-bit digest, and only the first of equal ones stays, by
document and by place within it.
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

# Chunks have at least SHORTEST bytes, and end at one place in 2**CUT_BITS after
# that or at LONGEST bytes.  Passages of some 300 bytes hold whole chunks.
SHORTEST = 48
LONGEST = 256
CUT_BITS = 5

_GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Gear hash at every byte: each step shifts the hash and adds the byte's value.

    The shift pushes a byte out after 32 steps, so the hash is a sum over 32
    bytes, built by doubling the width of the sums.
    """
    sums = _GEAR[data]
    width = 1
    while width < 32:
        wider = sums.copy()
        wider[width:] += sums[:-width] << np.uint32(width)
        sums, width = wider, 2 * width
    return sums


def cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all chunks, and for each text the index of its first chunk."""
    # The top bits depend on all of the last 32 bytes.  No cut splits a character.
    inside = np.append(data & 0xC0 == 0x80, False)
    marks = np.flatnonzero(gear_hashes(data) >> np.uint32(32 - CUT_BITS) == 0) + 1
    marks = [*marks[~inside[marks]].tolist(), len(data) + SHORTEST + 1]
    ends, firsts, at = [], [0], 0
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        while start < stop:
            least, most = start + SHORTEST, min(start + LONGEST, stop)
            while marks[at] < least:
                at += 1
            start = min(marks[at], most)
            while inside[start]:
                start -= 1
            ends.append(start)
        firsts.append(len(ends))
    return np.array(ends, np.int64), np.array(firsts, np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        data, offsets = words.utf8(part.column("text"))
        ends, firsts = cut(data, offsets)
        starts = np.concatenate(([0], ends[:-1]))[: len(ends)]
        text = np.repeat(np.arange(part.num_rows), np.diff(firsts))
        number = np.arange(len(ends)) - firsts[text]
        # The end of a text can be short and the same by chance, so it is compared
        # together with the chunk before it.
        begins = starts.copy()
        short = np.flatnonzero((ends - starts < SHORTEST) & (number > 0))
        begins[short] = starts[short - 1]
        raw = memoryview(data.tobytes())
        digests = b"".join(
            hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(begins.tolist(), ends.tolist())
        )
        halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
        yield pa.record_batch(
            {
                "id": part.column("id").take(pa.array(text)),
                # Documents in order of their id, chunks in order within them.
                "number": pa.array(number, pa.int32()),
                "start": pa.array(starts - offsets[text], pa.int32()),
                "size": pa.array(ends - starts, pa.int32()),
                "digest_a": halves[:, 0],
                "digest_b": halves[:, 1],
            }
        )


def repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Chunks that also stand in a document with a smaller id, or earlier in their own.

    A last chunk under ``SHORTEST`` bytes counts if the chunk before it stands
    there too, or if it is the whole text in both.
    Returns (id, number, start, size) with byte offsets into the UTF-8 text.
    The chunks of null and empty texts and of rows without an id don't count.
    """
    scratch = Scratch(docs.sparkSession, "chunks")
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")
    )
    chunks = texts.mapInArrow(_chunks, "id long, number int, start int, size int, digest_a long, digest_b long")
    digest = ["digest_a", "digest_b"]
    place = F.struct("id", "number")
    first = chunks.groupBy(*digest).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = scratch.table(first.where("first < last").select(*digest, "first"))
    return chunks.join(first.hint("merge"), digest).where(F.col("first") < place).select("id", "number", "start", "size")


def drop_repeated_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Cut out of each text the chunks that an earlier document or place holds.

    The other columns stay; ``n_bytes``, ``n_removed`` and ``kept`` give the
    text's bytes, how many were removed and the remaining bytes.  A null text
    has no bytes.  Rows that share an id count as one document, whose texts
    lose every place found in any of them.
    """
    found = repeated_chunks(docs, id_column, text_column)
    gone = Scratch(docs.sparkSession, "chunks-found").table(
        found.groupBy(F.col("id").alias("id of text")).agg(F.collect_set(F.struct("start", "size")).alias("spans of text"))
    )
    rest = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "kept")]
    joined = docs.select(*rest).join(gone.hint("merge"), F.col(id_column).cast("long") == F.col("id of text"), "left").select(*rest, "spans of text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for text, spans in zip(batch.column(rest.index(text_column)).to_pylist(), batch.column("spans of text").to_pylist()):
                raw = (text or "").encode()
                place, left = 0, []
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    left.append(raw[place : span["start"]])
                    place = max(place, span["start"] + span["size"])
                left.append(raw[place:])
                kept.append(b"".join(left))
                sizes.append(len(raw))
            counts = pa.array(sizes, pa.int64())
            removed = pa.array([n - len(k) for n, k in zip(sizes, kept)], pa.int64())
            yield pa.record_batch(
                [*(batch.column(c) for c in rest), counts, removed, pa.array(kept, pa.binary())],
                [*rest, "n_bytes", "n_removed", "kept"],
            )

    schema = docs.select(
        *rest, F.lit(0).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"), F.lit(b"").alias("kept")
    ).schema
    return joined.mapInArrow(remove, schema)


def documents_without_repeated_chunks(spark: SparkSession, base: str) -> DataFrame:
    """What remains of each document without repeated chunks."""
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    return drop_repeated_chunks(docs).select(
        "doc_id", "n_bytes", "n_removed", (F.col("n_removed") > 0).alias("repeats"), F.decode("kept", "UTF-8").alias("text")
    )
