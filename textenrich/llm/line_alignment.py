"""Removing passages that a document shares, line by line, with an earlier one.

Every line points to the first document that holds it, so a document is paired
only with documents that it overlaps, and a line shared by a million documents
gives a million rows, not all their pairs.  The lines shared by a pair are
aligned as a patience diff does: lines that are unique on both sides, in the
longest sequence that keeps the order of both.  A repeated line is told apart by
its number within the document, which makes all lines unique.

The lines of a copied block can first occur in different documents, none of them
the one that holds the block.  So each short run of lines that is long enough to
be deleted also points to the first document that holds it.  Such a run is
aligned by itself, and longer blocks are made of overlapping runs.

An aligned block is deleted from the later document if it has some length in
bytes, however many documents hold it, or several lines.  A few short lines say
little about a common origin.  Blank lines don't part a block, and go with it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

# Bytes or lines that make a block long enough to be deleted.
BLOCK_BYTES = 40
BLOCK_LINES = 3

_IN_LINE = np.ones(256, bool)
_IN_LINE[0x0A] = False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in words.slices(batches, "text"):
        data, offsets = words.utf8(part.column("text"))
        starts, ends, firsts = words.split(data, offsets, _IN_LINE)
        inked = np.concatenate(([0], np.cumsum(data > 0x20)))
        filled = inked[ends] > inked[starts]
        text = np.repeat(np.arange(part.num_rows), np.diff(firsts))[filled]
        starts, ends = starts[filled], ends[filled]
        breaks = np.flatnonzero(data == 0x0A)
        number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets[text])
        hashes = words.hash_spans(data, starts, ends)
        order = np.lexsort((hashes, text))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
        place = np.arange(len(order))
        repeat = np.empty(len(order), np.uint64)
        repeat[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
        sizes = ends - starts
        # Index of the first line, number of lines, hash and bytes of each run.
        runs = [(place, np.ones(len(place), np.int64), words.mix(hashes + repeat), sizes)]
        run, size = hashes, sizes
        for n in range(2, BLOCK_LINES + 1):
            run, size = words.mix(words.mix(run[:-1]) + hashes[n - 1 :]), size[:-1] + sizes[n - 1 :]
            at = np.flatnonzero((text[: len(run)] == text[n - 1 :]) & ((size >= BLOCK_BYTES) | (n == BLOCK_LINES)))
            runs.append((at, np.full(len(at), n), run[at], size[at]))
        first, count, run, size = (np.concatenate(x) for x in zip(*runs))
        owner = pa.array(text[first])
        yield pa.record_batch(
            {
                "id": part.column("id").take(owner),
                "version": part.column("version").take(owner),
                # Places of the first and last line in the text, and of the first among the lines that aren't blank.
                "number": pa.array(number[first], pa.int32()),
                "last": pa.array(number[first + count - 1], pa.int32()),
                "place": pa.array((place - np.searchsorted(text, text))[first], pa.int32()),
                "run": run.view(np.int64),
                "lines": pa.array(count, pa.int32()),
                "size": pa.array(size, pa.int32()),
            }
        )


def align(pairs: list[tuple[int, int]]) -> list[int]:
    """Indices of a longest sequence of pairs that rises on both sides.

    ``pairs`` holds each line's place in the later and in the earlier document,
    sorted by the first; both places are unique.
    """
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(pairs)
    for i, (_, earlier) in enumerate(pairs):
        pile = bisect_left(tops, earlier)
        below[i] = piles[pile - 1] if pile else -1
        if pile == len(tops):
            tops.append(earlier)
            piles.append(i)
        else:
            tops[pile], piles[pile] = earlier, i
    found, i = [], piles[-1] if piles else -1
    while i >= 0:
        found.append(i)
        i = below[i]
    return found[::-1]


def duplicate_lines(matches: list[dict]) -> list[int]:
    """Lines to delete from one document, given the places of its lines and runs in earlier ones."""
    gone: set[int] = set()
    for m in matches:
        if m["lines"] > 1:
            gone.update(range(m["number"], m["last"] + 1))
    rows = sorted({(m["holder"], m["place"], m["held"], m["number"], m["size"]) for m in matches if m["lines"] == 1})
    for _, shared in groupby(rows, key=lambda r: r[0]):
        shared = list(shared)
        aligned = [shared[i] for i in align([(r[1], r[2]) for r in shared])]
        # Consecutive lines on both sides have the same key.
        blocks = groupby(enumerate(aligned), key=lambda x: (x[1][1] - x[0], x[1][2] - x[0]))
        for block in ([r for _, r in b] for _, b in blocks):
            if len(block) >= BLOCK_LINES or sum(r[4] for r in block) >= BLOCK_BYTES:
                gone.update(range(block[0][3], block[-1][3] + 1))
    return sorted(gone)


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = [duplicate_lines(m) for m in batch.column("matches").to_pylist()]
        yield pa.record_batch(
            [batch.column("id"), batch.column("version"), pa.array(lines, pa.list_(pa.int32()))], ["id", "version", "gone"]
        )


def drop_shared_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Delete from each text the blocks of lines that align with an earlier document.

    Earlier means a smaller id.  The other columns stay, and ``n_lines`` and
    ``n_removed`` count the lines before and the deleted ones.  A null text
    stays null with no lines.  Rows that share an id never lose lines to each
    other, and rows without an id stay as they are.
    """
    scratch = Scratch(docs.sparkSession, "line-alignment")
    version = F.xxhash64(F.col(text_column).cast("string"))
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), version.alias("version"), F.col(text_column).cast("string").alias("text")
    )
    lines = scratch.table(texts.mapInArrow(_lines, "id long, version long, number int, last int, place int, run long, lines int, size int"))
    first = scratch.table(
        lines.groupBy("run")
        .agg(F.min(F.struct("id", "place")).alias("first"), F.max("id").alias("latest"))
        .where("first.id < latest")
        .select("run", F.col("first.id").alias("holder"), F.col("first.place").alias("held"))
    )
    gone = scratch.table(
        lines.join(first, "run")
        .where("holder < id")
        .groupBy("id", "version")
        .agg(F.collect_list(F.struct("holder", "held", "number", "last", "place", "lines", "size")).alias("matches"))
        .mapInArrow(_delete, "id long, version long, gone array<int>")
        .where(F.size("gone") > 0)
    )
    scratch.drop(lines, first)
    gone = gone.select(F.col("id").alias("id of text"), F.col("version").alias("version of text"), F.col("gone").alias("lines gone"))
    rest = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    # The texts are shuffled at every size, so that small runs foretell large ones.
    joined = docs.select(*rest).join(
        gone.hint("merge"), (F.col(id_column).cast("long") == F.col("id of text")) & (version == F.col("version of text")), "left"
    )
    split = F.split(F.col(text_column), "\n")
    kept = F.array_join(F.filter(split, lambda _, i: ~F.array_contains("lines gone", i)), "\n")
    # Blank lines around a text that is gone would be left of it.
    kept = F.when(kept.rlike(r"[^\x00-\x20]"), kept).otherwise("")
    return joined.select(
        *[F.when(F.col("lines gone").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_column else F.col(c) for c in rest],
        F.when(F.col(text_column).isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.when(F.col("lines gone").isNull(), 0).otherwise(F.size("lines gone")).cast("long").alias("n_removed"),
    )


def documents_without_shared_lines(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the line blocks that they share with earlier ones."""
    return drop_shared_lines(load_table(spark, base, "documents").select("doc_id", "text"))
