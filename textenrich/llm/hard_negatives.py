"""Hard negatives for contrastive training, from an inverted multi-index.

For an anchor, its positives are the rows of its label with the highest inner
products.  A hard negative has another label and a score in a window below that of
a positive: high enough to teach something, and low enough to be no positive that
was labelled wrongly.

Vectors are cut in two halves, each with a codebook of its own.  A pair of codewords
is a cell.  A codeword's score plus the length of the anchor's half times the radius
around the codeword bounds what that half can add, so cells can be visited in the
order of their summed bounds, with a heap over the two sorted lists.  An anchor first
searches the best cells.  What it finds there certifies its windows: once a window is
full, only cells whose bound reaches its last score can change it.

The codebooks are fitted on a sample of bounded size.  They decide how much is
skipped, never what is found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textenrich.llm.nearest import _matrix
from textenrich.llm.scratch import Scratch

# Codewords of each half.
CODEWORDS = 16
# Rows that the codebooks are fitted on.
SAMPLE_ROWS = 4096
# Rows, and anchors, that one task compares at once.
BLOCK_ROWS = 8192
# Rows that an anchor searches before it asks what other cells can add.
FIRST_ROWS = 8192
# Bounds of a window in hundredths of the positive's score.
LOW, HIGH = 50, 95

_ANY = 1 << 62
_ASKS = "id long, label long, vector array<long>, windows array<struct<low: long, high: long>>, least double"


def _codebook(rows: np.ndarray) -> np.ndarray:
    """Centres of a few rounds of k-means, starting from evenly spaced rows."""
    centres = np.unique(rows, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(CODEWORDS, len(centres))).astype(int)]
    for _ in range(8):
        nearest = _nearest(rows, centres)[0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts, sums / np.maximum(counts, 1), centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each row, and the distance from it."""
    squares = (centres**2).sum(axis=1) - 2 * rows @ centres.T
    nearest = squares.argmin(axis=1)
    return nearest, np.sqrt(((rows - centres[nearest]) ** 2).sum(axis=1))


class MultiIndex:
    """Two codebooks, the radii around their words, and where the rows of each cell are."""

    def __init__(self, sample: np.ndarray):
        self.middle = sample.shape[1] // 2
        self.books = [_codebook(half) for half in self.halves(sample)]

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.middle], vectors[:, self.middle :]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cell of each vector, and the distances of its halves from their codewords."""
        (first, away), (second, away2) = (_nearest(h, b) for h, b in zip(self.halves(vectors), self.books))
        return first * CODEWORDS + second, away, away2

    def set_cells(self, rows: list) -> None:
        """Take the size and radii of each cell, and deal the cells to blocks.

        Small neighbouring cells share a block; the rows of a large one are spread
        over several.
        """
        self.rows = np.zeros(CODEWORDS**2, np.int64)
        self.first_block, self.blocks = np.zeros_like(self.rows), np.zeros_like(self.rows)
        self.radii = np.zeros((2, CODEWORDS))
        block, held = 0, 0
        for cell, n, *away in sorted(map(tuple, rows)):
            for half, word in enumerate(divmod(cell, CODEWORDS)):
                self.radii[half, word] = max(self.radii[half, word], away[half])
            if held and held + n > BLOCK_ROWS:
                block, held = block + 1, 0
            self.rows[cell], self.first_block[cell] = n, block
            self.blocks[cell] = -(-n // BLOCK_ROWS)
            block, held = block + self.blocks[cell] - 1, held + n

    def visits(self, vectors: np.ndarray) -> Iterator[Iterator[tuple[float, int]]]:
        """For each vector, its cells and their bounds, the highest bound first."""
        bounds = []
        for half, book, radii in zip(self.halves(vectors), self.books, self.radii):
            length = np.sqrt((half**2).sum(axis=1))
            bounds.append(half @ book.T + length[:, None] * radii[: len(book)])
        # The slack covers rounding; a higher bound only searches more.
        slack = 1e-9 * (1 + np.abs(bounds[0]).max(axis=1) + np.abs(bounds[1]).max(axis=1))
        yield from map(self._visit, bounds[0] + slack[:, None], bounds[1])

    def _visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
        order, order2 = np.argsort(-first), np.argsort(-second)
        first, second = first[order].tolist(), second[order2].tolist()
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            cell = int(order[i]) * CODEWORDS + int(order2[j])
            if self.rows[cell]:
                yield -bound, cell
            if i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[j], i + 1, j))
            if i == 0 and j + 1 < len(second):
                heapq.heappush(heap, (-first[0] - second[j + 1], 0, j + 1))

    def blocks_to_search(self, vectors: np.ndarray, least: np.ndarray | None) -> Iterator[list[int]]:
        """Blocks of the best cells of each vector; given ``least``, the others whose
        cells can hold a score as high as that."""
        for i, visit in enumerate(self.visits(vectors)):
            rows, near, far = 0, set(), set()
            for bound, cell in visit:
                early = rows < FIRST_ROWS
                if not early and (least is None or bound < least[i]):
                    break
                start = int(self.first_block[cell])
                (near if early else far).update(range(start, start + int(self.blocks[cell])))
                rows += int(self.rows[cell])
            yield sorted(near if least is None else far - near)


def _search(asks: pa.Table, rows: pa.Table, width: int, same: bool, k: int) -> pa.Table:
    """The first ``k`` rows of this block in each window of each anchor."""
    out = []
    if asks.num_rows and rows.num_rows:
        rows = rows.sort_by("id")
        ids, labels = (rows.column(c).to_numpy() for c in ("id", "label"))
        matrix = _matrix(rows.column("vector").combine_chunks(), width).T
        names, own = (asks.column(c).to_numpy() for c in ("id", "label"))
        windows = asks.column("windows").to_pylist()
        wanted = _matrix(asks.column("vector").combine_chunks(), width)
        for start in range(0, len(names), 256):
            for i, scores in enumerate(wanted[start : start + 256] @ matrix, start):
                usable = np.flatnonzero((labels == own[i]) & (ids != names[i]) if same else labels != own[i])
                usable_scores = scores[usable]
                for number, window in enumerate(windows[i]):
                    inside = np.flatnonzero((usable_scores >= window["low"]) & (usable_scores <= window["high"]))
                    if len(inside) > k:
                        found = usable_scores[inside]
                        inside = inside[found >= np.partition(found, -k)[-k]]
                    inside = inside[np.argsort(-usable_scores[inside], kind="stable")][:k]
                    out += [(names[i], number, ids[usable[j]], int(usable_scores[j])) for j in inside]
    columns = list(zip(*out)) or [[]] * 4
    return pa.table({c: pa.array(x, pa.int64()) for c, x in zip(("anchor", "window", "found", "score"), columns)})


def hard_negatives(
    rows: DataFrame, anchors: Column, scratch: Scratch, positives: int = 5, negatives: int = 3
) -> DataFrame:
    """Hard negatives of the rows that ``anchors`` selects.

    ``rows`` has (id: long, label: long, vector: array<long>) without nulls; other
    columns are ignored and shorter vectors padded with zeros.  An anchor's
    positives are its first ``positives`` rows of the same label, those of its own
    id left out.  For each of them the first ``negatives`` rows of other labels
    with ``LOW`` to ``HIGH`` hundredths of its score are returned, so none for a
    score below zero.  Higher scores come first, and ties go to the smaller id.  Of
    anchors that share an id, the smallest by label and vector counts.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    spark = rows.sparkSession
    rows = scratch.table(rows.select("id", "label", "vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    sample = rows.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE_ROWS).toArrow().column("vector").combine_chunks()
    empty = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    if not width:
        return empty
    index = MultiIndex(_matrix(sample, width))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = index.place(_matrix(batch.column("vector"), width))
            yield pa.record_batch([*batch.columns, *map(pa.array, made)], ["id", "label", "vector", "cell", "away", "away2"])

    placed = scratch.table(rows.mapInArrow(place, "id long, label long, vector array<long>, cell long, away double, away2 double"))
    cells = placed.groupBy("cell").agg(F.count("*"), F.max("away"), F.max("away2")).collect()
    index.set_cells(cells)
    # One row for each cell.
    dealt = spark.createDataFrame(
        [(r[0], int(index.first_block[r[0]]), int(index.blocks[r[0]])) for r in cells], "cell long, first long, blocks long"
    )
    placed = placed.join(F.broadcast(dealt), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("id"), "blocks")).alias("block"), "id", "label", "vector"
    )
    chosen = rows.where(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    chosen = scratch.table(chosen.select("id", "row.*"))
    groups = max(1, -(-chosen.count() // BLOCK_ROWS))

    def route(first: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                least = None if first else batch.column("least").to_numpy(zero_copy_only=False)
                blocks = list(index.blocks_to_search(_matrix(batch.column("vector"), width), least))
                taken = pa.array(np.repeat(np.arange(len(blocks)), [len(b) for b in blocks]))
                block = pa.array([b for each in blocks for b in each], pa.int64())
                yield pa.record_batch([block, *(c.take(taken) for c in batch.columns[:4])], ["block", *batch.schema.names[:4]])

        return send

    def search(asks: DataFrame, first: bool, same: bool, k: int) -> DataFrame:
        sent = asks.mapInArrow(route(first), "block long, " + _ASKS.removesuffix(", least double"))
        sent = scratch.table(sent.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("long")))
        # Rows travel only to the groups of anchors that ask for their block.
        asked = sent.select(F.col("block").alias("asked"), F.col("group").alias("asking")).distinct()
        wanted = placed.join(asked, F.col("block") == F.col("asked")).select("asked", "asking", "id", "label", "vector")
        found = sent.groupBy("block", "group").cogroup(wanted.groupBy("asked", "asking")).applyInArrow(
            lambda a, r: _search(a, r, width, same, k), "anchor long, window long, found long, score long"
        )
        return scratch.table(found)

    ranks = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")

    def best(asks: DataFrame, same: bool, k: int) -> DataFrame:
        """The first ``k`` rows in each window of each anchor, with their ranks."""
        def ranked(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)

        asks = asks.withColumn("least", F.lit(0.0))
        near = search(asks, True, same, k)
        # A full window needs nothing below its last score, another one nothing below its end.
        full = ranked(near).where(F.col("rank") == k).select(F.col("anchor").alias("id"), "window", "score")
        ends = asks.select("id", F.posexplode("windows").alias("window", "ends")).join(full, ["id", "window"], "left")
        least = ends.groupBy("id").agg(F.min(F.coalesce("score", "ends.low")).cast("double").alias("least"))
        far = search(asks.drop("least").join(least, "id"), False, same, k)
        return ranked(near.union(far))

    every = F.array(F.struct(F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    found = scratch.table(best(chosen.withColumn("windows", every), True, positives))
    score = F.col("score")
    low = F.expr(f"({LOW} * score + pmod(-{LOW} * score, 100)) div 100")
    high = F.expr(f"({HIGH} * score - pmod({HIGH} * score, 100)) div 100")
    windows = found.groupBy(F.col("anchor").alias("id")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", low.alias("low"), high.alias("high")))), lambda w: F.struct(w["low"], w["high"])).alias("windows")
    )
    mined = best(chosen.join(windows, "id"), False, negatives)
    pairs = found.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("found").alias("positive_id"), score.alias("positive_score"))
    return mined.join(pairs, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"),
        "positive_id",
        "rank",
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def embedding_negatives(embeddings: DataFrame, anchors: Column, scratch: Scratch) -> DataFrame:
    """Hard negatives of embeddings (vec_id, embedding: array<float>, label).

    Components are scaled by 256 and rounded down, so scores are exact integers.
    Rows without a label or id, and vectors that are missing or have a missing or
    non-finite component, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return hard_negatives(rows, anchors, scratch)
