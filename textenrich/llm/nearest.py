"""Exact search for the vectors with the highest inner products.

Every vector gets one more component that brings all to the same length.  Then
the highest inner product is the smallest distance, and distances obey the
triangle inequality.  Vectors are keyed by their nearest pivot and their distance
from it, which cuts the space around each pivot into annuli.

A query first searches the annulus that it lies in itself.  The worst of the
results found there bounds all others, and the query goes on only to annuli that
can hold something better.  A pivot sample of fixed size decides how much is
skipped, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table

PIVOTS = 16
ANNULI = 4
# Vectors, and queries, that one task compares at once.
BLOCK_ROWS = 8192


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of an integer list column, padded with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Index:
    """Pivots, and the distances that bound each annulus around them."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lift(pivots)

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(0, self.longest - (vectors**2).sum(axis=1))
        return np.column_stack((vectors, np.sqrt(rest)))

    def distances(self, lifted: np.ndarray) -> np.ndarray:
        squares = (lifted**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * lifted @ self.pivots.T
        return np.sqrt(np.maximum(0, squares))

    def set_annuli(self, rows: list) -> None:
        self.pivot, self.block = (np.array([r[c] for r in rows], np.int64) for c in ("pivot", "block"))
        self.near, self.far = (np.array([r[c] for r in rows], float) for c in ("near", "far"))
        self.parts = np.array([-(-r["n"] // BLOCK_ROWS) for r in rows], np.int64)

    def best_scores(self, queries: np.ndarray) -> np.ndarray:
        """Highest inner product that each annulus can hold for each query."""
        lifted = np.column_stack((queries, np.zeros(len(queries))))
        away = self.distances(lifted)[:, self.pivot]
        least = np.maximum(0, np.maximum(self.near - away, away - self.far))
        # The slack covers rounding; a higher bound only searches more.
        return ((queries**2).sum(axis=1)[:, None] + self.longest - least**2) / 2 + 1e-6 * (1 + self.longest)


def _search(key: tuple, queries: pa.Table, vectors: pa.Table, width: int, k: int) -> pa.Table:
    query, found, score = [], [], []
    if queries.num_rows and vectors.num_rows:
        vectors = vectors.sort_by("id")
        ids = vectors.column("id").to_numpy()
        matrix = _matrix(vectors.column("vector").combine_chunks(), width).T
        least = queries.column("least").to_numpy()
        names = queries.column("id").to_numpy()
        wanted = _matrix(queries.column("vector").combine_chunks(), width)
        for start in range(0, len(names), 256):
            for i, scores in enumerate(wanted[start : start + 256] @ matrix, start):
                scores[ids == names[i]] = -np.inf
                bar = max(least[i], np.partition(scores, -k)[-k]) if len(scores) > k else least[i]
                good = np.flatnonzero((scores >= bar) & (scores > -np.inf))
                good = good[np.argsort(-scores[good], kind="stable")][:k]
                query.append(np.full(len(good), names[i]))
                found.append(ids[good])
                score.append(scores[good].astype(np.int64))
    columns = {"query_id": query, "found": found, "score": score}
    return pa.table({c: np.concatenate([np.zeros(0, np.int64), *parts]) for c, parts in columns.items()})


def top_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have (id: long, vector: array<long>) without nulls.  Shorter
    vectors are padded with zeros.  A query is not compared with vectors of its
    own id.  Ties go to the smaller id.  Returns (query_id, rank, id, score),
    with fewer ranks where there are fewer vectors.  Of queries that share an
    id, the smallest vector counts.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "top-products")
    vectors = scratch.table(vectors.select("id", "vector"))
    queries = scratch.table(queries.groupBy("id").agg(F.min("vector").alias("vector")))
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    sizes = vectors.select(F.size("vector").alias("width"), square.alias("square")).union(
        queries.select(F.size("vector"), F.lit(0).cast("long"))
    )
    width, longest = sizes.agg(F.max("width"), F.max("square")).first()
    result = "query_id long, found long, score long"
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")

    # Any rows serve as pivots; the smallest hashes are a sample of fixed size.
    sample = vectors.orderBy(F.xxhash64("vector"), "id").limit(PIVOTS).toArrow()
    index = Index(np.unique(_matrix(sample.column("vector").combine_chunks(), width), axis=0), float(longest))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = index.distances(index.lift(_matrix(batch.column("vector"), width)))
            pivot = away.argmin(axis=1)
            columns = [*batch.columns, pa.array(pivot), pa.array(away[np.arange(len(away)), pivot])]
            yield pa.record_batch(columns, ["id", "vector", "pivot", "away"])

    placed = vectors.mapInArrow(place, "id long, vector array<long>, pivot long, away double")
    shares = [i / ANNULI for i in range(1, ANNULI)]
    edges = placed.groupBy("pivot").agg(F.percentile_approx("away", shares).alias("edges"))
    # One row for each pivot.
    placed = placed.join(F.broadcast(edges), "pivot").withColumn(
        "block", F.col("pivot") * ANNULI + F.size(F.filter("edges", lambda e: e < F.col("away")))
    )
    placed = scratch.table(placed.select("id", "vector", "pivot", "away", "block"))
    annuli = placed.groupBy("pivot", "block").agg(
        F.min("away").alias("near"), F.max("away").alias("far"), F.count("*").alias("n")
    )
    index.set_annuli(annuli.orderBy("block").collect())
    parts = spark.createDataFrame([(int(b), int(n)) for b, n in zip(index.block, index.parts)], "block long, parts long")
    # Both sides of the co-grouping need keys of one type to meet.
    groups = -(-queries.count() // BLOCK_ROWS)
    spread = (
        placed.join(F.broadcast(parts), "block")
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
        .withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, groups - 1)).cast("long"))))
        .select("block", "part", "group", "id", "vector")
    )

    def route(first: bool):
        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best = index.best_scores(_matrix(batch.column("vector"), width))
                own = best.argmax(axis=1)
                least = np.full(len(best), -np.inf) if first else batch.column("least").to_numpy()
                go = np.zeros(best.shape, bool) if first else best >= least[:, None]
                go[np.arange(len(best)), own] = first
                query, annulus = np.nonzero(go)
                # Every part of an annulus sees the query.
                many = index.parts[annulus]
                query, annulus = np.repeat(query, many), np.repeat(annulus, many)
                part = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                taken = pa.array(query)
                yield pa.record_batch(
                    [pa.array(index.block[annulus]), pa.array(part), *(batch.column(c).take(taken) for c in ("id", "vector")), pa.array(least[query])],
                    ["block", "part", "id", "vector", "least"],
                )

        return send

    def search(asking: DataFrame, first: bool) -> DataFrame:
        sent = asking.mapInArrow(route(first), "block long, part long, id long, vector array<long>, least double")
        sent = sent.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(max(1, groups))).cast("long"))
        keys = ["block", "part", "group"]
        return sent.groupBy(*keys).cogroup(spread.groupBy(*keys)).applyInArrow(
            lambda key, q, v: _search(key, q, v, width, k), result
        )

    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    near = scratch.table(search(queries, True).withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k))
    worst = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    asking = queries.join(worst, "id", "left").select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
    both = near.drop("rank").union(search(asking, False))
    return (
        both.withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("found").alias("id"), "score")
    )


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 20 embeddings most alike to every twentieth one.

    Components are scaled by 64 and rounded down, so scores are exact integers.
    Vectors with missing or non-finite components are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    vectors = load_table(spark, base, "embeddings").where(usable & F.col("vec_id").isNotNull())
    vectors = vectors.select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = top_products(vectors.where(F.col("id") % 20 == 0), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
