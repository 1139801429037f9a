"""Related documents by the entities they share.

A document's vector has a weight ``ln(N / n)`` for each of its entities, so rare ones
count more, and its relatives are those with the highest cosine.  The search is exact:

* Documents with equal entities form one class, and classes are compared.
* The classes are dealt into blocks, and each part of them meets each block in one
  task, which keeps only the best of the block for every class.  Pairs never leave it.
* A task takes a class's entities from rare to common.  Once what is left of the vector
  can't reach the best scores found so far, only classes met before can still do so.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.ordering import global_rank, top_k_per_group
from textenrich.jobs.reports import _STORED_ENTITIES_SQL, stored_entities
from textenrich.schemas import ARTICLES
from textenrich.session import kept

# Entities of all classes in a block, which bounds the memory of a task.
BLOCK_ENTITIES = 1 << 21
# Parts that meet a block, so that few blocks give many tasks too.
PARTS = 32
# Room for rounding, below the 9 decimals of a score.
_SLACK = 1e-8
# An entity held by more than one in so many classes of a block is common there.
_COMMON = 32
# Classes looked at to see how high the best scores are.
_NEAR = 1 << 12


class _Vectors:
    """The entities of some classes, class after class, each from rare to common."""

    def __init__(self, rows: pa.Table):
        column = lambda name: rows[name].combine_chunks()
        self.nodes, self.sizes = column("node").to_numpy(), column("size").to_numpy()
        self.counts = pc.list_value_length(column("entities")).to_numpy()
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.entities = pc.list_flatten(column("entities")).to_numpy()
        self.squares = pc.list_flatten(column("squares")).to_numpy()


class _Block:
    """Classes to search, with the places of each entity among them."""

    def __init__(self, held: _Vectors):
        self.held = held
        self.names, self.codes = np.unique(held.entities, return_inverse=True)
        places = np.repeat(np.arange(len(held.nodes)), held.counts)
        by_entity = np.split(places[np.argsort(self.codes, kind="stable")], np.cumsum(np.bincount(self.codes))[:-1])
        self.places = by_entity
        self.common = {}
        for code, at in enumerate(by_entity):
            if len(at) * _COMMON > len(held.nodes):
                self.common[code] = np.zeros(len(held.nodes), bool)
                self.common[code][at] = True
        self.shorten = 1 / np.sqrt(held.sizes)
        self.sums = np.zeros(len(held.nodes))
        self.asked = np.zeros(len(self.names), bool)

    def best(self, entities: np.ndarray, squares: np.ndarray, size: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, shared entities and scores of the ``k`` best classes for one vector."""
        codes = np.minimum(np.searchsorted(self.names, entities), len(self.names) - 1)
        here = self.names[codes] == entities
        codes, squares = codes[here], squares[here]
        # What is left of the vector at each entity, and after the last.
        left = np.append(np.cumsum(squares[::-1])[::-1], 0.0)
        reaches = np.sqrt(left / size).tolist()
        sums, least, done, near = self.sums, 0.0, 0, self.places[0][:0]
        for code, square, reach in zip(codes.tolist(), squares.tolist(), reaches):
            if reach < least - _SLACK or not square:
                break
            at = self.places[code]
            sums[at] += square
            # Any k classes show what the best k reach at least; those with a rare entity show most.
            if len(near) < k or code not in self.common:
                near = at[:_NEAR]
            # Until half of the vector is taken, what is left reaches more than any score so far.
            if len(near) >= k and 2 * left[done + 1] <= left[0]:
                least = max(least, np.partition(sums[near] * self.shorten[near], -k)[-k] / np.sqrt(size))
            done += 1
        found = self._within_reach(left[done], size, least, k)
        for code, square in zip(codes[done:].tolist(), squares[done:].tolist()):
            if code in self.common:
                sums[found] += square * self.common[code][found]
            else:
                sums[self.places[code]] += square
        scores = np.round(sums[found] / np.sqrt(size * self.held.sizes[found]), 9)
        sums.fill(0)
        if len(found) > k:
            first = scores >= np.partition(scores, -k)[-k]
            found, scores = found[first], scores[first]
        order = np.lexsort((found, -scores))[:k]
        found, scores = found[order], scores[order]
        return found, self._shared(codes, found), scores

    def _within_reach(self, left: float, size: float, least: float, k: int) -> np.ndarray:
        """Places that may be among the ``k`` best when ``left`` of the vector is still to come."""
        found = np.flatnonzero(self.sums > 0)
        if len(found) <= k:
            return found
        sums, shorten = self.sums[found], self.shorten[found] / np.sqrt(size)
        least = max(least, np.partition(sums * shorten, -k)[-k])
        # A class can't share more than it holds.
        most = np.minimum(sums + left, self.held.sizes[found])
        return found[most * shorten >= least - _SLACK]

    def _shared(self, codes: np.ndarray, found: np.ndarray) -> np.ndarray:
        if not len(found):
            return found
        self.asked[codes] = True
        counts = self.held.counts[found]
        begins = np.cumsum(counts) - counts
        at = np.arange(counts.sum()) + np.repeat(self.held.starts[found] - begins, counts)
        shared = np.add.reduceat(self.asked[self.codes[at]].astype(np.int64), begins)
        self.asked[codes] = False
        return shared


def _best_of_block(group: pa.Table, k: int) -> pa.Table:
    """(a, b, shared, score): the ``k`` best classes of a block for each that asks."""
    asking = _Vectors(group.filter(group["asks"]))
    held = group.filter(pc.invert(group["asks"]))
    found = []
    if len(held):
        # Equal scores go to the smaller node.
        block = _Block(_Vectors(held.sort_by("node")))
        for i, size in enumerate(asking.sizes.tolist()):
            own = slice(asking.starts[i], asking.starts[i + 1])
            found.append(block.best(asking.entities[own], asking.squares[own], size, k))
    join = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts]).astype(kind)
    places = join([f[0] for f in found], np.int64)
    return pa.table(
        {
            "a": np.repeat(asking.nodes[: len(found)], [len(f[0]) for f in found]) if found else places,
            "b": block.held.nodes[places] if found else places,
            "shared": join([f[1] for f in found], np.int64),
            "score": join([f[2] for f in found], np.float64),
        }
    )


def _best_classes(classes: DataFrame, k: int) -> DataFrame:
    """(a, b, shared, score): the ``k`` best classes ``b`` for each class ``a``, itself included."""
    entities = classes.agg(F.sum(F.size("entities"))).first()[0] or 0
    blocks = entities // BLOCK_ENTITIES + 1
    parts = max(PARTS, 4 * blocks)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    vector = ["node", "size", "entities", "squares"]
    asking = classes.select(F.lit(True).alias("asks"), (F.col("node") % parts).cast("int").alias("part"), every(blocks).alias("block"), *vector)
    held = classes.select(F.lit(False).alias("asks"), every(parts).alias("part"), (F.col("node") % blocks).cast("int").alias("block"), *vector)
    # A number of its own keeps small groups, which are long work, in tasks of their own.
    met = asking.union(held).repartition(4 * parts * blocks, "part", "block").groupBy("part", "block")
    found = met.applyInArrow(lambda group: _best_of_block(group, k), "a long, b long, shared long, score double")
    return top_k_per_group(found.where("score > 0"), ["a"], [F.desc("score"), F.col("b")], k, ["b"]).drop("rank")


def related_by_entities(entities: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the most similar entities for each document of
    distinct ``row_key, family, qualifier``.

    Returns (row_key, rank, related_key, shared, score).  Equal scores go to the smaller
    key; documents that share nothing, or only what all documents have, aren't related.
    """
    spark = entities.sparkSession
    documents = entities.agg(F.countDistinct("row_key")).first()[0]
    counts = entities.groupBy("family", "qualifier").agg(F.count("*").alias("n"))
    # Numbers rise from rare to common entities.
    numbered = global_rank(spark, counts, [F.col("n"), F.col("family"), F.col("qualifier")], "entity")
    square = F.pow(F.log(F.lit(documents) / F.col("n")), 2).alias("square")
    held = entities.join(numbered.select("family", "qualifier", "entity", square), ["family", "qualifier"])
    vectors = held.groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("entity", "square"))).alias("held"))
    vectors = kept(vectors.select("row_key", F.col("held.entity").alias("entities"), F.col("held.square").alias("squares")))
    classes = vectors.groupBy("entities", "squares").agg(F.min("row_key").alias("first"))
    classes = classes.withColumn("size", F.aggregate("squares", F.lit(0.0), lambda total, s: total + s)).where("size > 0")
    # Nodes are in the order of their classes' first keys.
    classes = global_rank(spark, classes, [F.col("first")], "node")
    members = kept(vectors.join(classes, "entities").select("node", "row_key"))

    # One more than k, since a document is no relative of itself.
    best = _best_classes(classes, k + 1)
    first = top_k_per_group(members, ["node"], [F.col("row_key")], k + 1, ["row_key"])
    relatives = best.join(first.select(F.col("node").alias("b"), F.col("row_key").alias("related_key")), "b")
    relatives = top_k_per_group(relatives, ["a"], [F.desc("score"), F.col("related_key")], k + 1, ["related_key"])
    lists = relatives.groupBy(F.col("a").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "related_key", "shared", "score"))).alias("relatives")
    )
    others = F.slice(F.filter("relatives", lambda r: r["related_key"] != F.col("row_key")), 1, k)
    rows = members.join(lists, "node").select("row_key", F.posexplode(others).alias("at", "r"))
    return rows.select("row_key", (F.col("at") + 1).alias("rank"), "r.related_key", "r.shared", "r.score")


def related_documents(spark: SparkSession, base: str, store: str = ARTICLES, k: int = 10) -> DataFrame:
    """For each stored document, the ``k`` most closely related others by shared entities."""
    return related_by_entities(kept(stored_entities(spark, base, store).select("row_key", "family", "qualifier")), k)


# Reference SQL (DuckDB, tables as views under their own names): every pair is compared.
RELATED_DOCUMENTS_SQL = _STORED_ENTITIES_SQL + """
, held AS (SELECT DISTINCT row_key, family, qualifier FROM ents)
, weights AS (
    SELECT family, qualifier, pow(ln((SELECT count(DISTINCT row_key) FROM held) / count(*)), 2) AS w
    FROM held GROUP BY family, qualifier
)
, weighted AS (SELECT h.*, w.w FROM held h JOIN weights w ON w.family = h.family AND w.qualifier = h.qualifier)
, sizes AS (SELECT row_key, sum(w) AS size FROM weighted GROUP BY row_key)
, pairs AS (
    SELECT a.row_key, b.row_key AS related_key, count(*) AS shared, sum(a.w) AS w
    FROM weighted a JOIN weighted b ON a.family = b.family AND a.qualifier = b.qualifier AND a.row_key <> b.row_key
    GROUP BY a.row_key, b.row_key
)
, scored AS (
    SELECT p.row_key, p.related_key, p.shared, round(p.w / sqrt(a.size * b.size), 9) AS score
    FROM pairs p JOIN sizes a ON a.row_key = p.row_key JOIN sizes b ON b.row_key = p.related_key
    WHERE p.w > 0
)
SELECT row_key, rank, related_key, shared, score FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY row_key ORDER BY score DESC, related_key) AS INTEGER) AS rank
    FROM scored WHERE score > 0
) WHERE rank <= 10
"""
