"""The trie of all beginnings that conversations share.

A node is a distinct sequence of first turns; the conversations that begin with it
are its members.  Inference that caches common beginnings, and packing of training
data, save the tokens that several members have in common.

Conversations are cut into blocks of a fixed number of turns.  A block's digest
stands for all turns up to its end, so conversations are first grouped by whole
blocks, and equal beginnings collapse.  Only where different blocks follow the same
beginning are the distinct blocks opened to find the turn at which they part; a
block without siblings has the same members at each of its turns.

Sums over subtrees need no walk through the tree.  Each node is owned by the member
with the smallest id, and every conversation owns the last turns of its path.  So
what a subtree holds once is the sum of what its members own in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textenrich.llm.scratch import Scratch

# Turns of a block.
BLOCK_TURNS = 8
# Range of conversation ids that are listed in one piece.
_PIECE_IDS = 512

# Two hashes of all turns up to a node name the node; the root has zeros.
_NODE = ["node", "node2"]
_ABOVE = ["above", "above2"]


def _paths(turns: DataFrame) -> DataFrame:
    """One row of numbers for each turn: its node, the node above it and its words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        "turn",
        role.alias("role"),
        F.substring(text, 1, 64).alias("start"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.col("turn").asc_nulls_first(), "role", "start", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = hashed.withColumn("depth", F.row_number().over(order).cast("long"))
    named = numbered.select(
        "conv_id",
        "depth",
        "words",
        F.bit_xor(F.xxhash64("depth", "a", "b")).over(so_far).alias("node"),
        F.bit_xor(F.xxhash64("a", "b", "depth")).over(so_far).alias("node2"),
        F.sum("words").over(so_far).alias("words_so_far"),
        F.sum("words").over(conversation).alias("all_words"),
        F.count("*").over(conversation).alias("length"),
        *[F.col(c) for c in ("turn", "role", "start", "a", "b")],
    )
    return named.select(
        *[F.coalesce(F.lag(n).over(order), F.lit(0).cast("long")).alias(a) for n, a in zip(_NODE, _ABOVE)],
        *named.columns[:8],
    )


def _nodes(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Every node below the root with its members: their number, the smallest one,
    how many go on, and the words that they have from the node's turn on."""
    turn = F.struct("depth", *_NODE, "words", *_ABOVE)
    blocks = paths.groupBy("conv_id", F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("block")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.min(F.col("all_words") - F.col("words_so_far")).alias("later"),
        F.max("depth").alias("last"),
        F.first("length").alias("length"),
    )
    distinct = scratch.table(
        blocks.groupBy("turns").agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("conv_id"),
            F.sum("later").alias("later"),
            F.count_if(F.col("last") < F.col("length")).alias("n_longer"),
        ).select(*[F.col("turns")[0][a].alias(a) for a in _ABOVE], "*")
    )
    siblings = distinct.groupBy(*_ABOVE).agg(F.count("*").alias("siblings"))

    def members(t, i):
        left = F.aggregate(F.slice("turns", i + 1, BLOCK_TURNS), F.lit(0).cast("long"), lambda total, x: total + x["words"])
        longer = F.when(i + 1 < F.size("turns"), F.col("n_convs")).otherwise(F.col("n_longer"))
        words = F.col("later") + F.col("n_convs") * left
        return F.struct(
            *[t[c].alias(c) for c in ("depth", *_NODE, *_ABOVE, "words")],
            *[F.col(c).alias(c) for c in ("conv_id", "n_convs")],
            longer.alias("n_longer"),
            words.alias("member_words"),
        )

    joined = distinct.join(siblings, _ABOVE)
    alone, parting = (
        joined.where(which).select(F.inline(F.transform("turns", members))) for which in ("siblings = 1", "siblings > 1")
    )
    keys = ["depth", *_NODE, *_ABOVE, "words"]
    merged = parting.groupBy(*keys).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_longer", "member_words")]
    )
    return alone.union(merged)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, which follow one another, joined by commas."""
    node, state = None, None
    for batch in batches:
        done = []
        for *other, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if other == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = other, hashlib.sha256()
            state.update(ids.encode())
        yield _digests(done)
    yield _digests([(*node, state.hexdigest())] if node else [])


def _digests(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    types = (pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], [*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, scratch: Scratch, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of ``turns`` (conv_id: long, turn, role, text).

    Turns are ordered by number, a missing one first, then by role and text, of
    which the first 64 characters and a hash count.  A missing role or text is an
    empty one, and a repeated row is another turn.  Rows without a conv_id, and
    other columns, are ignored.  ``conversations`` (conv_id) may name further
    conversations, which have no turns.

    Returns for each node: ``conv_id``, its smallest member, whose first ``depth``
    turns are the node; ``parent_conv_id``; the numbers of members ``n_convs``, of
    children ``n_children`` and of childless nodes below or at it ``n_leaves``;
    ``saved_tokens``, the words that its members need not repeat from this turn on;
    and ``ends_sha256``, a digest of the ids of conversations that end here, in
    ascending order and joined by commas.  Without conversations there is no node.
    """
    paths = scratch.table(_paths(turns))
    whole = paths.where("depth = length").select("conv_id", *_NODE, "all_words", "length")
    if conversations is not None:
        others = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        whole = whole.union(others.select("conv_id", *[F.lit(0).cast("long")] * 4))
    whole = scratch.table(whole)
    zero = F.lit(0).cast("long")
    root = whole.agg(
        *[zero.alias(c) for c in ("depth", *_NODE)],
        *[F.lit(None).cast("long").alias(c) for c in _ABOVE],
        zero.alias("words"),
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.count_if(F.col("length") > 0).alias("n_longer"),
        F.sum("all_words").alias("member_words"),
    ).where("n_convs > 0")
    nodes = scratch.table(_nodes(paths, scratch).union(root))

    # What each conversation owns: the turns from depth ``own`` on, and a leaf if none goes on.
    owners = scratch.table(
        nodes.groupBy("conv_id").agg(
            F.min("depth").alias("own"), F.sum("words").alias("own_words"), F.count_if(F.col("n_longer") == 0).alias("leaf")
        )
    )
    left = F.col("all_words") - F.col("words_so_far") + F.col("words")
    owned = paths.join(owners, "conv_id").select(
        *_NODE, F.when(F.col("depth") >= F.col("own"), left).otherwise(F.col("own_words")).alias("once"), "leaf"
    )
    owned = owned.union(owners.agg(zero, zero, F.sum("own_words"), F.sum("leaf")))
    below = owned.groupBy(*_NODE).agg(F.sum("once").alias("once"), F.sum("leaf").alias("n_leaves"))
    children = nodes.where("depth > 0").groupBy(*[F.col(a).alias(n) for a, n in zip(_ABOVE, _NODE)])
    children = children.agg(F.count("*").alias("n_children"))

    pieces = whole.groupBy(*_NODE, F.floor(F.col("conv_id") / _PIECE_IDS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ends = pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids")
    ends = ends.mapInArrow(_digest, "node long, node2 long, ends_sha256 string")

    parents = nodes.select(*[F.col(n).alias(a) for n, a in zip(_NODE, _ABOVE)], F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, _NODE).join(children, _NODE, "left").join(ends, _NODE, "left")
    return found.join(parents, _ABOVE, "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", zero).alias("n_children"),
        "n_leaves",
        (F.col("member_words") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
