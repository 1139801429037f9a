"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Texts are split by the vocabulary's pattern and every distinct piece is encoded
once per batch.  Pieces of similar length share a padded matrix of token ids,
one row each.  In every round all rows merge their leftmost pair of lowest
rank, found through a hash table of pairs, and rows without a pair left go out.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import words
from textenrich.sources.tables import load_table

# The pattern that cuts text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_MERGE = np.int32(2**31 - 1)
# A matrix row costs the square of its length, so longer pieces use a heap.
LONGEST_ROW = 1024
CACHED_PIECES = 200_000
MATRIX_CELLS = 1 << 20


class PairTable:
    """Open-addressing hash table from pairs of token ids to the merged id."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(len(pairs) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_MERGE, np.int32)
        slots, waiting = self._slots(pairs), np.arange(len(pairs))
        while len(waiting):
            slot = slots[waiting]
            free = self.keys[slot] == -1
            self.keys[slot[free]] = pairs[waiting[free]]
            placed = self.keys[slot] == pairs[waiting]
            self.values[slot[placed]] = merged[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged id of each pair, ``NO_MERGE`` where there is none."""
        pairs = (left.astype(np.int64) << 32) | right
        slots = self._slots(pairs)
        found = self.values[slots]
        waiting = np.flatnonzero(self.keys[slots] != pairs)
        found[waiting] = NO_MERGE
        while True:
            waiting = waiting[self.keys[slots[waiting]] != -1]
            if not len(waiting):
                return found
            slots[waiting] = (slots[waiting] + 1) & (len(self.keys) - 1)
            hit = self.keys[slots[waiting]] == pairs[waiting]
            found[waiting[hit]] = self.values[slots[waiting[hit]]]
            waiting = waiting[~hit]


class Vocabulary:
    """Token bytes by rank, from lines of base64 token and rank."""

    def __init__(self, lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        splits = [
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        pairs, merged = np.array(splits, np.int64).reshape(-1, 2).T
        self.pairs = PairTable(pairs, merged.astype(np.int32))
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
        self.pattern = regex.compile(PIECES)
        self.known: dict[str, bytes] = {}

    def _merge_rows(self, ids: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Encode pieces given as rows of token ids, padded at the end."""
        out: list[np.ndarray] = [ids[:0, 0]] * len(ids)
        row = np.arange(len(ids))
        columns = np.arange(ids.shape[1])
        ranks = np.full(ids.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self.pairs.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        ranks[columns >= lengths[:, None] - 1] = NO_MERGE
        while len(row):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(row)), at]
            going = lowest != NO_MERGE
            for i in np.flatnonzero(~going).tolist():
                out[row[i]] = ids[i, : lengths[i]].copy()
            row, ids, ranks, lengths, at, lowest = (x[going] for x in (row, ids, ranks, lengths, at, lowest))
            if not len(row):
                break
            # Close the gap that the merged pair leaves, then rank its two new neighbours.
            source = np.minimum(columns + (columns > at[:, None]), ids.shape[1] - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            lengths = lengths - 1
            every = np.arange(len(row))
            ids[every, at] = lowest
            ranks[every, lengths - 1] = NO_MERGE
            right = np.flatnonzero(at < lengths - 1)
            ranks[right, at[right]] = self.pairs.find(ids[right, at[right]], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs.find(ids[left, at[left] - 1], ids[left, at[left]])
        return out

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Encode one long piece, taking pairs from a heap in order of rank and place."""
        ids = ids.tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pairs.find(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NO_MERGE]
        heapq.heapify(heap)

        def push(i: int, j: int) -> None:
            rank = int(self.pairs.find(np.array([ids[i]], np.int32), np.array([ids[j]], np.int32))[0])
            if rank != NO_MERGE:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                push(i, after[i])
            if before[i] >= 0:
                push(before[i], i)
        return np.array([x for x in ids if x >= 0], np.int32)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces in matrices of similar lengths and remember them."""
        raw = [p.encode() for p in pieces]
        lengths = np.array([len(r) for r in raw])
        order = np.argsort(lengths, kind="stable")
        start = 0
        while start < len(order):
            width = 1 << max(1, int(lengths[order[start]] - 1).bit_length())
            if width > LONGEST_ROW:
                for i in order[start:].tolist():
                    self.known[pieces[i]] = self._merge_long(self.single[np.frombuffer(raw[i], np.uint8)]).tobytes()
                return
            stop = min(np.searchsorted(lengths[order], width, "right"), start + max(1, MATRIX_CELLS // width))
            chosen = order[start:stop].tolist()
            padded = np.frombuffer(b"".join(raw[i].ljust(width, b"\0") for i in chosen), np.uint8).reshape(-1, width)
            for i, ids in zip(chosen, self._merge_rows(self.single[padded], lengths[chosen])):
                self.known[pieces[i]] = ids.tobytes()
            start = stop

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts end to end, with offsets."""
        split = [self.pattern.findall(t) if t else [] for t in texts]
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        rows = [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]
        return np.frombuffer(b"".join(rows), np.int32), np.cumsum([0, *(len(r) // 4 for r in rows)])

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts end to end, with offsets."""
        ends = self.ends[ids]
        sizes = ends - np.where(ids > 0, self.ends[ids - 1], 0)
        stops = np.concatenate(([0], np.cumsum(sizes)))
        return self.data[np.repeat(ends - stops[1:], sizes) + np.arange(stops[-1])], stops[offsets]


@functools.lru_cache(maxsize=2)
def _vocabulary(lines: bytes) -> Vocabulary:
    return Vocabulary(lines)


def _file(spark: SparkSession, path: str):
    # A vocabulary is one small file; tasks get its lines and build their tables once.
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode_texts(docs: DataFrame, vocabulary: str, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """Replace ``text_column`` by the array of its token ids.

    ``vocabulary`` is the path of a rank file on the driver.  Special tokens are
    ordinary text.  A null or empty text gives an empty array.  Other columns
    stay as they are.
    """
    lines = _file(docs.sparkSession, vocabulary)
    rest = [c for c in docs.columns if c not in (text_column, ids_column)]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(lines.value)
        for part in words.slices(batches, text_column):
            ids, offsets = known.encode(part.column(text_column).to_pylist())
            arrays = [part.column(c) for c in rest]
            yield pa.record_batch([*arrays, pa.ListArray.from_arrays(offsets.astype(np.int32), ids)], [*rest, ids_column])

    kept = docs.select(*rest, F.col(text_column).cast("string").alias(text_column))
    schema = docs.select(*rest, F.array(F.lit(0)).alias(ids_column)).schema
    return kept.mapInArrow(encode, schema)


def decode_tokens(tokens: DataFrame, vocabulary: str, ids_column: str = "token_ids", bytes_column: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; null gives none."""
    lines = _file(tokens.sparkSession, vocabulary)
    rest = [c for c in tokens.columns if c != bytes_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabulary(lines.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(ids_column)
                offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
                data, ends = known.decode(lists.flatten().to_numpy(zero_copy_only=False), offsets.astype(np.int64))
                buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, buffers)
                yield pa.record_batch([*(part.column(c) for c in rest), decoded], [*rest, bytes_column])

    schema = tokens.select(*rest, F.lit(b"").alias(bytes_column)).schema
    return tokens.select(*rest).mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts of whole documents, with digests of their ids and of the
    bytes that the ids decode to.

    The vocabulary defaults to the 50k byte-level one in ``$TOKENIZER_DIR``.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = load_table(spark, base, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
