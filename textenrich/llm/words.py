"""Vectorised splitting and hashing of many texts at once.

Texts come as Arrow string columns and are handled as one run of UTF-8 bytes
with offsets, so that words, shingles and lines of a whole batch are found and
hashed by a few numpy passes.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; bounds the temporary arrays of a task.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their n + 1 offsets."""
    if column.null_count:
        column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``size`` bytes of text.

    A longer text stays whole in a part of its own.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, total = 0, 0
        for i, length in enumerate(lengths.tolist()):
            if i > start and total + length > size:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += length
        if start < batch.num_rows:
            yield batch.slice(start)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the MurmurHash3 finaliser)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.cumprod(factors)
    return _powers, _inverses


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes give equal hashes.

    Prefix sums of a polynomial modulo 2^64 make the cost of a span
    independent of its length.
    """
    powers, inverses = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def split(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes for which the 256-entry table ``inside`` is true.

    Returns their starts and ends, and for each text the index of its first
    run, with the number of runs at the end.  No run crosses two texts.
    """
    flags = np.zeros(len(data) + 1, bool)
    flags[:-1] = inside[data]
    opens = flags.copy()
    opens[1:] &= ~flags[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    opens[first] = flags[first]
    closes = flags.copy()
    closes[:-1] &= ~flags[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = flags[last]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of each text.

    A text with fewer words, but not none, gives its whole sequence as one
    shingle.  ``hashes`` are word hashes and ``firsts`` the index of each
    text's first word; returns shingle hashes and each text's first shingle.
    """
    counts = np.diff(firsts)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begins = np.concatenate(([0], np.cumsum(made)))
    text = np.repeat(np.arange(len(counts)), made)
    at = firsts[:-1][text] + np.arange(begins[-1]) - begins[:-1][text]
    out = np.minimum(counts, size)[text].astype(np.uint64)
    short = counts[text] < size
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    for i in range(size):
        word = padded[at + i]
        if short.any():
            word = np.where(short & (i >= counts[text]), np.uint64(0), word)
        out = out * np.uint64(_BASE) + word
    return mix(out), begins
