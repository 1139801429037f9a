"""Content-defined chunks: copies go, first copies stay, and insertions don't shift cuts."""

import random

import numpy as np
import pyarrow as pa
from samples import documents, prose, texts

from textenrich.llm import chunks, words


def test_chunks_cover_each_text_and_survive_insertions():
    rng = random.Random(1)
    text = " ".join(prose(rng, 2000))
    shifted = "inserted words " + text
    data, offsets = words.utf8(pa.array([text, None, "", shifted]))
    ends, firsts = chunks.cut(data, offsets)
    pieces = [
        [bytes(data[a:b]) for a, b in zip([offsets[i], *ends[firsts[i] : firsts[i + 1] - 1]], ends[firsts[i] : firsts[i + 1]])]
        for i in (0, 3)
    ]
    assert b"".join(pieces[0]).decode() == text
    assert all(len(p) <= chunks.LONGEST for p in pieces[0])
    assert len(set(pieces[0]) - set(pieces[1])) <= 3
    assert np.diff(firsts).tolist()[1:3] == [0, 0]


def test_every_chunk_seen_before_goes(spark):
    rng = random.Random(5)
    passage = " ".join(prose(rng, 150))
    # Repeats within one document count like those of earlier ones.
    rows = list(enumerate([*texts(), passage + " and again " + passage, "a b " * 400, passage], 1))
    got = {r["doc_id"]: r for r in chunks.drop_repeated_chunks(documents(spark, rows)).collect()}
    seen = set()
    for i, text in rows:
        data, offsets = words.utf8(pa.array([text], pa.string()))
        ends, _ = chunks.cut(data, offsets)
        pieces = [bytes(data[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
        kept = b""
        for n, piece in enumerate(pieces):
            # A short end is compared together with the chunk before it.
            compared = pieces[n - 1] + piece if n and len(piece) < chunks.SHORTEST else piece
            kept += piece if compared not in seen else b""
            seen.add(compared)
        assert got[i]["kept"] == kept, i
        assert (got[i]["n_bytes"], got[i]["n_removed"]) == (len(data), len(data) - len(kept))
    assert got[len(rows)]["kept"] == b"" and got[len(rows) - 2]["n_removed"] > len(passage) / 2


def test_copies_leave_nothing_and_a_short_end_alone_stays(spark):
    rng = random.Random(3)
    first, other = (" ".join(prose(rng, 100)) for _ in range(2))
    rows = [(1, first + " end"), (2, first + " end"), (3, "short"), (4, "short"), (5, other + " end"), (6, "end")]
    got = {r["doc_id"]: r["kept"].decode() for r in chunks.drop_repeated_chunks(documents(spark, rows)).collect()}
    assert got == {**dict(rows), 2: "", 4: ""}


def test_empty_table(spark):
    assert chunks.drop_repeated_chunks(documents(spark, [])).count() == 0
