"""Byte-pair encoding against the tiktoken library, and back to the same bytes."""

import base64
import os
import random

import pytest
import tiktoken
from samples import documents, texts

from textenrich.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR names no vocabulary")


@pytest.fixture(scope="module")
def reference():
    with open(FILE, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    rng = random.Random(3)
    letters = "ab eéß漢  \n\t'sll 0123456789<|endoftext|>-=☃🙂"
    return [
        *texts(),
        "x" * 5000,
        "=" * 2049 + " \n \n  end",
        "I'll we've 'tis <|endoftext|>",
        *("".join(rng.choices(letters, k=rng.randrange(1, 300))) for _ in range(150)),
    ]


def test_ids_equal_the_library_and_decode_to_the_text(spark, reference):
    rows = list(enumerate(odd_texts()))
    encoded = bpe.encode_texts(documents(spark, rows), FILE)
    assert encoded.columns == ["doc_id", "lang", "score", "gone", "token_ids"]
    got = {r["doc_id"]: r for r in bpe.decode_tokens(encoded, FILE).collect()}
    for i, text in rows:
        assert got[i]["token_ids"] == reference.encode_ordinary(text or ""), text
        assert bytes(got[i]["decoded"]) == (text or "").encode()


def test_empty_table_and_null_ids(spark):
    assert bpe.decode_tokens(bpe.encode_texts(documents(spark, []), FILE), FILE).count() == 0
    rows = spark.createDataFrame([(None,), ([],)], "token_ids array<int>")
    assert [bytes(r["decoded"]) for r in bpe.decode_tokens(rows, FILE).collect()] == [b"", b""]
