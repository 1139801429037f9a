"""Prepare a documents table for language-model training.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
the same columns; the last one returns token ids instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.llm import bpe, contamination, line_alignment, near_duplicates, toxicity
from textenrich.llm.scratch import Scratch
from textenrich.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity.train(docs, load_table(spark, sf_dir, "labels"), ~toxicity.held_out())
    return toxicity.score_texts(docs, model).where("score < 0.5").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of earlier documents, and documents that hold nothing else."""
    cleaned = line_alignment.drop_shared_lines(docs)
    cleaned = cleaned.where("n_removed = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a notable share of benchmark passages."""
    searched = contamination.benchmark_hits(
        docs.withColumn("searched text", F.col("text")), load_table(spark, sf_dir, "benchmark"), "searched text"
    )
    return searched.where(~contamination.is_contaminated()).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and tell whether the ids decode to the same text again."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = bpe.encode_texts(docs.withColumn("encoded text", F.col("text")), vocabulary, "encoded text")
    decoded = bpe.decode_tokens(encoded, vocabulary)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return decoded.select(
        "doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", same.alias("round_trip")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on what the last one stored."""
    scratch = Scratch(spark, "corpus")
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.table(stage(spark, docs, sf_dir))
    return docs
