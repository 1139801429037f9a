"""Labelling tokens with a caller-supplied model as distributed batch inference.

The model maps the token texts of one sentence to one label per token.  It is
loaded once per task inside an iterator pandas UDF, and sentences reach it in
Arrow batches.  A model that returns a different number of labels than tokens
fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

Model = Callable[[list[str]], list[str]]


class LabelCountMismatch(ValueError):
    """A model returned a different number of labels than it got tokens."""


def shape_labeller() -> Model:
    """A model that labels by token shape: NUMBER for a leading digit 0-9, MISC
    for a leading upper-case letter, else O."""

    def label(words: list[str]) -> list[str]:
        out = []
        for w in words:
            if w[:1].isdigit() and "0" <= w[:1] <= "9":
                out.append("NUMBER")
            elif w[:1].isupper():
                out.append("MISC")
            else:
                out.append("O")
        return out

    return label


def model_labels(words: Column, load_model: Callable[[], Model]) -> Column:
    """``array<string>`` of model labels for an ``array<string>`` of words."""

    @pandas_udf(T.ArrayType(T.StringType()))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for batch in batches:
            out = []
            for sentence in batch:
                tokens = [] if sentence is None else list(sentence)
                labels = list(model(tokens))
                if len(labels) != len(tokens):
                    raise LabelCountMismatch(f"model returned {len(labels)} labels for {len(tokens)} tokens")
                out.append(labels)
            yield pd.Series(out)

    return run(words)


def tag_sentences(sents: DataFrame, load_model: Callable[[], Model]) -> DataFrame:
    """Add ``tokens``, an ``array<struct<pos, sent, text, label>>``, to rows of
    ``sent, start, words`` using the model's labels."""
    labelled = sents.withColumn("_labels", model_labels(F.col("words"), load_model))
    tokens = F.transform(
        "words",
        lambda w, j: F.struct(
            (F.col("start") + j).cast("int").alias("pos"),
            F.col("sent").cast("int").alias("sent"),
            w.alias("text"),
            F.get(F.col("_labels"), j).alias("label"),
        ),
    )
    return labelled.withColumn("tokens", tokens).drop("_labels")
