"""From labelled tokens to distinct entity mentions.

A document's tokens are an ``array<struct<pos, sent, text, label>>`` in one
row.  Span merging works on that array with higher-order functions: span
starts are found with an indexed ``transform`` and each span is a ``slice``,
so the work is linear in the tokens and needs no shuffle.  Only the literal
suffix rule, whose test depends on the first label of the running span, is a
sequential fold; it runs as an Arrow-batched pandas UDF.

Rules:

* a span never crosses a sentence end;
* under ``match='equal'`` a token joins the span when its label equals the
  span's first label; under ``match='suffix'`` when its label ends with it;
* a null label counts as ``O``; ``O`` spans are formed and then dropped, so
  ``Kessa , Dravo`` labelled LOCATION O LOCATION gives two mentions, while two
  adjacent entities of one label fuse into one span.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from textenrich.functions.text import render_parts
from textenrich.schemas import OUTSIDE

MATCH_MODES = ("equal", "suffix")


def normalized_tokens(tokens: Column) -> Column:
    """Tokens in pos order with null labels read as ``O``."""
    return F.array_sort(
        F.transform(
            tokens,
            lambda t: F.struct(
                t["pos"].alias("pos"),
                t["sent"].alias("sent"),
                t["text"].alias("text"),
                F.coalesce(t["label"], F.lit(OUTSIDE)).alias("label"),
            ),
        )
    )


def _equal_starts(toks: Column) -> Column:
    def prev(i: Column) -> Column:
        return F.get(toks, i - 1)

    marked = F.transform(
        toks,
        lambda t, i: F.when(
            (i == 0)
            | ~t["sent"].eqNullSafe(prev(i)["sent"])
            | ~t["label"].eqNullSafe(prev(i)["label"]),
            i,
        ).otherwise(F.lit(-1)),
    )
    return F.filter(marked, lambda i: i >= 0)


@pandas_udf(T.ArrayType(T.IntegerType()))
def _suffix_starts(labels: pd.Series, sents: pd.Series) -> pd.Series:
    # Span starts under the suffix rule: a token joins the running span when
    # it is in the same sentence and its label ends with the span's first label.
    out = []
    for labs, snts in zip(labels, sents):
        starts = []
        first = None
        prev_sent = None
        for i, (lab, snt) in enumerate(zip(labs, snts)):
            if i == 0 or snt != prev_sent or not str(lab).endswith(first):
                starts.append(i)
                first = str(lab)
            prev_sent = snt
        out.append(starts)
    return pd.Series(out)


def span_array(toks: Column, starts: Column) -> Column:
    """``array<struct<sent, pos, label, parts>>``: one struct per span."""
    n = F.size(toks)
    return F.transform(
        starts,
        lambda s, k: F.struct(
            F.get(toks, s)["sent"].alias("sent"),
            F.get(toks, s)["pos"].alias("pos"),
            F.get(toks, s)["label"].alias("label"),
            F.transform(
                F.slice(toks, s + 1, F.coalesce(F.get(starts, k + 1), n) - s), lambda t: t["text"]
            ).alias("parts"),
        ),
    )


def merge_spans(tagged: DataFrame, match: str = "equal", tokens_col: str = "tokens") -> DataFrame:
    """One row per span of each tagged row, ``O`` spans included: the row's
    other columns plus ``sent, pos, label, parts``."""
    if match not in MATCH_MODES:
        raise ValueError(f"match must be one of {MATCH_MODES}, got {match!r}")
    keep = [c for c in tagged.columns if c != tokens_col]
    staged = tagged.select(*keep, normalized_tokens(F.col(tokens_col)).alias("_toks"))
    if match == "equal":
        starts = _equal_starts(F.col("_toks"))
    else:
        starts = _suffix_starts(
            F.transform("_toks", lambda t: t["label"]), F.transform("_toks", lambda t: t["sent"])
        )
    staged = staged.select(*keep, "_toks", starts.alias("_starts"))
    spans = staged.select(*keep, F.inline(span_array(F.col("_toks"), F.col("_starts"))))
    return spans


def render_mentions(spans: DataFrame) -> DataFrame:
    """Replace ``parts`` with the rendered ``mention``."""
    cols = [c for c in spans.columns if c != "parts"]
    return spans.select(*cols, render_parts(F.col("parts")).alias("mention"))


def drop_outside(mentions: DataFrame) -> DataFrame:
    """Drop spans labelled exactly ``O``."""
    return mentions.where(F.col("label") != F.lit(OUTSIDE))


def distinct_entities(mentions: DataFrame, keys: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """One row per distinct (keys, label, mention) with the smallest ``pos`` of
    its spans as ``first_pos``.  Comparison is exact."""
    return mentions.groupBy(*keys, "label", "mention").agg(F.min("pos").cast("int").alias("first_pos"))


def entities_of_tokens(tagged: DataFrame, keys: tuple[str, ...], match: str = "equal") -> DataFrame:
    """Merge, render, drop ``O`` and deduplicate: labelled token arrays to
    distinct entities."""
    return distinct_entities(drop_outside(render_mentions(merge_spans(tagged, match))), keys)
