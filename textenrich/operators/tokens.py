"""Tokens and sentences of stored texts, and checks of stored tagger output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textenrich.functions.text import BETWEEN_TOKENS, sentence_starts, sentences, spaced_tokens_of, token_structs, tokens_of
from textenrich.schemas import OUTSIDE, TEXT_QUALIFIER


def tokenize(docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """One row per document: its token texts in order."""
    return docs.select(key, tokens_of(F.col(text_col)).alias("tokens"))


def sentence_arrays(docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """One row per document with ``sentences``: ``array<struct<sent, start,
    words>>``.  The token array is computed in its own projection so the
    tokenizer runs once per document."""
    toks = docs.select(key, tokens_of(F.col(text_col)).alias("_toks"))
    starts = toks.select(key, "_toks", sentence_starts(F.col("_toks")).alias("_starts"))
    return starts.select(key, sentences(F.col("_toks"), F.col("_starts")).alias("sentences"))


def sentence_rows(docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """One row per sentence: ``key, sent, start, words``.

    ``inline_outer`` plus an explicit filter is used instead of ``inline``:
    for a plain generator over a column, the optimizer infers a
    ``size(sentences) > 0`` filter and pushes it below the projection that
    builds the array, which substitutes the whole sentence expression (the
    tokenizer included) into the filter and evaluates it once per sentence.
    An outer generator infers nothing, so each text is tokenized once.
    """
    arrays = sentence_arrays(docs, text_col, key)
    return arrays.select(key, F.inline_outer("sentences")).where(F.col("start").isNotNull())


def raw_sentences(docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """One row per document with ``sentences``, an array of its sentences as they stand
    in the text, without the white space around them."""
    toks = docs.select(key, tokens_of(F.col(text_col)).alias("_toks"), spaced_tokens_of(F.col(text_col)).alias("_spaced"))
    starts = toks.select(key, "_spaced", sentence_starts(F.col("_toks")).alias("_starts"))
    stretch = lambda s: F.regexp_replace(F.array_join(s["words"], ""), BETWEEN_TOKENS + "+$", "")
    return starts.select(key, F.transform(sentences(F.col("_spaced"), F.col("_starts")), stretch).alias("sentences"))


def labelled_words() -> Column:
    """Tokens ``array<struct<pos, sent, text, label>>`` of a sentence row with
    ``labels``, one for each word."""
    return F.transform(
        F.arrays_zip(F.col("words").alias("w"), F.col("labels").alias("l")),
        lambda z, j: F.struct(
            (F.col("start") + j).cast("int").alias("pos"),
            F.col("sent").cast("int").alias("sent"),
            z["w"].alias("text"),
            z["l"].alias("label"),
        ),
    )


def stored_sentences(tagged: DataFrame, key: str = "row_key") -> DataFrame:
    """Sentence rows (see ``sentence_rows``) of stored ``tokens`` instead of texts, with
    their ``labels``; a null label is read as ``O``.

    Tokens are numbered anew in the order of their positions.
    """
    tokens = tagged.select(key, F.posexplode(F.array_sort("tokens")).alias("at", "t"))
    text, label = F.coalesce("t.text", F.lit("")).alias("text"), F.coalesce("t.label", F.lit(OUTSIDE)).alias("label")
    words = F.sort_array(F.collect_list(F.struct("at", text, label)))
    return tokens.groupBy(key, F.col("t.sent").alias("sent")).agg(F.min("at").alias("start"), words.alias("words")).select(
        key, "sent", "start", F.col("words.text").alias("words"), F.col("words.label").alias("labels")
    )


def token_rows(
    docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key", lookahead: int = 0
) -> DataFrame:
    """One row per token: ``key, pos, sent, text`` (and ``next``, the up to
    ``lookahead`` following token texts of the same sentence)."""
    arrays = sentence_arrays(docs, text_col, key)
    return arrays.select(key, F.inline(token_structs(F.col("sentences"), lookahead)))


def split_sentences(docs: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """One row per token with its position, sentence number and text; every
    label is ``O``."""
    return token_rows(docs, text_col, key).select(
        key, F.col("pos").cast("int"), F.col("sent").cast("int"), "text", F.lit(OUTSIDE).alias("label")
    )


def latest_tagging(tagged: DataFrame, tokens: bool = True) -> DataFrame:
    """The newest tagging of each (row_key, tagger): latest ``tagged_at``, then
    more tokens; remaining ties are equal rows.  Adds ``n_tokens``; without
    ``tokens`` the token arrays are left out and never shuffled."""
    order = [F.col("tagged_at"), F.size("tokens").cast("int").alias("n_tokens"), *([F.col("tokens")] if tokens else [])]
    best = tagged.groupBy("row_key", "tagger").agg(F.max(F.struct(*order)).alias("_b"))
    return best.select("row_key", "tagger", "_b.*")


def validate_tagged_tokens(tagged: DataFrame) -> DataFrame:
    """Rows whose token arrays are malformed, with the failed checks in order:
    ``pos`` (not 0, 1, 2, ...), ``sent`` (not starting at 0, or falling, or
    rising by more than 1), ``text`` and ``label`` (null or empty)."""
    toks = F.col("tokens")
    bad_pos = F.size(F.filter(F.transform(toks, lambda t, i: t["pos"].eqNullSafe(i)), lambda ok: ~ok)) > 0
    bad_sent = F.size(
        F.filter(
            F.transform(
                toks,
                lambda t, i: F.when(i == 0, t["sent"].eqNullSafe(F.lit(0))).otherwise(
                    F.coalesce(
                        (t["sent"] >= F.get(toks, i - 1)["sent"]) & (t["sent"] <= F.get(toks, i - 1)["sent"] + 1),
                        F.lit(False),
                    )
                ),
            ),
            lambda ok: ~ok,
        )
    ) > 0
    bad_text = F.exists(toks, lambda t: t["text"].isNull() | (t["text"] == ""))
    bad_label = F.exists(toks, lambda t: t["label"].isNull() | (t["label"] == ""))
    problems = F.filter(
        F.array(
            F.when(bad_pos, F.lit("pos")),
            F.when(bad_sent, F.lit("sent")),
            F.when(bad_text, F.lit("text")),
            F.when(bad_label, F.lit("label")),
        ),
        lambda p: p.isNotNull(),
    )
    return (
        tagged.select("row_key", "tagger", "tagged_at", F.size(toks).cast("int").alias("n_tokens"), problems.alias("problems"))
        .where(F.size("problems") > 0)
    )
