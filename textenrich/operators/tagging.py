"""Labelling tokens with a gazetteer of known names.

A gazetteer row is a phrase and a label.  Phrases are tokenised like texts,
so surrounding white space does not matter but case does.  A match is a run
of tokens inside one sentence equal, token by token, to a phrase.  A token
covered by matches takes the label of the longest covering match, then the
earliest starting, then the smallest label.

Only tokens that can start a phrase become rows of the dictionary join.  A compact
filter of fixed size, made from the first words of all phrases, tells them apart: it
lets every real start pass and few others.  Each start carries the next few words of
its sentence, as many as the longest phrase needs.  Resolving overlaps groups by
document, which the documents are already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textenrich.functions.text import tokens_of

# Size of the filter of first words, a power of two; enough for some thousand different ones.
FILTER_BITS = 1 << 14


def gazetteer_tokens(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with their phrase tokens and the reason a row is unusable
    (``null label`` or ``no tokens``), null for usable rows."""
    toks = tokens_of(F.coalesce(F.col("phrase"), F.lit("")))
    staged = gazetteer.select("*", toks.alias("phrase_tokens"))
    reason = F.when(F.col("label").isNull(), F.lit("null label")).when(
        F.size("phrase_tokens") == 0, F.lit("no tokens")
    )
    return staged.withColumn("reason", reason)


def validate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Usable gazetteer entries as ``(phrase, label, conflict)``: phrase is its
    tokens joined by one space, repeats collapse, and ``conflict`` marks a
    phrase claimed by more than one label."""
    from pyspark.sql import Window

    usable = gazetteer_tokens(gazetteer).where(F.col("reason").isNull())
    entries = usable.select(F.array_join("phrase_tokens", " ").alias("phrase"), "label").distinct()
    labels_of_phrase = F.count("label").over(Window.partitionBy("phrase"))
    return entries.select("phrase", "label", (labels_of_phrase > 1).alias("conflict"))


def gazetteer_rejects(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows that are dropped, with the reason."""
    return gazetteer_tokens(gazetteer).where(F.col("reason").isNotNull()).drop("phrase_tokens")


def phrase_table(gazetteer: DataFrame) -> DataFrame:
    """Distinct usable phrases as ``(first, rest, n, label, phrase_tokens)``."""
    usable = gazetteer_tokens(gazetteer).where(F.col("reason").isNull())
    return usable.select("phrase_tokens", "label").distinct().select(
        F.get("phrase_tokens", 0).alias("first"),
        F.slice("phrase_tokens", 2, 1 << 20).alias("rest"),
        F.size("phrase_tokens").alias("n"),
        "label",
        "phrase_tokens",
    )


class PhraseStarts:
    """A filter of words that can start a phrase, and the length of the longest one."""

    def __init__(self, phrases: DataFrame):
        at, place = _slot(F.col("first"))
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
        rows = phrases.groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits"), F.max("n").alias("n"))
        found = rows.collect()
        bits = [0] * (FILTER_BITS // 64)
        for row in found:
            bits[row["at"]] = row["bits"]
        self.bits = F.expr(f"cast(array({', '.join(map(str, bits))}) as array<bigint>)")
        self.longest = max((row["n"] for row in found), default=0)

    def __call__(self, word: Column) -> Column:
        at, place = _slot(word)
        return F.getbit(F.get(self.bits, at), place) == 1

    def runs(self, words: Column) -> Column:
        """``array<struct<at, run>>``: where a phrase may start, and the words from there."""
        starts = F.filter(F.transform(words, lambda w, j: F.when(self(w), j).otherwise(-1)), lambda j: j >= 0)
        return F.transform(starts, lambda j: F.struct(j.alias("at"), F.slice(words, j + 1, F.lit(self.longest)).alias("run")))


def _slot(word: Column) -> tuple[Column, Column]:
    # Which of the filter's 64-bit numbers, and which bit of it, a word has.
    slot = F.xxhash64(word).bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int")
    return F.shiftright(slot, 6), slot.bitwiseAND(F.lit(63))


def possible_starts(sents: DataFrame, starts: PhraseStarts, key: str = "row_key") -> DataFrame:
    """Tokens of sentence rows that may start a phrase: ``key, pos, sent, text, next``."""
    found = sents.select(key, "sent", "start", F.inline_outer(starts.runs(F.col("words")))).where("at is not null")
    return found.select(
        key, (F.col("start") + F.col("at")).alias("pos"), "sent", F.get("run", 0).alias("text"), F.slice("run", 2, 1 << 20).alias("next")
    )


def named_sentences(sents: DataFrame, gazetteer: DataFrame, key: str = "row_key") -> DataFrame:
    """Sentence rows with ``names``: the winning gazetteer label of each word, or null.

    The array may end after the last name.  Each sentence travels once, beside its
    possible starts, and takes the labels of the matches back.
    """
    phrases = phrase_table(gazetteer)
    starts = PhraseStarts(phrases)
    whole = F.array(F.struct(F.lit(-1).alias("at"), F.col("words").alias("run")))
    rows = sents.select(key, "sent", "start", F.inline(F.concat(whole, starts.runs(F.col("words")))))
    first = F.when(F.col("at") >= 0, F.get("run", 0))
    matched = rows.join(phrases, (first == phrases["first"]) & (F.slice("run", 1, F.greatest("n", F.lit(1))) == F.col("phrase_tokens")), "left")
    # The longest match wins, then the earliest, then the smallest label.
    covered = F.transform(
        F.sequence(F.lit(0), F.col("n") - 1),
        lambda k: F.struct((F.col("at") + k).alias("at"), (-F.col("n")).alias("shorter"), F.col("at").alias("from"), F.col("label").alias("label")),
    )
    taken = matched.where("at < 0 or n is not null").groupBy(key, "sent", "start").agg(
        F.first(F.when(F.col("at") < 0, F.col("run")), ignorenulls=True).alias("words"),
        F.sort_array(F.flatten(F.collect_list(F.when(F.col("n").isNotNull(), covered)))).alias("covered"),
    )
    winners = F.filter("covered", lambda c, i: (i == 0) | (c["at"] != F.get("covered", i - 1)["at"]))
    taken = taken.select(key, "sent", "start", "words", winners.alias("winners"))
    gap = lambda w, i: w["at"] - F.coalesce(F.get("winners", i - 1)["at"], F.lit(-1)) - 1
    names = F.transform("winners", lambda w, i: F.concat(F.array_repeat(F.lit(None).cast("string"), gap(w, i)), F.array(w["label"])))
    return taken.select(key, "sent", "start", "words", F.flatten(names).alias("names"))


def name_matches(tokens: DataFrame, phrases: DataFrame, key: str = "row_key") -> DataFrame:
    """The winning gazetteer label of every covered token: ``key, pos, sent,
    text, label``.  ``tokens`` rows need ``next``, the following words of the
    sentence, at least as many as the longest phrase minus one."""
    p = phrases
    hits = tokens.join(p, tokens["text"] == p["first"]).where(
        (F.size("next") >= F.col("n") - 1) & (F.slice("next", 1, F.greatest(F.col("n") - 1, F.lit(0))) == F.col("rest"))
    )
    covered = hits.select(
        key,
        "sent",
        F.col("pos").alias("start"),
        "n",
        "label",
        F.posexplode("phrase_tokens").alias("k", "text"),
    ).withColumn("pos", F.col("start") + F.col("k"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), "start", "label", "text", "sent"))
    return (
        covered.groupBy(key, "pos")
        .agg(best.alias("_w"))
        .select(
            key,
            F.col("pos").cast("int").alias("pos"),
            F.col("_w.sent").cast("int").alias("sent"),
            F.col("_w.text").alias("text"),
            F.col("_w.label").alias("label"),
        )
    )
