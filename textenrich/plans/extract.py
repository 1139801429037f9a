"""Finding the distinct named entities of each document.

The chain is: tokens and sentences (one regex pass per text, in the row),
labels (gazetteer join, token-shape rules or a model), span merging, mention
rendering, dropping ``O`` and deduplicating.  Documents arrive grouped by row
key from the store, and every later grouping is by row key plus other
columns, so the chain adds no shuffle beyond reading the store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textenrich.functions.html import article_text
from textenrich.functions.text import render_parts
from textenrich.operators.inference import Model, tag_sentences
from textenrich.operators.rules import rule_labels
from textenrich.operators.spans import distinct_entities, drop_outside, merge_spans, render_mentions
from textenrich.operators.tagging import PhraseStarts, name_matches, named_sentences, phrase_table, possible_starts
from textenrich.operators.tokens import labelled_words, raw_sentences, sentence_rows
from textenrich.schemas import OUTSIDE, TEXT_QUALIFIER


def mentions_from_labelled(labelled: DataFrame, key: str = "row_key") -> DataFrame:
    """Mentions ``key, sent, pos, label, mention`` from the non-``O`` tokens ``key,
    pos, sent, text, label`` of documents.

    Consecutive positions of one label within a sentence form a span (gaps
    and islands: ``pos - row_number`` is constant along a run); since only
    non-``O`` tokens are given, any other token between two positions breaks
    the run, exactly as merging all tokens and dropping ``O`` spans would.
    """
    w = Window.partitionBy(key, "sent", "label").orderBy("pos")
    islands = labelled.withColumn("_island", F.col("pos") - F.row_number().over(w))
    spans = islands.groupBy(key, "sent", "label", "_island").agg(
        F.min("pos").alias("pos"),
        F.array_sort(F.collect_list(F.struct("pos", "text"))).alias("_parts"),
    )
    return spans.select(
        key, "sent", "pos", "label", render_parts(F.transform("_parts", lambda p: p["text"])).alias("mention")
    )


def entities_from_labelled(labelled: DataFrame, key: str = "row_key") -> DataFrame:
    """Distinct entities from the non-``O`` tokens of documents."""
    return distinct_entities(mentions_from_labelled(labelled, key), (key,))


def name_labelled(docs: DataFrame, gazetteer: DataFrame, text_col: str, key: str) -> DataFrame:
    """Tokens labelled by the gazetteer, non-``O`` only."""
    phrases = phrase_table(gazetteer)
    starts = possible_starts(sentence_rows(docs, text_col, key), PhraseStarts(phrases), key)
    return name_matches(starts, phrases, key)


def extract_entities(
    docs: DataFrame, gazetteer: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key"
) -> DataFrame:
    """Distinct (key, label, mention, first_pos) of each document's text,
    labelled by exact gazetteer phrase matches."""
    return entities_from_labelled(name_labelled(docs, gazetteer, text_col, key), key)


def entity_evidence(
    docs: DataFrame, gazetteer: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key"
) -> DataFrame:
    """The sentences behind each entity: ``key, label, mention, sent, spans, sentence``.

    ``spans`` counts the mentions in the sentence, which is cut unchanged from the text.
    A document's entities meet its text by key, which both are already grouped by.
    """
    mentions = mentions_from_labelled(name_labelled(docs, gazetteer, text_col, key), key)
    counted = mentions.groupBy(key, "label", "mention", "sent").agg(F.count("*").alias("spans"))
    per_document = counted.groupBy(key).agg(F.collect_list(F.struct("label", "mention", "sent", "spans")).alias("found"))
    cut = raw_sentences(docs, text_col, key).join(per_document, key)
    rows = cut.select(key, "sentences", F.explode("found").alias("f"))
    return rows.select(key, "f.*", F.get("sentences", F.col("f.sent")).alias("sentence"))


def name_tokens(sents: DataFrame, gazetteer: DataFrame, key: str = "row_key") -> DataFrame:
    """Every token of sentence rows with its gazetteer label or ``O``."""
    named = named_sentences(sents, gazetteer, key)
    # Zipped, the names of a sentence are worked out once; inside the lambda, once for each word.
    labels = F.transform(F.arrays_zip("words", "names"), lambda z: F.coalesce(z["names"], F.lit(OUTSIDE)))
    return named.withColumn("labels", labels).select(key, F.inline(labelled_words()))


def label_tokens(sents: DataFrame, gazetteer: DataFrame, key: str = "row_key") -> DataFrame:
    """Every token of sentence rows with its gazetteer label, or else its rule label."""
    named = named_sentences(sents, gazetteer, key).withColumn("rules", rule_labels(F.col("words")))
    labels = F.transform(F.arrays_zip("rules", "names"), lambda z: F.coalesce(z["names"], z["rules"]))
    return named.withColumn("labels", labels).select(key, F.inline(labelled_words()))


def labelled_tokens(docs: DataFrame, gazetteer: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key") -> DataFrame:
    """Every token ``key, pos, sent, text, label`` of the texts (see ``label_tokens``)."""
    return label_tokens(sentence_rows(docs, text_col, key), gazetteer, key)


def all_labelled(docs: DataFrame, gazetteer: DataFrame, text_col: str, key: str) -> DataFrame:
    """Tokens labelled by the gazetteer and the token-shape rules, non-``O``
    only; each token keeps its highest-precedence label."""
    return labelled_tokens(docs, gazetteer, text_col, key).where(F.col("label") != F.lit(OUTSIDE))


def extract_entities_all_labels(
    docs: DataFrame, gazetteer: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key"
) -> DataFrame:
    """Distinct entities with gazetteer names plus money, percent, dates,
    times, durations, sets, ordinals and numbers."""
    return entities_from_labelled(all_labelled(docs, gazetteer, text_col, key), key)


def with_article_text(docs: DataFrame, text_col: str = TEXT_QUALIFIER) -> DataFrame:
    """Replace an HTML text column with its article text."""
    return docs.withColumn(text_col, article_text(F.col(text_col)))


def extract_entities_html(
    docs: DataFrame, gazetteer: DataFrame, text_col: str = TEXT_QUALIFIER, key: str = "row_key"
) -> DataFrame:
    """As ``extract_entities`` after reducing each HTML text to its article."""
    return extract_entities(with_article_text(docs, text_col), gazetteer, text_col, key)


def model_tagged_sentences(
    docs: DataFrame, load_model: Callable[[], Model], text_col: str = TEXT_QUALIFIER, key: str = "row_key"
) -> DataFrame:
    """One row per sentence with model-labelled ``tokens``."""
    sents = sentence_rows(docs, text_col, key)
    return tag_sentences(sents, load_model).select(key, "tokens")


def extract_entities_with_model(
    docs: DataFrame, load_model: Callable[[], Model], text_col: str = TEXT_QUALIFIER, key: str = "row_key"
) -> DataFrame:
    """Distinct entities with tokens labelled by the caller's model."""
    tagged = model_tagged_sentences(docs, load_model, text_col, key)
    mentions = drop_outside(render_mentions(merge_spans(tagged, "equal")))
    return distinct_entities(mentions, (key,))
