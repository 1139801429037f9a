"""Jobs that read stored texts and find their tokens, labels and entities."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.html import article_text
from textenrich.functions.text import BETWEEN_TOKENS, TOKEN_PATTERN
from textenrich.jobs import common
from textenrich.jobs import store as store_sql
from textenrich.operators import rules
from textenrich.operators.inference import Model, shape_labeller
from textenrich.operators.tagging import gazetteer_rejects
from textenrich.operators.tagging import validate_gazetteer as usable_gazetteer
from textenrich.sources.tables import TableSpec, write_table
from textenrich.operators.tokens import split_sentences as number_sentences
from textenrich.operators.tokens import sentence_rows
from textenrich.operators.tokens import tokenize as token_arrays
from textenrich.plans import extract as plan
from textenrich.schemas import ARTICLES, OUTSIDE, PAGES_RAW, TEXT_QUALIFIER

TOKEN_COLUMNS = ("row_key", "pos", "sent", "text", "label")


def _docs(spark: SparkSession, base: str, store: str) -> DataFrame:
    return common.text_documents(spark, base, store).select("row_key", TEXT_QUALIFIER)


def tokenize(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Token texts of each stored document."""
    return token_arrays(_docs(spark, base, store))


def split_sentences(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """One row per token with its sentence number."""
    return number_sentences(_docs(spark, base, store))


def tag_names(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Every token with its gazetteer label or ``O``."""
    sents = sentence_rows(_docs(spark, base, store))
    return plan.name_tokens(sents, common.gazetteer(spark, base)).select(*TOKEN_COLUMNS)


def _rule_subset(spark: SparkSession, base: str, store: str, labels: tuple[str, ...]) -> DataFrame:
    tagged = rules.rule_tagged_tokens(_docs(spark, base, store))
    label = F.when(F.col("label").isin(*labels), F.col("label")).otherwise(F.lit(OUTSIDE))
    return tagged.select("row_key", "pos", "sent", "text", label.alias("label"))


def tag_numbers(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Every token with its MONEY, PERCENT, ORDINAL or NUMBER label, or ``O``.

    Labels follow the full rule precedence, so a token inside a date keeps
    ``O`` here rather than a number label."""
    return _rule_subset(spark, base, store, ("MONEY", "PERCENT", "ORDINAL", "NUMBER"))


def tag_times(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Every token with its DATE, TIME, DURATION or SET label, or ``O``."""
    return _rule_subset(spark, base, store, ("DATE", "TIME", "DURATION", "SET"))


def label_tokens(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Every token with the highest label of all rule taggers: gazetteer names,
    then amounts, dates and times by precedence."""
    docs = _docs(spark, base, store)
    gaz = common.gazetteer(spark, base)
    return plan.labelled_tokens(docs, gaz, TEXT_QUALIFIER, "row_key").select(*TOKEN_COLUMNS)


def tag_with_model(
    spark: SparkSession, base: str, store: str = ARTICLES, load_model: Callable[[], Model] = shape_labeller
) -> DataFrame:
    """Every token labelled by the caller's model (the shape labeller by
    default), loaded once per task."""
    tagged = plan.model_tagged_sentences(_docs(spark, base, store), load_model)
    return tagged.select("row_key", F.inline("tokens")).select(*TOKEN_COLUMNS)


def extract_entities(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Distinct gazetteer entities of each stored document."""
    return plan.extract_entities(_docs(spark, base, store), common.gazetteer(spark, base))


def entity_evidence(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """The sentences behind each gazetteer entity of each stored document, so that a
    reader can check why it was found."""
    docs = common.text_documents(spark, base, store).select("row_key", "cleaned_text")
    return plan.entity_evidence(docs, common.gazetteer(spark, base))


def extract_entities_all_labels(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Distinct entities of each stored document with every label."""
    return plan.extract_entities_all_labels(_docs(spark, base, store), common.gazetteer(spark, base))


def extract_entities_html(spark: SparkSession, base: str, store: str = PAGES_RAW) -> DataFrame:
    """Distinct entities of stored HTML pages' article text."""
    return plan.extract_entities_html(_docs(spark, base, store), common.gazetteer(spark, base))


def extract_entities_with_model(
    spark: SparkSession, base: str, store: str = ARTICLES, load_model: Callable[[], Model] = shape_labeller
) -> DataFrame:
    """Distinct entities of each stored document labelled by a model."""
    return plan.extract_entities_with_model(_docs(spark, base, store), load_model)


def extract_article(spark: SparkSession, base: str, store: str = PAGES_RAW) -> DataFrame:
    """Article text of each stored HTML page."""
    return _docs(spark, base, store).select("row_key", article_text(F.col(TEXT_QUALIFIER)).alias("article"))


def validate_gazetteer(spark: SparkSession, base: str, rejects: TableSpec | None = None) -> DataFrame:
    """Usable gazetteer entries ``(phrase, label, conflict)`` with phrases
    normalised to their tokens joined by one space.  With ``rejects`` the
    dropped rows are appended there with their reason."""
    gaz = common.gazetteer(spark, base)
    if rejects is not None:
        write_table(gazetteer_rejects(gaz), rejects, mode="append")
    return usable_gazetteer(gaz)


# Reference SQL (DuckDB, tables as views under their own names) for the
# default store 'articles'.  Tokens come from the same pattern (valid in RE2);
# sentences are a running sum of sentence starts; a phrase matches where the
# document's token list sliced at a token equals the phrase's tokens and the
# last token lies in the same sentence.
def _sql_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def token_list_sql(text: str) -> str:
    """The list of tokens of an expression."""
    return f"regexp_extract_all({text}, {_sql_literal(TOKEN_PATTERN)})"


def tokens_sql(docs_sql: str) -> str:
    """CTEs ``docs`` (the given query of ``row_key, cleaned_text``) and ``tok``."""
    return (
        "WITH docs AS (" + docs_sql + "), "
        "tok AS (SELECT row_key, regexp_extract_all(cleaned_text, " + _sql_literal(TOKEN_PATTERN) + ") AS tokens "
        "FROM docs)"
    )


def sentences_sql(docs_sql: str) -> str:
    """Adds ``toks``: one row per token with ``pos``, ``sent`` and ``text``."""
    return tokens_sql(docs_sql) + _SENTENCES_TAIL


def names_sql(docs_sql: str) -> str:
    """Adds ``named``: every token with its gazetteer label or ``O``."""
    return sentences_sql(docs_sql) + _NAMES_TAIL


def shapes_sql(docs_sql: str) -> str:
    """Adds ``named``: every token with its shape label (NUMBER for a leading
    digit, MISC for a leading upper-case letter, else O)."""
    return sentences_sql(docs_sql) + """
, named AS (
    SELECT row_key, pos, sent, text,
           CASE WHEN regexp_matches(text, '^[0-9]') THEN 'NUMBER'
                WHEN regexp_matches(text, '^\\p{Lu}') THEN 'MISC' ELSE 'O' END AS label
    FROM toks
)
"""


def entities_sql(labelled_sql: str) -> str:
    """Distinct entities from the ``named`` tokens of ``labelled_sql``."""
    return labelled_sql + _ENTITIES_TAIL


_SENTENCES_TAIL = """
, idx AS (SELECT row_key, tokens, unnest(generate_series(1, len(tokens))) AS i FROM tok)
, marked AS (
    SELECT row_key, CAST(i - 1 AS INTEGER) AS pos, tokens[i] AS text,
           CASE WHEN i > 1 AND tokens[i - 1] IN ('.', '!', '?') AND tokens[i] NOT IN ('.', '!', '?')
                THEN 1 ELSE 0 END AS starts
    FROM idx
)
, toks AS (
    SELECT row_key, pos, CAST(sum(starts) OVER (PARTITION BY row_key ORDER BY pos) AS INTEGER) AS sent, text
    FROM marked
)
"""

_NAMES_TAIL = """
, doc_lists AS (SELECT row_key, list(text ORDER BY pos) AS words, list(sent ORDER BY pos) AS sents
                FROM toks GROUP BY row_key)
, phrases AS (
    SELECT DISTINCT regexp_extract_all(phrase, """ + _sql_literal(TOKEN_PATTERN) + """) AS ptoks, label
    FROM gazetteer WHERE label IS NOT NULL
)
, hits AS (
    SELECT t.row_key, t.pos AS start, len(p.ptoks) AS n, p.label
    FROM toks t
    JOIN phrases p ON len(p.ptoks) > 0 AND p.ptoks[1] = t.text
    JOIN doc_lists d ON d.row_key = t.row_key
    WHERE list_slice(d.words, t.pos + 1, t.pos + len(p.ptoks)) = p.ptoks
      AND d.sents[t.pos + len(p.ptoks)] = t.sent
)
, covered AS (SELECT row_key, start + unnest(generate_series(0, n - 1)) AS pos, start, n, label FROM hits)
, winners AS (
    SELECT row_key, pos, label FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key, pos ORDER BY n DESC, start ASC, label ASC) AS r
        FROM covered
    ) WHERE r = 1
)
, named AS (
    SELECT t.row_key, t.pos, t.sent, t.text, coalesce(w.label, 'O') AS label
    FROM toks t LEFT JOIN winners w ON w.row_key = t.row_key AND w.pos = t.pos
)
"""

_ARTICLE_DOCS_SQL = "SELECT row_key, cleaned_text FROM (" + store_sql.REQUIRE_TEXT_SQL + ")"

TOKENIZE_SQL = tokens_sql(_ARTICLE_DOCS_SQL) + " SELECT row_key, tokens FROM tok"

SPLIT_SENTENCES_SQL = sentences_sql(_ARTICLE_DOCS_SQL) + """
SELECT row_key, pos, sent, text, 'O' AS label FROM toks
"""

TAG_NAMES_SQL = names_sql(_ARTICLE_DOCS_SQL) + """
SELECT row_key, pos, sent, text, label FROM named
"""

_ENTITIES_TAIL = """
, starts AS (
    SELECT *, CASE WHEN lag(label) OVER w IS NULL OR lag(label) OVER w <> label THEN 1 ELSE 0 END AS s
    FROM named WINDOW w AS (PARTITION BY row_key, sent ORDER BY pos)
)
, numbered AS (SELECT *, sum(s) OVER (PARTITION BY row_key, sent ORDER BY pos) AS span FROM starts)
, spans AS (
    SELECT row_key, min(label) AS label, min(pos) AS pos,
           string_agg(CASE WHEN pos = first_pos OR text = ',' THEN text ELSE ' ' || text END, '' ORDER BY pos)
               AS mention
    FROM (SELECT *, min(pos) OVER (PARTITION BY row_key, sent, span) AS first_pos FROM numbered)
    GROUP BY row_key, sent, span
)
SELECT row_key, label, mention, CAST(min(pos) AS INTEGER) AS first_pos
FROM spans WHERE label <> 'O' GROUP BY row_key, label, mention
"""

EXTRACT_ENTITIES_SQL = entities_sql(names_sql(_ARTICLE_DOCS_SQL))

# Mentions by sentence, and each sentence as the text between two counts of characters
# that aren't white space.
ENTITY_EVIDENCE_SQL = names_sql(_ARTICLE_DOCS_SQL) + """
, starts AS (
    SELECT *, CASE WHEN lag(label) OVER w IS NULL OR lag(label) OVER w <> label THEN 1 ELSE 0 END AS s
    FROM named WINDOW w AS (PARTITION BY row_key, sent ORDER BY pos)
)
, numbered AS (SELECT *, sum(s) OVER (PARTITION BY row_key, sent ORDER BY pos) AS span FROM starts)
, spans AS (
    SELECT row_key, sent, min(label) AS label,
           string_agg(CASE WHEN pos = first_pos OR text = ',' THEN text ELSE ' ' || text END, '' ORDER BY pos)
               AS mention
    FROM (SELECT *, min(pos) OVER (PARTITION BY row_key, sent, span) AS first_pos FROM numbered)
    GROUP BY row_key, sent, span
)
, ends AS (
    SELECT row_key, sent, min(upto) - min_by(length(text), pos) AS first, max(upto) AS last
    FROM (SELECT *, sum(length(text)) OVER (PARTITION BY row_key ORDER BY pos) AS upto FROM toks)
    GROUP BY row_key, sent
)
, places AS (
    SELECT row_key, list(place ORDER BY place) AS places FROM (
        SELECT row_key, cleaned_text, unnest(generate_series(1, length(cleaned_text))) AS place FROM docs
    ) WHERE NOT regexp_full_match(substr(cleaned_text, place, 1), """ + _sql_literal(BETWEEN_TOKENS) + """)
    GROUP BY row_key
)
SELECT s.row_key, s.label, s.mention, s.sent, count(*) AS spans,
       any_value(substr(d.cleaned_text, p.places[CAST(e.first + 1 AS BIGINT)], p.places[CAST(e.last AS BIGINT)] - p.places[CAST(e.first + 1 AS BIGINT)] + 1)) AS sentence
FROM spans s JOIN ends e ON e.row_key = s.row_key AND e.sent = s.sent
JOIN docs d ON d.row_key = s.row_key JOIN places p ON p.row_key = s.row_key
WHERE s.label <> 'O' GROUP BY s.row_key, s.label, s.mention, s.sent
"""

TAG_WITH_MODEL_SQL = shapes_sql(_ARTICLE_DOCS_SQL) + """
SELECT row_key, pos, sent, text, label FROM named
"""

EXTRACT_ENTITIES_WITH_MODEL_SQL = entities_sql(shapes_sql(_ARTICLE_DOCS_SQL))


VALIDATE_GAZETTEER_SQL = """
WITH g AS (
    SELECT regexp_extract_all(phrase, """ + _sql_literal(TOKEN_PATTERN) + """) AS toks, label
    FROM gazetteer WHERE label IS NOT NULL
), entries AS (
    SELECT DISTINCT array_to_string(toks, ' ') AS phrase, label FROM g WHERE len(toks) > 0
)
SELECT phrase, label, count(*) OVER (PARTITION BY phrase) > 1 AS conflict FROM entries
"""
