"""Jobs on stored tagger output: picking taggings, spans, entities and the
write-back of their entity cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.text import tokens_of
from textenrich.jobs import common
from textenrich.jobs.extraction import VALIDATE_GAZETTEER_SQL, token_list_sql
from textenrich.operators import entities as ent
from textenrich.operators import spans
from textenrich.operators import cells as cell_ops
from textenrich.operators.rules import LABEL_PATTERNS
from textenrich.operators.tagging import validate_gazetteer
from textenrich.operators.tokens import latest_tagging as pick_latest
from textenrich.operators.tokens import stored_sentences
from textenrich.operators.tokens import validate_tagged_tokens as check_tokens
from textenrich.plans import extract as plan
from textenrich.schemas import ARTICLES, OUTSIDE
from textenrich.sources.tables import TableSpec, write_table

TAGGING_KEY = ("row_key", "tagger")


def taggings(spark: SparkSession, base: str) -> DataFrame:
    """The newest tagging of each document and tagger, with its tokens."""
    return pick_latest(common.tagged_tokens(spark, base))


def latest_tagging(spark: SparkSession, base: str) -> DataFrame:
    """Which tagging counts for each (row_key, tagger), and its size."""
    return pick_latest(common.tagged_tokens(spark, base), tokens=False)


def validate_tagged_tokens(spark: SparkSession, base: str, target: TableSpec | None = None) -> DataFrame:
    """Tagger output rows with malformed token arrays; with ``target`` they
    are written to a quarantine table."""
    out = check_tokens(common.tagged_tokens(spark, base))
    if target is not None:
        write_table(out, target, mode="append")
    return out


def _spans(spark: SparkSession, base: str, match: str) -> DataFrame:
    tagged = taggings(spark, base).select("row_key", "tagger", "tokens")
    return spans.merge_spans(tagged, match)


def merge_spans(spark: SparkSession, base: str) -> DataFrame:
    """Spans of the newest taggings under the equal-label rule."""
    return _spans(spark, base, "equal").select("row_key", "tagger", "sent", "pos", "label", "parts")


def merge_spans_suffix(spark: SparkSession, base: str) -> DataFrame:
    """Spans of the newest taggings under the literal suffix rule."""
    return _spans(spark, base, "suffix").select("row_key", "tagger", "sent", "pos", "label", "parts")


def render_mentions(spark: SparkSession, base: str) -> DataFrame:
    """Each span's mention text."""
    return spans.render_mentions(_spans(spark, base, "equal")).select(
        "row_key", "tagger", "sent", "pos", "label", "mention"
    )


def drop_outside(spark: SparkSession, base: str) -> DataFrame:
    """Mentions whose label is not ``O``."""
    return spans.drop_outside(spans.render_mentions(_spans(spark, base, "equal"))).select(
        "row_key", "tagger", "sent", "pos", "label", "mention"
    )


def distinct_entities(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (label, mention) per document and tagger with first position."""
    mentions = spans.drop_outside(spans.render_mentions(_spans(spark, base, "equal")))
    return spans.distinct_entities(mentions, TAGGING_KEY)


def entity_map(spark: SparkSession, base: str) -> DataFrame:
    """Entity map per tagging; taggings without entities give an empty map."""
    tagged = taggings(spark, base).select("row_key", "tagger", "tokens")
    mentions = spans.drop_outside(spans.render_mentions(spans.merge_spans(tagged, "equal")))
    found = spans.distinct_entities(mentions, TAGGING_KEY)
    return ent.entity_map(found, tagged, TAGGING_KEY)


def merge_entity_maps(spark: SparkSession, base: str) -> DataFrame:
    """One merged entity map per row key over all its taggings."""
    return ent.merge_entity_maps(entity_map(spark, base))


def entity_cells(spark: SparkSession, base: str, store: str = ARTICLES, version: int | None = None) -> DataFrame:
    """Empty-valued cells of the entities that any newest tagging has."""
    version = common.write_version(spark, base, version)
    return ent.cells_of_entities(distinct_entities(spark, base), store, version)


def keep_declared_families(
    spark: SparkSession, base: str, store: str = ARTICLES, version: int | None = None
) -> DataFrame:
    """Entity cells whose family the store declares."""
    cells = entity_cells(spark, base, store, version)
    return cell_ops.keep_declared_families(cells, common.column_families(spark, base))


def dropped_entity_labels(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Entity labels the write-back drops, with their cells and documents."""
    return ent.dropped_entity_labels(entity_cells(spark, base, store), common.column_families(spark, base), store)


def upsert_cells(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Declared-family entity cells of the newest taggings that the store does
    not hold yet; with ``target`` they are appended there."""
    batch = keep_declared_families(spark, base, store, version)
    out = cell_ops.upsert_cells(common.cells(spark, base), batch, store)
    if target is not None:
        cell_ops.append_cells(out, target)
    return out


def entity_cells_from_tagged_tokens(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Write back stored tagger output as entity cells of declared families."""
    return upsert_cells(spark, base, store, version, target)


def tagger_agreement(spark: SparkSession, base: str, tagger_a: str = "ner-std-3", tagger_b: str = "ner-geo-1") -> DataFrame:
    """Per document tagged by both taggers: distinct mentions found by both,
    by the first only and by the second only (labels ignored)."""
    tagged = taggings(spark, base).where(F.col("tagger").isin(tagger_a, tagger_b)).select("row_key", "tagger", "tokens")
    both_tagged = (
        tagged.groupBy("row_key").agg(F.countDistinct("tagger").alias("n")).where(F.col("n") == 2).select("row_key")
    )
    mentions = spans.drop_outside(spans.render_mentions(spans.merge_spans(tagged, "equal")))
    per_mention = mentions.groupBy("row_key", "mention").agg(
        F.max(F.col("tagger") == tagger_a).alias("in_a"), F.max(F.col("tagger") == tagger_b).alias("in_b")
    )
    counts = per_mention.groupBy("row_key").agg(
        F.count_if(F.col("in_a") & F.col("in_b")).alias("both"),
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("only_a"),
        F.count_if(~F.col("in_a") & F.col("in_b")).alias("only_b"),
    )
    return both_tagged.join(counts, "row_key", "left").select(
        "row_key", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("both", "only_a", "only_b")]
    )


def label_quality_against_tagger(spark: SparkSession, base: str, tagger: str = "ner-std-3") -> DataFrame:
    """How well the gazetteer and the rules find the entities of a stored tagger.

    The tagger's own tokens are labelled anew, so both sides see the same text.  One
    row for each label found by either side, and one for each rule label.
    """
    stored = taggings(spark, base).where(F.col("tagger") == F.lit(tagger)).select("row_key", "tokens")
    expected = spans.distinct_entities(spans.drop_outside(spans.render_mentions(spans.merge_spans(stored, "equal"))), ("row_key",))
    labelled = plan.label_tokens(stored_sentences(stored), common.gazetteer(spark, base)).where(F.col("label") != OUTSIDE)
    sides = [
        df.select("row_key", "label", "mention", F.lit(side).alias("found"), F.lit(not side).alias("expected"))
        for df, side in ((expected, False), (plan.entities_from_labelled(labelled), True))
    ]
    both = sides[0].union(sides[1]).groupBy("row_key", "label", "mention").agg(F.max("found").alias("found"), F.max("expected").alias("expected"))
    rules = spark.createDataFrame([(None, label, None, False, False) for label in LABEL_PATTERNS], both.schema)
    counts = both.union(rules).groupBy("label").agg(
        F.count_if("expected").alias("expected"), F.count_if("found").alias("found"), F.count_if(F.col("expected") & F.col("found")).alias("matched")
    )
    return counts.select(
        "*",
        F.try_divide("matched", "found").alias("precision"),
        F.try_divide("matched", "expected").alias("recall"),
    )


def suggest_gazetteer_entries(spark: SparkSession, base: str) -> DataFrame:
    """Names that stored taggers find but the gazetteer lacks under their label, with
    the documents that hold them; ``known`` tells that another label has the phrase."""
    entries = validate_gazetteer(common.gazetteer(spark, base)).select("phrase", "label")
    found = distinct_entities(spark, base).join(entries.select("label").distinct(), "label", "left_semi")
    phrases = found.select("row_key", "label", F.array_join(tokens_of(F.col("mention")), " ").alias("phrase")).where("phrase <> ''")
    support = phrases.distinct().groupBy("phrase", "label").agg(F.count("*").alias("documents"))
    missing = support.join(entries, ["phrase", "label"], "left_anti")
    known = entries.select("phrase", F.lit(True).alias("known")).distinct()
    return missing.join(known, "phrase", "left").select("phrase", "label", "documents", F.coalesce("known", F.lit(False)).alias("known"))


# Reference SQL (DuckDB, tables as views under their own names).  Spans are
# gaps and islands over each sentence's tokens in pos order: a token starts a
# span when it is first in its sentence or its label differs from the
# previous token's.
_TAGGING_TOKENS_SQL = """
WITH latest AS (
    SELECT * FROM (
        SELECT row_key, tagger, tagged_at, tokens, row_number() OVER (
            PARTITION BY row_key, tagger ORDER BY tagged_at DESC, len(tokens) DESC) AS r
        FROM tagged_tokens
    ) WHERE r = 1
), toks AS (
    SELECT row_key, tagger, t.pos AS pos, t.sent AS sent, t.text AS text, coalesce(t.label, 'O') AS label
    FROM (SELECT row_key, tagger, unnest(tokens) AS t FROM latest)
), marked AS (
    SELECT *, CASE WHEN lag(label) OVER w IS NULL OR lag(label) OVER w <> label THEN 1 ELSE 0 END AS starts
    FROM toks WINDOW w AS (PARTITION BY row_key, tagger, sent ORDER BY pos)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY row_key, tagger, sent ORDER BY pos) AS span
    FROM marked
), spans AS (
    SELECT row_key, tagger, sent, min(pos) AS pos, min(label) AS label,
           list(text ORDER BY pos) AS parts,
           string_agg(CASE WHEN pos = first_pos OR text = ',' THEN text ELSE ' ' || text END, '' ORDER BY pos)
               AS mention
    FROM (SELECT *, min(pos) OVER (PARTITION BY row_key, tagger, sent, span) AS first_pos FROM numbered)
    GROUP BY row_key, tagger, sent, span
)
"""

LATEST_TAGGING_SQL = """
SELECT row_key, tagger, tagged_at, n_tokens FROM (
    SELECT row_key, tagger, tagged_at, CAST(len(tokens) AS INTEGER) AS n_tokens, row_number() OVER (
        PARTITION BY row_key, tagger ORDER BY tagged_at DESC, len(tokens) DESC) AS r
    FROM tagged_tokens
) WHERE r = 1
"""

MERGE_SPANS_SQL = _TAGGING_TOKENS_SQL + """
SELECT row_key, tagger, sent, pos, label, parts FROM spans
"""

RENDER_MENTIONS_SQL = _TAGGING_TOKENS_SQL + """
SELECT row_key, tagger, sent, pos, label, mention FROM spans
"""

DROP_OUTSIDE_SQL = _TAGGING_TOKENS_SQL + """
SELECT row_key, tagger, sent, pos, label, mention FROM spans WHERE label <> 'O'
"""

DISTINCT_ENTITIES_SQL = _TAGGING_TOKENS_SQL + """
SELECT row_key, tagger, label, mention, min(pos) AS first_pos
FROM spans WHERE label <> 'O' GROUP BY row_key, tagger, label, mention
"""

# Distinct entities of every tagging, then the cells of the merged maps at a
# version one above every stored cell, for store 'articles'.
_ENTITY_CELLS_SQL = _TAGGING_TOKENS_SQL + """
, ents AS (SELECT DISTINCT row_key, label, mention FROM spans WHERE label <> 'O')
, ecells AS (
    SELECT 'articles' AS store, row_key, label AS family, mention AS qualifier, '' AS value,
           (SELECT max(version) + 1 FROM cells) AS version
    FROM ents
)
, declared AS (
    SELECT * FROM ecells e
    WHERE EXISTS (SELECT 1 FROM column_families f WHERE f.store = e.store AND f.family = e.family)
)
"""

MERGE_ENTITY_MAPS_SQL = _TAGGING_TOKENS_SQL + """
, ents AS (SELECT DISTINCT row_key, label, mention FROM spans WHERE label <> 'O')
, per_label AS (SELECT row_key, label, list_sort(list(mention)) AS mentions FROM ents GROUP BY row_key, label)
SELECT k.row_key, coalesce(m.entities, MAP()) AS entities
FROM (SELECT DISTINCT row_key FROM latest) k
LEFT JOIN (SELECT row_key, map_from_entries(list(struct_pack(k := label, v := mentions))) AS entities
           FROM per_label GROUP BY row_key) m ON m.row_key = k.row_key
"""

ENTITY_CELLS_SQL = _ENTITY_CELLS_SQL + """
SELECT store, row_key, family, qualifier, value, version FROM ecells
"""

KEEP_DECLARED_FAMILIES_SQL = _ENTITY_CELLS_SQL + """
SELECT store, row_key, family, qualifier, value, version FROM declared
"""

DROPPED_ENTITY_LABELS_SQL = _ENTITY_CELLS_SQL + """
SELECT family, count(*) AS cells, count(DISTINCT row_key) AS documents
FROM ecells e
WHERE NOT EXISTS (SELECT 1 FROM column_families f WHERE f.store = 'articles' AND f.family = e.family)
GROUP BY family
"""

UPSERT_CELLS_SQL = _ENTITY_CELLS_SQL + """
, newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY store, row_key, family, qualifier
            ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS r
        FROM cells WHERE store = 'articles'
    ) WHERE r = 1
)
SELECT d.store, d.row_key, d.family, d.qualifier, d.value, d.version
FROM declared d
WHERE NOT EXISTS (SELECT 1 FROM newest n
                  WHERE n.store = d.store AND n.row_key = d.row_key AND n.family = d.family
                    AND n.qualifier = d.qualifier AND n.value IS NOT DISTINCT FROM d.value)
"""

TAGGER_AGREEMENT_SQL = _TAGGING_TOKENS_SQL + """
, pair AS (
    SELECT row_key FROM latest WHERE tagger IN ('ner-std-3', 'ner-geo-1')
    GROUP BY row_key HAVING count(DISTINCT tagger) = 2
)
, found AS (
    SELECT row_key, mention, bool_or(tagger = 'ner-std-3') AS in_a, bool_or(tagger = 'ner-geo-1') AS in_b
    FROM spans WHERE label <> 'O' AND tagger IN ('ner-std-3', 'ner-geo-1')
    GROUP BY row_key, mention
)
SELECT p.row_key,
       count(*) FILTER (WHERE f.in_a AND f.in_b) AS both,
       count(*) FILTER (WHERE f.in_a AND NOT f.in_b) AS only_a,
       count(*) FILTER (WHERE f.in_b AND NOT f.in_a) AS only_b
FROM pair p LEFT JOIN found f ON f.row_key = p.row_key
GROUP BY p.row_key
"""

VALIDATE_TAGGED_TOKENS_SQL = """
WITH rows AS (SELECT row_number() OVER () AS id, * FROM tagged_tokens)
, toks AS (
    SELECT id, i, tokens[i] AS t, CASE WHEN i > 1 THEN tokens[i - 1] END AS p
    FROM (SELECT id, tokens, unnest(generate_series(1, len(tokens))) AS i FROM rows)
)
, checks AS (
    SELECT id,
           bool_or(t.pos IS DISTINCT FROM i - 1) AS bad_pos,
           bool_or(CASE WHEN i = 1 THEN t.sent IS DISTINCT FROM 0
                        ELSE coalesce(NOT (t.sent >= p.sent AND t.sent <= p.sent + 1), true) END) AS bad_sent,
           bool_or(t.text IS NULL OR t.text = '') AS bad_text,
           bool_or(t.label IS NULL OR t.label = '') AS bad_label
    FROM toks GROUP BY id
)
SELECT r.row_key, r.tagger, r.tagged_at, CAST(len(r.tokens) AS INTEGER) AS n_tokens,
       list_filter([CASE WHEN bad_pos THEN 'pos' END, CASE WHEN bad_sent THEN 'sent' END,
                    CASE WHEN bad_text THEN 'text' END, CASE WHEN bad_label THEN 'label' END],
                   lambda x: x IS NOT NULL) AS problems
FROM rows r JOIN checks c ON c.id = r.id
WHERE bad_pos OR bad_sent OR bad_text OR bad_label
"""

SUGGEST_GAZETTEER_ENTRIES_SQL = _TAGGING_TOKENS_SQL + """
, entries AS (""" + VALIDATE_GAZETTEER_SQL + """)
, phrases AS (
    SELECT DISTINCT row_key, label, array_to_string(""" + token_list_sql("mention") + """, ' ') AS phrase
    FROM spans WHERE label IN (SELECT label FROM entries)
)
SELECT p.phrase, p.label, count(*) AS documents, p.phrase IN (SELECT phrase FROM entries) AS known
FROM phrases p
WHERE p.phrase <> '' AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.phrase = p.phrase AND e.label = p.label)
GROUP BY p.phrase, p.label
"""
