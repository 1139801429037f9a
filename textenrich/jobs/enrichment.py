"""The enrich job and its variants: find each document's entities and write
them back as empty-valued cells in declared families.

A candidate cell ``(store, row_key, label, mention, '', version)`` is written
only when the label is a declared family of the store it goes to, and only
when the newest stored cell at those coordinates does not already hold ``''``.
Existing cells are never changed, so entities of older text stay; a rerun,
also after a stop midway, appends only what is missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.html import article_text
from textenrich.jobs import common
from textenrich.jobs import extraction as extraction_sql
from textenrich.jobs import store as store_sql
from textenrich.operators.cells import (
    append_cells,
    apply_entity_changes,
    cells_of,
    declared_families,
    documents_from_cells,
    entity_cells_of_store,
    entity_changes,
    next_version,
    require_text,
)
from textenrich.functions.ordering import newest_order
from textenrich.operators.inference import Model, shape_labeller
from textenrich.plans import extract as plan
from textenrich.schemas import ARTICLES, CELL_COLUMNS, ENTITIES_OUT, ORIG, PAGES_RAW, TEXT_QUALIFIER
from textenrich.session import kept
from textenrich.sources.tables import TableSpec, publish_table


def written_entities(cells: DataFrame, store: str) -> DataFrame:
    """(row_key, family, qualifier) whose newest cell in ``store`` holds ''."""
    newest = (
        cells_of(cells, store)
        .where(F.col("family") != F.lit(ORIG))
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max(newest_order()).alias("_n"))
    )
    return newest.where(F.col("_n.value") == F.lit("")).select("row_key", "family", "qualifier")


def entity_candidates(
    entities: DataFrame, cells: DataFrame, column_families: DataFrame, store: str, version: int
) -> DataFrame:
    """Cells to append for ``entities`` (``row_key, label, mention``) in
    ``store``: declared labels only, minus those already written."""
    families = declared_families(column_families, store)
    declared = entities.join(families, entities["label"] == families["family"], "left_semi")
    cand = declared.select(
        "row_key", F.col("label").alias("family"), F.col("mention").alias("qualifier")
    ).distinct()
    fresh = cand.join(written_entities(cells, store), ["row_key", "family", "qualifier"], "left_anti")
    return fresh.select(
        F.lit(store).alias("store"),
        "row_key",
        "family",
        "qualifier",
        F.lit("").alias("value"),
        F.lit(version).cast("long").alias("version"),
    )


def _finish(out: DataFrame, target: TableSpec | None) -> DataFrame:
    """Append ``out`` to ``target``, if any, and return the very rows written."""
    if target is not None:
        out = kept(out)
        append_cells(out, target)
    return out


def enrich(
    spark: SparkSession,
    base: str,
    find_entities: Callable[[DataFrame], DataFrame],
    store: str = ARTICLES,
    sink: str | None = None,
    html: bool = False,
    version: int | None = None,
    source: TableSpec | None = None,
    sink_source: TableSpec | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """The enrich job: entities of the texts of ``store`` as cells of ``sink``.

    ``find_entities`` turns documents (row_key, cleaned_text) into entities
    (row_key, label, mention); with ``html`` the texts are reduced to their article
    first.  ``sink`` is the same store unless named.  ``source`` and ``sink_source``
    are the tables that hold the two stores, each in a format of its own; by default
    both are the ``cells`` table of the folder.  With ``target`` the cells are
    appended there.
    """
    cells = common.cells(spark, base, source)
    existing = cells if sink_source is None else common.cells(spark, base, sink_source)
    if version is None:
        version = max(next_version(cells), 1 if sink_source is None else next_version(existing))
    docs = require_text(documents_from_cells(cells, store)).select("row_key", TEXT_QUALIFIER)
    found = find_entities(plan.with_article_text(docs) if html else docs)
    families = common.column_families(spark, base)
    return _finish(entity_candidates(found, existing, families, sink or store, version), target)


def enrich_table(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Enrich a store in place with gazetteer entities; with ``target`` (the
    store's own table) the new cells are appended there."""
    names = common.gazetteer(spark, base)
    return enrich(spark, base, lambda docs: plan.extract_entities(docs, names), store, version=version, target=target)


def enrich_table_all_labels(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Enrich a store in place with every label of the rule tagger."""
    names = common.gazetteer(spark, base)
    return enrich(
        spark, base, lambda docs: plan.extract_entities_all_labels(docs, names), store, version=version, target=target
    )


def enrich_table_html(
    spark: SparkSession,
    base: str,
    store: str = PAGES_RAW,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Enrich a store of HTML pages: entities of each page's article text are
    written back; the stored HTML is not changed."""
    names = common.gazetteer(spark, base)
    return enrich(
        spark, base, lambda docs: plan.extract_entities(docs, names), store, html=True, version=version, target=target
    )


def enrich_table_with_model(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    load_model: Callable[[], Model] = shape_labeller,
    target: TableSpec | None = None,
) -> DataFrame:
    """Enrich a store with a caller-supplied model as tagger."""
    return enrich(
        spark, base, lambda docs: plan.extract_entities_with_model(docs, load_model), store, version=version, target=target
    )


def enrich_html_with_model(
    spark: SparkSession,
    base: str,
    store: str = PAGES_RAW,
    sink: str = ENTITIES_OUT,
    version: int | None = None,
    load_model: Callable[[], Model] = shape_labeller,
    source: TableSpec | None = None,
    sink_source: TableSpec | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Entities that a caller-supplied model finds in the articles of stored HTML
    pages, as cells of another store."""
    return enrich(
        spark, base, lambda docs: plan.extract_entities_with_model(docs, load_model), store, sink, True, version,
        source, sink_source, target,
    )


def enrich_to_sink(
    spark: SparkSession,
    base: str,
    source: str = ARTICLES,
    sink: str = ENTITIES_OUT,
    version: int | None = None,
    sink_source: TableSpec | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Enrich the documents of store ``source`` and write only entity cells to the
    ``sink`` store, which may live in a table of its own (``sink_source``)."""
    names = common.gazetteer(spark, base)
    return enrich(
        spark, base, lambda docs: plan.extract_entities(docs, names), source, sink, version=version,
        sink_source=sink_source, target=target,
    )


def text_and_enrichment(cells: DataFrame, store: str) -> DataFrame:
    """Per row key of ``store``: the newest text cell and the highest version
    among its non-orig cells, in one pass over the store."""
    is_text = (F.col("family") == F.lit(ORIG)) & (F.col("qualifier") == F.lit(TEXT_QUALIFIER))
    return (
        cells_of(cells, store)
        .groupBy("row_key")
        .agg(
            F.max(F.when(is_text, newest_order())).alias("_t"),
            F.max(F.when(F.col("family") != F.lit(ORIG), F.col("version"))).alias("last_enriched"),
        )
        .where(F.col("_t").isNotNull() & F.col("_t.value").isNotNull())
        .select(
            "row_key",
            F.col("_t.value").alias(TEXT_QUALIFIER),
            F.col("_t.version").alias("text_version"),
            "last_enriched",
        )
    )


def pending_documents(cells: DataFrame, store: str) -> DataFrame:
    """Documents whose newest text is newer than every non-orig cell of their
    row, or that were never enriched."""
    state = text_and_enrichment(cells, store)
    return state.where(F.col("last_enriched").isNull() | (F.col("text_version") > F.col("last_enriched")))


def documents_to_enrich(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """The documents a resumed enrichment still has to analyse."""
    return pending_documents(common.cells(spark, base), store).select("row_key", "text_version", "last_enriched")


def enrich_table_incremental(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Enrich only the documents whose newest text is newer than their latest
    entity cells.  Appended cells carry a version above the text, so a
    resumed run skips finished documents and completes the rest."""
    cells = common.cells(spark, base)
    version = common.write_version(spark, base, version)
    docs = pending_documents(cells, store).select("row_key", TEXT_QUALIFIER)
    found = plan.extract_entities(docs, common.gazetteer(spark, base))
    return _finish(entity_candidates(found, cells, common.column_families(spark, base), store, version), target)


def stale_entity_cells(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Stored entity cells that the document's newest text no longer supports."""
    cells = common.cells(spark, base)
    stored = entity_cells_of_store(cells, common.column_families(spark, base), store)
    docs = require_text(documents_from_cells(cells, store)).select("row_key", TEXT_QUALIFIER)
    found = plan.extract_entities(docs, common.gazetteer(spark, base)).select(
        "row_key", F.col("label").alias("family"), F.col("mention").alias("qualifier")
    )
    stale = stored.join(found, ["row_key", "family", "qualifier"], "left_anti")
    return stale.select(F.lit(store).alias("store"), "row_key", "family", "qualifier", "version")


def refresh_entities(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    source: TableSpec | None = None,
    table: str | None = None,
) -> DataFrame:
    """Bring a store's entity cells in line with each document's newest text.

    Returns one row for each entity cell that is added or removed.  With ``table``,
    a published cell table, the refreshed cells replace its rows at once; it is then
    also the source unless another one is given.  A run that stops before leaves the
    table as it was, and one after a finished run finds nothing to change.
    """
    if table is not None and source is None:
        source = TableSpec("table", table)
    cells = common.cells(spark, base, source)
    docs = require_text(documents_from_cells(cells, store)).select("row_key", TEXT_QUALIFIER)
    found = plan.extract_entities(docs, common.gazetteer(spark, base))
    changes = entity_changes(cells, common.column_families(spark, base), found, store)
    if table is not None:
        version = common.write_version(spark, base, version, source)
        changes = kept(changes)
        publish_table(apply_entity_changes(cells, changes, store, version), table, ("family",))
    return changes


def clean_html_store(
    spark: SparkSession,
    base: str,
    source: str = PAGES_RAW,
    target_store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Reduce stored HTML pages to article text and store them as text
    documents in another store, with their title and url."""
    cells = common.cells(spark, base)
    version = common.write_version(spark, base, version)
    docs = require_text(documents_from_cells(cells, source)).select(
        "row_key", "title", "url", article_text(F.col(TEXT_QUALIFIER)).alias("article")
    )
    fields = docs.select(
        "row_key",
        F.inline(
            F.array(
                F.struct(F.lit(TEXT_QUALIFIER).alias("qualifier"), F.col("article").alias("value")),
                F.struct(F.lit("title").alias("qualifier"), F.col("title").alias("value")),
                F.struct(F.lit("url").alias("qualifier"), F.col("url").alias("value")),
            )
        ),
    ).where(F.col("value").isNotNull())
    out = fields.select(
        F.lit(target_store).alias("store"),
        "row_key",
        F.lit(ORIG).alias("family"),
        "qualifier",
        "value",
        F.lit(version).cast("long").alias("version"),
    ).select(*CELL_COLUMNS)
    return _finish(out, target)


# Reference SQL (DuckDB, tables as views under their own names) for the
# default stores and a version one above every stored cell.
def _enrich_sql(target: str, entities: str = extraction_sql.EXTRACT_ENTITIES_SQL) -> str:
    return (
        "WITH ents AS (" + entities + "), "
        + f"""
newest AS (
    SELECT row_key, family, qualifier, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_key, family, qualifier ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS r
        FROM cells WHERE store = '{target}' AND family <> 'orig'
    ) WHERE r = 1
)
SELECT DISTINCT '{target}' AS store, e.row_key, e.label AS family, e.mention AS qualifier, '' AS value,
       (SELECT max(version) + 1 FROM cells) AS version
FROM ents e
WHERE e.label IN (SELECT family FROM column_families WHERE store = '{target}')
  AND NOT EXISTS (SELECT 1 FROM newest n
                  WHERE n.row_key = e.row_key AND n.family = e.label AND n.qualifier = e.mention AND n.value = '')
"""
    )


ENRICH_TABLE_SQL = _enrich_sql(ARTICLES)

ENRICH_TO_SINK_SQL = _enrich_sql(ENTITIES_OUT)

STALE_ENTITY_CELLS_SQL = (
    "WITH ents AS (" + extraction_sql.EXTRACT_ENTITIES_SQL + "), "
    + """
stored AS (
    SELECT row_key, family, qualifier, max(version) AS version
    FROM cells
    WHERE store = 'articles' AND family <> 'orig'
      AND family IN (SELECT family FROM column_families WHERE store = 'articles')
    GROUP BY row_key, family, qualifier
)
SELECT 'articles' AS store, s.row_key, s.family, s.qualifier, s.version
FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM ents e
                  WHERE e.row_key = s.row_key AND e.label = s.family AND e.mention = s.qualifier)
"""
)

REFRESH_ENTITIES_SQL = (
    "WITH ents AS (" + extraction_sql.EXTRACT_ENTITIES_SQL + "), "
    + """
declared AS (SELECT family FROM column_families WHERE store = 'articles' AND family <> 'orig')
, stored AS (
    SELECT DISTINCT row_key, family, qualifier FROM cells
    WHERE store = 'articles' AND family IN (SELECT family FROM declared)
)
, wanted AS (
    SELECT DISTINCT row_key, label AS family, mention AS qualifier FROM ents
    WHERE label IN (SELECT family FROM declared)
)
SELECT *, 'removed' AS change FROM (SELECT * FROM stored EXCEPT SELECT * FROM wanted)
UNION ALL
SELECT *, 'added' AS change FROM (SELECT * FROM wanted EXCEPT SELECT * FROM stored)
"""
)

DOCUMENTS_TO_ENRICH_SQL = """
WITH texts AS (
    SELECT row_key, version, value FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_key ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS r
        FROM cells WHERE store = 'articles' AND family = 'orig' AND qualifier = 'cleaned_text'
    ) WHERE r = 1 AND value IS NOT NULL
), enriched AS (
    SELECT row_key, max(version) AS last_enriched FROM cells
    WHERE store = 'articles' AND family <> 'orig' GROUP BY row_key
)
SELECT t.row_key, t.version AS text_version, e.last_enriched
FROM texts t LEFT JOIN enriched e ON e.row_key = t.row_key
WHERE e.last_enriched IS NULL OR t.version > e.last_enriched
"""

ENRICH_TABLE_WITH_MODEL_SQL = _enrich_sql(ARTICLES, extraction_sql.EXTRACT_ENTITIES_WITH_MODEL_SQL)

ENRICH_TABLE_INCREMENTAL_SQL = _enrich_sql(
    ARTICLES,
    extraction_sql.entities_sql(extraction_sql.names_sql(
        "SELECT row_key, cleaned_text FROM (" + store_sql.REQUIRE_TEXT_SQL + ") "
        "WHERE row_key IN (SELECT row_key FROM (" + DOCUMENTS_TO_ENRICH_SQL + "))"
    )),
)
