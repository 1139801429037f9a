"""Jobs on the cell store: scans, projections, compaction, history, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.jobs import common
from textenrich.operators import cells as ops
from textenrich.schemas import ARTICLES, CELL_COLUMNS, CELLS_SCHEMA, ORIG, TEXT_QUALIFIER
from textenrich.session import kept, scratch_path
from textenrich.sources.tables import TableSpec, load_table, publish_table, read_table, write_table


def scan_family(
    spark: SparkSession, base: str, store: str = ARTICLES, family: str = ORIG, source: TableSpec | None = None
) -> DataFrame:
    """The newest cell of each (row_key, qualifier) of one family."""
    return ops.scan_family(common.cells(spark, base, source), store, family)


def documents_from_cells(
    spark: SparkSession, base: str, store: str = ARTICLES, source: TableSpec | None = None
) -> DataFrame:
    """One document row per row_key from its newest orig cells."""
    return ops.documents_from_cells(common.cells(spark, base, source), store)


def require_text(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Stored documents that have a text cell."""
    return common.text_documents(spark, base, store)


def rows_without_text(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Row keys the enrich job skips for lack of a text cell."""
    return ops.rows_without_text(common.cells(spark, base), store)


def compact_cells(spark: SparkSession, base: str, target: TableSpec | None = None) -> DataFrame:
    """The cells a compaction keeps; with ``target`` they are also written
    there (see ``replace_store`` for switching readers over atomically)."""
    kept = ops.compact_cells(common.cells(spark, base), common.column_families(spark, base))
    if target is not None:
        write_table(kept, target, mode="errorifexists", partition_by=("family",))
    return kept


def replace_store(spark: SparkSession, table: str, cells: DataFrame, buckets: int | None = None) -> str | None:
    """Make ``cells`` the rows of a published store table (see ``publish_table``).

    With ``buckets`` the table is bucketed by ``row_key``, so scans that resolve the
    newest cells of documents, and everything grouped by document after them, move no
    text between tasks.  Choose as many buckets as make some 128 MB each.  Returns the
    table that keeps the former cells.
    """
    return publish_table(cells.select(*CELL_COLUMNS), table, ("family",), buckets and ("row_key", buckets))


def migrate_to_content_keys(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    source: TableSpec | None = None,
    target: TableSpec | None = None,
    keys_target: TableSpec | None = None,
) -> DataFrame:
    """Cells of a store under content keys instead of random ones.

    Documents that repeated loads stored more than once become one, which holds the
    cells of all.  With ``target`` the moved cells are written to that new table,
    and with ``keys_target`` the old and new keys to another, so that other systems
    can follow; the store itself is only read.
    """
    cells = common.cells(spark, base, source)
    keys = ops.content_keys(cells, store)
    if keys_target is not None:
        keys = kept(keys)
        write_table(keys, keys_target, mode="errorifexists")
    moved = ops.move_cells(cells, keys, store)
    if target is None:
        return moved
    write_table(moved, target, mode="errorifexists", partition_by=("family",))
    return read_table(spark, target, CELLS_SCHEMA).select(*CELL_COLUMNS)


def _most_versioned_cell(cells: DataFrame, store: str, family: str, qualifier: str) -> str | None:
    top = (
        ops.cells_of(cells, store, family)
        .where(F.col("qualifier") == F.lit(qualifier))
        .groupBy("row_key")
        .agg(F.countDistinct("version").alias("n"))
        .orderBy(F.col("n").desc(), F.col("row_key"))
        .limit(1)
        .collect()
    )
    return top[0]["row_key"] if top else None


def cell_history(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    row_key: str | None = None,
    family: str = ORIG,
    qualifier: str = TEXT_QUALIFIER,
) -> DataFrame:
    """Version history of one cell, newest first.  Without ``row_key`` the
    cell with the most versions is shown."""
    cells = common.cells(spark, base)
    if row_key is None:
        row_key = _most_versioned_cell(cells, store, family, qualifier) or ""
    return ops.cell_history(spark, cells, store, row_key, family, qualifier)


def copy_table(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    target: TableSpec | None = None,
    source: TableSpec | None = None,
) -> DataFrame:
    """Copy one store's cells to another format or catalog table and read them
    back from there.  The source is never overwritten: the write fails if the
    target exists.  Without ``target`` an ORC folder under the checkpoint
    folder is used."""
    if target is None:
        target = TableSpec("orc", scratch_path(spark, "copy"))
    rows = ops.cells_of(common.cells(spark, base, source), store).select(*CELL_COLUMNS)
    write_table(rows, target, mode="errorifexists", partition_by=("family",))
    return read_table(spark, target, CELLS_SCHEMA).select(*CELL_COLUMNS)


def store_documents(
    spark: SparkSession, base: str, store: str = "docs", version: int | None = None, target: TableSpec | None = None
) -> DataFrame:
    """Store each non-key column of the ``documents`` table as an orig cell
    under ``doc_id``; with ``target`` the cells are appended there."""
    version = common.write_version(spark, base, version)
    docs = load_table(spark, base, "documents").select("doc_id", "text", "lang", "source", "n_chars")
    out = ops.store_documents(docs, store, version, key_col="doc_id")
    if target is not None:
        ops.append_cells(out, target)
    return out


# Reference SQL (DuckDB, tables as views under their own names) for the
# default store 'articles' and family 'orig'.  The newest cell is the highest
# version, then a non-null value, then the larger value.
_NEWEST_ORIG_SQL = """
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_key, qualifier ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS r
        FROM cells WHERE store = 'articles' AND family = 'orig'
    ) WHERE r = 1
)
"""

SCAN_FAMILY_SQL = _NEWEST_ORIG_SQL + """
SELECT store, row_key, family, qualifier, value, version FROM newest
"""

DOCUMENTS_FROM_CELLS_SQL = _NEWEST_ORIG_SQL + """
SELECT k.row_key, t.value AS title, u.value AS url, x.value AS cleaned_text
FROM (SELECT DISTINCT row_key FROM newest) k
LEFT JOIN newest t ON t.row_key = k.row_key AND t.qualifier = 'title'
LEFT JOIN newest u ON u.row_key = k.row_key AND u.qualifier = 'url'
LEFT JOIN newest x ON x.row_key = k.row_key AND x.qualifier = 'cleaned_text'
"""

REQUIRE_TEXT_SQL = "SELECT * FROM (" + DOCUMENTS_FROM_CELLS_SQL + ") WHERE cleaned_text IS NOT NULL"

ROWS_WITHOUT_TEXT_SQL = _NEWEST_ORIG_SQL + """
SELECT 'articles' AS store, k.row_key, bool_or(k.family = 'orig') AS has_orig
FROM cells k
WHERE k.store = 'articles'
  AND NOT EXISTS (SELECT 1 FROM newest n
                  WHERE n.row_key = k.row_key AND n.qualifier = 'cleaned_text' AND n.value IS NOT NULL)
GROUP BY k.row_key
"""

COMPACT_CELLS_SQL = """
WITH declared AS (
    SELECT c.*, f.max_versions
    FROM cells c JOIN (SELECT DISTINCT store, family, max_versions FROM column_families) f
      ON c.store = f.store AND c.family = f.family
), one_per_version AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY store, row_key, family, qualifier, version
            ORDER BY (value IS NOT NULL) DESC, value DESC) AS r
        FROM declared
    ) WHERE r = 1
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY store, row_key, family, qualifier ORDER BY version DESC) AS vr
    FROM one_per_version
)
SELECT store, row_key, family, qualifier, value, version FROM ranked WHERE vr <= max_versions
"""

STORE_DOCUMENTS_SQL = """
SELECT 'docs' AS store, row_key, 'orig' AS family, qualifier, value, (SELECT max(version) + 1 FROM cells) AS version
FROM (
    UNPIVOT (SELECT CAST(doc_id AS VARCHAR) AS row_key, text, lang, source, CAST(n_chars AS VARCHAR) AS n_chars
             FROM documents)
    ON text, lang, source, n_chars INTO NAME qualifier VALUE value
)
"""

MIGRATE_TO_CONTENT_KEYS_SQL = """
WITH keyed AS (
    SELECT row_key, sha256(
        CASE WHEN title IS NULL THEN 'N' ELSE 'S' || octet_length(encode(title)) || ':' || title END ||
        CASE WHEN url IS NULL THEN 'N' ELSE 'S' || octet_length(encode(url)) || ':' || url END ||
        CASE WHEN cleaned_text IS NULL THEN 'N'
             ELSE 'S' || octet_length(encode(cleaned_text)) || ':' || cleaned_text END) AS new_key
    FROM (""" + DOCUMENTS_FROM_CELLS_SQL + """)
    WHERE title IS NOT NULL OR url IS NOT NULL OR cleaned_text IS NOT NULL
)
SELECT DISTINCT c.store, coalesce(k.new_key, c.row_key) AS row_key, c.family, c.qualifier, c.value, c.version
FROM cells c LEFT JOIN keyed k ON k.row_key = c.row_key
WHERE c.store = 'articles'
"""

COPY_TABLE_SQL = """
SELECT store, row_key, family, qualifier, value, version FROM cells WHERE store = 'articles'
"""

# The default cell is the orig:cleaned_text cell with the most versions (then
# row_key ascending).
CELL_HISTORY_SQL = """
WITH c AS (SELECT * FROM cells WHERE store = 'articles' AND family = 'orig' AND qualifier = 'cleaned_text')
, top AS (SELECT row_key FROM c GROUP BY row_key ORDER BY count(DISTINCT version) DESC, row_key LIMIT 1)
, v AS (SELECT DISTINCT version, value FROM c WHERE row_key = (SELECT row_key FROM top))
SELECT CAST(row_number() OVER (ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS INTEGER) AS rank,
       version, value
FROM v
"""
