"""Operators on the wide-column store kept in long form.

A store is a table of cells ``(store, row_key, family, qualifier, value,
version)``.  The newest version of a cell is the current one: the highest
version, then a non-null value, then the larger value.  Writes only append
cells with a rising version; reads resolve the newest cell, so updating a
store never rewrites the files a running plan is reading.

Resolving the newest cell is a grouped ``max`` over a struct, which Spark
aggregates partially on the map side; a cell re-written thousands of times
collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textenrich.functions.keys import content_key
from textenrich.functions.ordering import global_rank, newest_order
from textenrich.schemas import CELL_COLUMNS, CELL_KEY, ORIG, SCRAPE_FIELDS, TEXT_QUALIFIER
from textenrich.sources.tables import TableSpec, partition_columns, write_table


def cells_of(cells: DataFrame, store: str | None = None, family: str | None = None) -> DataFrame:
    """Cells of one store and, optionally, one family (filters reach the scan)."""
    if store is not None:
        cells = cells.where(F.col("store") == F.lit(store))
    if family is not None:
        cells = cells.where(F.col("family") == F.lit(family))
    return cells


def newest_cells(cells: DataFrame) -> DataFrame:
    """The newest cell of every (store, row_key, family, qualifier)."""
    return (
        cells.groupBy(*CELL_KEY)
        .agg(F.max(newest_order()).alias("_n"))
        .select(*CELL_KEY, F.col("_n.value").alias("value"), F.col("_n.version").alias("version"))
    )


def scan_family(cells: DataFrame, store: str, family: str) -> DataFrame:
    """The newest cell of each (row_key, qualifier) in one family of a store."""
    return newest_cells(cells_of(cells, store, family)).select(*CELL_COLUMNS)


def _newest_field(qualifier: str):
    return F.max(F.when(F.col("qualifier") == F.lit(qualifier), newest_order()))


def documents_from_cells(cells: DataFrame, store: str) -> DataFrame:
    """One row per row_key with an ``orig`` cell: its newest title, url and
    cleaned_text values, null when missing."""
    # A row_key whose only orig cells have other qualifiers still gives a row.
    return _newest_fields(cells_of(cells, store, ORIG), SCRAPE_FIELDS)


def document_fields(cells: DataFrame, store: str, *fields: str) -> DataFrame:
    """The newest values of some document fields, for row keys that have any of them.

    The filter on the fields reaches the scan, so a report on urls needn't read texts.
    """
    return _newest_fields(cells_of(cells, store, ORIG).where(F.col("qualifier").isin(*fields)), fields)


def _newest_fields(cells: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    grouped = cells.groupBy("row_key").agg(*[_newest_field(q).alias(q) for q in fields])
    return grouped.select("row_key", *[F.col(f"{q}.value").alias(q) for q in fields])


def require_text(docs: DataFrame, text_col: str = TEXT_QUALIFIER) -> DataFrame:
    """Keep documents that have a text; empty and blank text pass."""
    return docs.where(F.col(text_col).isNotNull())


def rows_without_text(cells: DataFrame, store: str) -> DataFrame:
    """Row keys of a store whose newest text cell is missing or null, and
    whether they have any ``orig`` cell at all."""
    is_orig = F.col("family") == F.lit(ORIG)
    text_cell = F.when(is_orig & (F.col("qualifier") == F.lit(TEXT_QUALIFIER)), newest_order())
    return (
        cells_of(cells, store)
        .groupBy("row_key")
        .agg(F.max(text_cell).alias("_t"), F.max(is_orig).alias("has_orig"))
        .where(F.col("_t").isNull() | F.col("_t.value").isNull())
        .select(F.lit(store).alias("store"), "row_key", "has_orig")
    )


def declared_families(column_families: DataFrame, store: str) -> DataFrame:
    """Families declared for a store."""
    return column_families.where(F.col("store") == F.lit(store)).select("family").distinct()


def entity_cells_of_store(cells: DataFrame, column_families: DataFrame, store: str) -> DataFrame:
    """Distinct entity cells ``(row_key, family, qualifier, version)`` of a
    store: cells in declared families other than ``orig``; version is the
    highest version behind each, values are ignored."""
    families = declared_families(column_families, store).where(F.col("family") != F.lit(ORIG))
    return (
        cells_of(cells, store)
        .where(F.col("family") != F.lit(ORIG))
        .join(families, "family", "left_semi")
        .groupBy("row_key", "family", "qualifier")
        .agg(F.max("version").alias("version"))
    )


def entity_changes(cells: DataFrame, column_families: DataFrame, found: DataFrame, store: str) -> DataFrame:
    """What separates a store's entity cells from ``found`` (row_key, label, mention).

    Returns (row_key, family, qualifier, change): ``added`` for found entities of
    declared families that the store lacks, ``removed`` for stored ones not found.
    """
    families = declared_families(column_families, store).where(F.col("family") != F.lit(ORIG))
    stored = cells_of(cells, store).where(F.col("family") != F.lit(ORIG)).select(
        "row_key", "family", "qualifier", F.lit(1).alias("stored"), F.lit(0).alias("found")
    )
    wanted = found.select("row_key", F.col("label").alias("family"), F.col("mention").alias("qualifier"), F.lit(0), F.lit(1))
    both = stored.union(wanted).join(families, "family", "left_semi").groupBy("row_key", "family", "qualifier")
    return both.agg(F.max("stored").alias("stored"), F.max("found").alias("found")).where("stored <> found").select(
        "row_key", "family", "qualifier", F.when(F.col("found") == 1, "added").otherwise("removed").alias("change")
    )


def apply_entity_changes(cells: DataFrame, changes: DataFrame, store: str, version: int) -> DataFrame:
    """All cells after ``changes`` to the entity cells of one store.

    Every version of a removed cell goes.  Only entity cells are compared with the
    changes; document fields and other stores pass through without a shuffle.
    """
    entity = (F.col("store") == F.lit(store)) & (F.col("family") != F.lit(ORIG))
    removed = changes.where("change = 'removed'").select("row_key", "family", "qualifier")
    left = cells.where(entity).join(removed, ["row_key", "family", "qualifier"], "left_anti").select(*CELL_COLUMNS)
    added = changes.where("change = 'added'").select(
        F.lit(store), "row_key", "family", "qualifier", F.lit(""), F.lit(version).cast("long")
    )
    return cells.where(~entity).select(*CELL_COLUMNS).union(left).union(added)


def content_keys(cells: DataFrame, store: str) -> DataFrame:
    """(row_key, content_key) of the store's documents with a title, url or text.

    The content key comes from the newest of the three fields, so documents that
    repeated loads stored under different keys share it.
    """
    docs = documents_from_cells(cells, store).where(F.coalesce(*SCRAPE_FIELDS).isNotNull())
    return docs.select("row_key", content_key(*[F.col(f) for f in SCRAPE_FIELDS]).alias("content_key"))


def move_cells(cells: DataFrame, keys: DataFrame, store: str) -> DataFrame:
    """The distinct cells of a store under their content keys; rows without one
    keep their key."""
    moved = cells_of(cells, store).join(keys, "row_key", "left")
    return moved.withColumn("row_key", F.coalesce("content_key", "row_key")).select(*CELL_COLUMNS).distinct()


def keep_declared_families(cells: DataFrame, column_families: DataFrame) -> DataFrame:
    """Keep cells whose (store, family) is declared, compared exactly."""
    declared = column_families.select("store", "family").distinct()
    return cells.join(declared, ["store", "family"], "left_semi").select(*CELL_COLUMNS)


def upsert_cells(cells: DataFrame, batch: DataFrame, store: str | None = None) -> DataFrame:
    """The rows of ``batch`` to append: each distinct row, unless the newest
    stored cell at its coordinates already has the same value (null equals
    only null).  Nothing is deleted or changed."""
    batch = batch.select(*CELL_COLUMNS).distinct()
    # Other families, and with them the stored texts, stay out of the comparison.
    # Families are few; a shuffle by family would put all texts into one task.
    families = batch.select(F.col("family").alias("_family")).distinct()
    same = cells_of(cells, store).join(F.broadcast(families), F.col("family") == F.col("_family"), "left_semi")
    current = newest_cells(same).select(
        *CELL_KEY, F.col("value").alias("_cur"), F.lit(True).alias("_has")
    )
    joined = batch.join(current, list(CELL_KEY), "left")
    return joined.where(F.col("_has").isNull() | ~F.col("value").eqNullSafe(F.col("_cur"))).select(
        *CELL_COLUMNS
    )


def compact_cells(cells: DataFrame, column_families: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Keep each cell's newest ``max_versions`` distinct versions, one cell per
    version; cells of undeclared (store, family) are dropped.

    Versions are ranked first within (cell, salt) buckets and then per cell,
    so one cell with a huge history is spread over ``salt_buckets`` tasks.
    """
    limits = column_families.select("store", "family", "max_versions").distinct()
    declared = cells.join(limits, ["store", "family"], "inner")
    key = list(CELL_KEY)
    versions = declared.groupBy(*key, "version", "max_versions").agg(
        F.max(F.struct(F.col("value").isNotNull().alias("has_value"), "value")).alias("_newest")
    )
    salted = versions.withColumn("_salt", F.pmod(F.xxhash64("version"), F.lit(salt_buckets)))
    w_bucket = Window.partitionBy(*key, "_salt").orderBy(F.col("version").desc())
    firsts = (
        salted.withColumn("_vr", F.row_number().over(w_bucket))
        .where(F.col("_vr") <= F.col("max_versions"))
        .withColumn("value", F.col("_newest.value"))
    )
    w_cell = Window.partitionBy(*key).orderBy(F.col("version").desc())
    return (
        firsts.withColumn("_r", F.row_number().over(w_cell))
        .where(F.col("_r") <= F.col("max_versions"))
        .select(*CELL_COLUMNS)
    )


def cell_history(
    spark: SparkSession, cells: DataFrame, store: str, row_key: str, family: str, qualifier: str
) -> DataFrame:
    """Every distinct (version, value) of one cell, ranked newest first."""
    versions = (
        cells_of(cells, store, family)
        .where((F.col("row_key") == F.lit(row_key)) & (F.col("qualifier") == F.lit(qualifier)))
        .select("version", "value")
        .distinct()
    )
    order = [F.col("version").desc(), F.col("value").isNotNull().desc(), F.col("value").desc()]
    return global_rank(spark, versions, order, "rank").select(
        F.col("rank").cast("int").alias("rank"), "version", "value"
    )


def store_documents(
    docs: DataFrame, store: str, version: int, key_col: str = "row_key", family: str = ORIG
) -> DataFrame:
    """One cell per non-null non-key value of a document table: qualifier the
    column name and value the column as text."""
    fields = [c for c in docs.columns if c != key_col]
    as_text = docs.select(
        F.col(key_col).cast("string").alias("row_key"), *[F.col(c).cast("string").alias(c) for c in fields]
    )
    long = as_text.unpivot("row_key", fields, "qualifier", "value").where(F.col("value").isNotNull())
    return long.select(
        F.lit(store).alias("store"),
        "row_key",
        F.lit(family).alias("family"),
        "qualifier",
        "value",
        F.lit(version).cast("long").alias("version"),
    )


def next_version(cells: DataFrame) -> int:
    """One above the highest version in ``cells`` (1 for an empty store).

    This scans the ``version`` column alone.
    """
    top = cells.agg(F.max("version").alias("v")).collect()[0]["v"]
    return 1 if top is None else int(top) + 1


def append_cells(cells: DataFrame, target: TableSpec) -> None:
    """Append cells to a store table.

    A new table is partitioned by family.  An existing one keeps its layout:
    readers would see only one part of a folder that mixes two layouts.
    """
    layout = partition_columns(cells.sparkSession, target)
    write_table(cells.select(*CELL_COLUMNS), target, mode="append", partition_by=("family",) if layout is None else layout)
