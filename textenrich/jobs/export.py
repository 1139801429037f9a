"""Export of stored documents as JSON lines for search indexes and other consumers.

Each export is a folder of its own below the export folder.  Once it is complete, the
file ``current`` is replaced by one that names it, in one step.  So readers that start
from that file see one whole export, and a stopped or repeated run is never mixed with
another.  Earlier exports stay until whoever runs the exports deletes them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.jobs import common
from textenrich.jobs import store as store_sql
from textenrich.jobs.reports import STORED_ENTITY_MAPS_SQL, entity_maps
from textenrich.operators.cells import documents_from_cells
from textenrich.schemas import ARTICLES
from textenrich.session import scratch_path
from textenrich.sources.tables import TableSpec

EXPORT_SCHEMA = "row_key string, title string, url string, cleaned_text string, entities map<string, array<string>>"


def _name_current(spark: SparkSession, folder: str, name: str) -> None:
    """Let the file ``current`` in ``folder`` hold ``name``; it is replaced in one step."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    fresh, current = hadoop.Path(f"{folder}/{name}/_name"), hadoop.Path(f"{folder}/current")
    out = fresh.getFileSystem(conf).create(fresh)
    out.write(bytearray(name, "utf-8"))
    out.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(current.getFileSystem(conf).getUri(), conf).rename(fresh, current, options)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the current export in ``folder``."""
    name = spark.read.text(f"{folder}/current").first()[0]
    return spark.read.schema(EXPORT_SCHEMA).option("lineSep", "\n").json(f"{folder}/{name}")


def export_enriched_documents(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    folder: str | None = None,
    source: TableSpec | None = None,
) -> DataFrame:
    """Export each stored document with its title, url, text and entities.

    Returns the documents as read back from the export.  Without ``folder`` it goes to
    the shared scratch folder.
    """
    folder = folder or scratch_path(spark, "export")
    cells = common.cells(spark, base, source)
    maps = entity_maps(cells, common.column_families(spark, base), store)
    docs = documents_from_cells(cells, store).join(maps, "row_key", "left")
    none = F.create_map().cast("map<string, array<string>>")
    name = f"export-{os.urandom(6).hex()}"
    docs.withColumn("entities", F.coalesce("entities", none)).write.option("ignoreNullFields", "false").json(f"{folder}/{name}")
    _name_current(spark, folder, name)
    return read_export(spark, folder)


# Reference SQL (DuckDB, tables as views under their own names).
EXPORT_ENRICHED_DOCUMENTS_SQL = (
    "SELECT d.row_key, d.title, d.url, d.cleaned_text, coalesce(m.entities, MAP {}) AS entities FROM ("
    + store_sql.DOCUMENTS_FROM_CELLS_SQL + ") d LEFT JOIN (" + STORED_ENTITY_MAPS_SQL + ") m ON m.row_key = d.row_key"
)
