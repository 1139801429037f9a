"""Reading and writing stores in Spark's own formats or the catalog.

A store is read from one place and written to another, each chosen on its
own: a Parquet, ORC or JSON folder, or a catalog table.  Cell tables are
written partitioned by ``family`` so that scanning one family prunes the rest.

A catalog table that jobs rewrite as a whole is *published*: its name is a view of
the table that holds its rows.  A rewrite fills a new table and then points the view
at it, in one statement, so readers see either all old rows or all new ones, and a
run that stops earlier changes nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FILE_FORMATS = ("parquet", "orc", "json")
FORMATS = FILE_FORMATS + ("table",)

# Property of a published view: the ending of the table that it shows.  Spark hides
# values that look like secrets, such as a name with "token" in it, so the whole name
# could not be read back.
_SHOWN = "textenrich.ending"


@dataclass(frozen=True)
class TableSpec:
    """Where a table lives: ``fmt`` is one of ``FORMATS``.

    ``location`` is a folder for file formats and a table name for ``table``.
    """

    fmt: str
    location: str
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.fmt not in FORMATS:
            raise ValueError(f"unknown store format {self.fmt!r}; expected one of {FORMATS}")


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_table(spark: SparkSession, spec: TableSpec, schema=None) -> DataFrame:
    """Read a table from its format and location.

    Give the ``schema`` of a partitioned folder: partition values are read as text
    only if it says so, and would lose leading zeros as numbers.
    """
    if spec.fmt == "table":
        return spark.table(spec.location)
    reader = spark.read.format(spec.fmt).options(**spec.options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(spec.location)


def shown_table(spark: SparkSession, name: str) -> str:
    """The table that a published name shows; any other name stands for itself."""
    if not spark.catalog.tableExists(name) or spark.catalog.getTable(name).tableType != "VIEW":
        return name
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    return f"{name}_{properties[_SHOWN]}" if _SHOWN in properties else name


def publish_table(
    df: DataFrame, name: str, partition_by: tuple[str, ...] = (), bucket_by: tuple[str, int] | None = None
) -> str | None:
    """Make ``df`` the rows of the published table ``name``.

    ``bucket_by`` names a column and a number of buckets; grouping and joining by that
    column then needs no shuffle.

    ``df`` may read the table itself.  Returns the table with the former rows, if
    any; running readers may still need it, so the caller decides when to drop it.
    A plain table of that name is renamed and becomes published, for which it has
    no name for a moment; later calls leave no such gap.
    """
    spark = df.sparkSession
    ending = os.urandom(4).hex()
    fresh = f"{name}_{ending}"
    location = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), fresh)
    if bucket_by:
        # One file for each bucket of a partition.
        column, buckets = bucket_by
        df = df.repartition(buckets, column)
    write_table(df, TableSpec("table", fresh, {"path": location}), "errorifexists", partition_by, bucket_by)
    former = shown_table(spark, name) if spark.catalog.tableExists(name) else None
    if former == name:
        former = f"{fresh}_replaced"
        spark.sql(f"ALTER TABLE {name} RENAME TO {former}")
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_SHOWN}' = '{ending}') AS SELECT {columns} FROM {fresh}")
    return former


def partition_columns(spark: SparkSession, spec: TableSpec) -> tuple[str, ...] | None:
    """Partition columns of a stored table, or None if nothing is stored yet."""
    if spec.fmt == "table":
        if not spark.catalog.tableExists(spec.location):
            return None
        return tuple(c.name for c in spark.catalog.listColumns(shown_table(spark, spec.location)) if c.isPartition)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(spec.location)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    columns: list[str] = []
    while True:
        inside = [s.getPath() for s in files.listStatus(folder) if not s.getPath().getName().startswith(("_", "."))]
        if not inside:
            return tuple(columns) or None
        name, equals, _ = inside[0].getName().partition("=")
        if not equals:
            return tuple(columns)
        columns.append(name)
        folder = inside[0]


def write_table(
    df: DataFrame,
    spec: TableSpec,
    mode: str = "append",
    partition_by: tuple[str, ...] = (),
    bucket_by: tuple[str, int] | None = None,
) -> None:
    """Write a table to its format and location, appending by default.

    Only catalog tables can have buckets.  An existing catalog table keeps its own
    partitions and buckets.
    """
    if spec.fmt == "table" and mode == "append" and df.sparkSession.catalog.tableExists(spec.location):
        name = shown_table(df.sparkSession, spec.location)
        # Columns are inserted by position.
        df.select(*df.sparkSession.table(name).columns).write.insertInto(name)
        return
    writer = df.write.mode(mode).options(**spec.options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[1], bucket_by[0]).sortBy(bucket_by[0])
    if spec.fmt == "table":
        writer.format("parquet").saveAsTable(spec.location)
    else:
        writer.format(spec.fmt).save(spec.location)
