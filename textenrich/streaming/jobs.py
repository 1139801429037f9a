"""Structured Streaming versions of the load, extraction and enrich jobs.

Each job reads a table as a stream of appended files, keeps its progress in a
checkpoint folder and appends to a sink table.  Files may arrive in any order.

No batch reads what earlier ones wrote.  A batch replayed after a failure, or
a record delivered again later, can leave repeated rows in the sink, and each
sink has a reader that resolves them: ``feed_volume``, ``loaded_cells``, or
``distinct()`` where repeats are equal in every column.  A sink belongs to one
checkpoint folder.

The ``(spark, base)`` functions run a job over a whole table to the end of
its input, in a fresh folder under the shared checkpoint folder, and return
the resolved sink contents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textenrich.functions.keys import content_key
from textenrich.jobs import common
from textenrich.jobs import extraction as extraction_sql
from textenrich.jobs import feed as feed_sql
from textenrich.operators.cells import declared_families
from textenrich.plans.extract import extract_entities
from textenrich.schemas import ARTICLES, CELL_COLUMNS, CELLS_SCHEMA, ORIG, SCRAPE_FIELDS, TEXT_QUALIFIER
from textenrich.session import scratch_path
from textenrich.sources.feed import parse_feed
from textenrich.sources.tables import load_table

WINDOW = "1 hour"
# Files of this size together make one micro-batch.
BATCH_BYTES = 1 << 30
VOLUME_SCHEMA = "window_start timestamp, site string, lines bigint, records bigint, batch_id bigint"


def as_glob(path: str) -> str:
    """``path`` as a glob pattern that matches only itself.

    Spark's file stream source requires a folder unless its path is a glob,
    so a table stored as a single file is passed as a pattern instead; a
    folder of appended files is matched the same way.
    """
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def stream_table(spark: SparkSession, path: str, schema, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read the Parquet files at ``path`` (one file or a folder that files are
    appended to) as a stream, files of ``max_bytes`` together per micro-batch.

    The cost of a batch hardly depends on its files, so many small ones share it.
    """
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(as_glob(path))


def _stream_of(spark: SparkSession, base: str, name: str) -> DataFrame:
    schema = load_table(spark, base, name).schema
    return stream_table(spark, f"{base.rstrip('/')}/{name}.parquet", schema)


# ---------------------------------------------------------------- feed volume


def volume_batch(batch: DataFrame, batch_id: int, sink: str) -> None:
    """Append the lines and records that one micro-batch holds of each hour
    of arrival and site."""
    parsed = parse_feed(batch.select("site", "received_at", "line"))
    counts = parsed.groupBy(F.window("received_at", WINDOW)["start"].alias("window_start"), "site").agg(
        F.count("*").alias("lines"), F.count_if(F.col("status") == "record").alias("records")
    )
    counts.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)


def feed_volume(counts: DataFrame) -> DataFrame:
    """Lines and records per hour and site from the counts of all batches.

    A late line adds to its own hour.  A replayed batch counts once.
    """
    once = counts.dropDuplicates(["batch_id", "window_start", "site"])
    return once.groupBy("window_start", "site").agg(F.sum("lines").alias("lines"), F.sum("records").alias("records"))


def start_feed_volume(feed: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start counting a feed stream; read the sink with ``feed_volume``."""
    return (
        feed.writeStream.foreachBatch(lambda df, batch_id: volume_batch(df, batch_id, sink))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stream_feed_volume(spark: SparkSession, base: str) -> DataFrame:
    """Run the feed monitor over the whole feed and return every hour."""
    sink, ckpt = scratch_path(spark, "feed-volume"), scratch_path(spark, "feed-volume-ckpt")
    query = start_feed_volume(_stream_of(spark, base, "scrape_feed"), sink, ckpt)
    query.processAllAvailable()
    query.stop()
    return feed_volume(_read_sink(spark, sink, VOLUME_SCHEMA))


# -------------------------------------------------------------- record sinks


def _read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """What a stream has written; nothing if it has written no batch yet."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _first_records(batch: DataFrame) -> DataFrame:
    """Distinct records of a feed batch with their content key and the
    arrival of their earliest line."""
    parsed = parse_feed(batch.select("line_id", "received_at", "line")).where(F.col("status") == "record")
    keyed = parsed.select(
        content_key(*[F.col(f) for f in SCRAPE_FIELDS]).alias("row_key"), "received_at", "line_id", *SCRAPE_FIELDS
    )
    first = F.min(F.struct("received_at", "line_id", *SCRAPE_FIELDS))
    return keyed.groupBy("row_key").agg(first.alias("_f")).select("row_key", "_f.*")


def load_batch(batch: DataFrame, sink: str, store: str) -> None:
    """One micro-batch of the streaming load."""
    records = _first_records(batch)
    long = records.select(
        "row_key",
        F.unix_millis("received_at").alias("version"),
        *SCRAPE_FIELDS,
    ).unpivot(["row_key", "version"], list(SCRAPE_FIELDS), "qualifier", "value")
    cells = long.where(F.col("value").isNotNull()).select(
        F.lit(store).alias("store"), "row_key", F.lit(ORIG).alias("family"), "qualifier", "value", "version"
    )
    cells.write.mode("append").parquet(sink)


def loaded_cells(cells: DataFrame) -> DataFrame:
    """One cell per field of each record, at the version of its earliest line."""
    key = ["store", "row_key", "family", "qualifier"]
    # Content keys: every copy of a cell has the same value.
    first = cells.groupBy(*key).agg(F.any_value("value").alias("value"), F.min("version").alias("version"))
    return first.select(*CELL_COLUMNS)


def start_load_scrapes(feed: DataFrame, sink: str, checkpoint: str, store: str = ARTICLES) -> StreamingQuery:
    """Start the streaming load of a feed stream into orig cells at ``sink``;
    read them with ``loaded_cells``."""
    return (
        feed.writeStream.foreachBatch(lambda df, _id: load_batch(df, sink, store))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stream_load_scrapes(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Streaming load of the feed into orig cells with content keys."""
    sink, ckpt = scratch_path(spark, "stream-load"), scratch_path(spark, "stream-load-ckpt")
    query = start_load_scrapes(_stream_of(spark, base, "scrape_feed"), sink, ckpt, store)
    query.processAllAvailable()
    query.stop()
    return loaded_cells(_read_sink(spark, sink, CELLS_SCHEMA))


def feed_entities_batch(batch: DataFrame, gazetteer: DataFrame, sink: str) -> None:
    """One micro-batch of streaming extraction from the raw feed."""
    records = _first_records(batch).where(F.col(TEXT_QUALIFIER).isNotNull()).select("row_key", TEXT_QUALIFIER)
    extract_entities(records, gazetteer).write.mode("append").parquet(sink)


def start_extract_feed_entities(feed: DataFrame, gazetteer: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Start streaming entity extraction from a feed stream into ``sink``."""
    return (
        feed.writeStream.foreachBatch(lambda df, _id: feed_entities_batch(df, gazetteer, sink))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stream_extract_feed_entities(spark: SparkSession, base: str) -> DataFrame:
    """Streaming entity extraction from the raw feed, keyed by content key."""
    sink, ckpt = scratch_path(spark, "stream-feed-entities"), scratch_path(spark, "stream-feed-entities-ckpt")
    query = start_extract_feed_entities(_stream_of(spark, base, "scrape_feed"), common.gazetteer(spark, base), sink, ckpt)
    query.processAllAvailable()
    query.stop()
    schema = "row_key string, label string, mention string, first_pos int"
    return _read_sink(spark, sink, schema).distinct()


def enrich_batch(batch: DataFrame, gazetteer: DataFrame, column_families: DataFrame, sink: str, store: str) -> None:
    """One micro-batch of streaming enrichment: every appended text cell is
    analysed as one document, and its entities in declared families are
    written at the cell's version plus one."""
    texts = (
        batch.where(
            (F.col("store") == F.lit(store))
            & (F.col("family") == F.lit(ORIG))
            & (F.col("qualifier") == F.lit(TEXT_QUALIFIER))
            & F.col("value").isNotNull()
        )
        # Every token carries its document's key, so a digest stands for the text there.
        .select(F.struct("row_key", "version", F.sha2("value", 256).alias("digest")).alias("doc"), F.col("value").alias(TEXT_QUALIFIER))
        .groupBy("doc")
        .agg(F.any_value(TEXT_QUALIFIER).alias(TEXT_QUALIFIER))
    )
    found = extract_entities(texts, gazetteer, key="doc")
    families = declared_families(column_families, store)
    declared = found.join(families, found["label"] == families["family"], "left_semi")
    cells = declared.select(
        F.lit(store).alias("store"),
        F.col("doc.row_key").alias("row_key"),
        F.col("label").alias("family"),
        F.col("mention").alias("qualifier"),
        F.lit("").alias("value"),
        (F.col("doc.version") + 1).alias("version"),
    ).distinct()
    cells.write.mode("append").parquet(sink)


def start_enrich_table(
    cells: DataFrame, gazetteer: DataFrame, column_families: DataFrame, sink: str, checkpoint: str, store: str = ARTICLES
) -> StreamingQuery:
    """Start streaming enrichment of a stream of appended cells."""
    return (
        cells.writeStream.foreachBatch(lambda df, _id: enrich_batch(df, gazetteer, column_families, sink, store))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def stream_enrich_table(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Streaming enrichment of appended text cells."""
    sink, ckpt = scratch_path(spark, "stream-enrich"), scratch_path(spark, "stream-enrich-ckpt")
    query = start_enrich_table(
        _stream_of(spark, base, "cells"), common.gazetteer(spark, base), common.column_families(spark, base),
        sink, ckpt, store,
    )
    query.processAllAvailable()
    query.stop()
    return _read_sink(spark, sink, CELLS_SCHEMA).distinct()


# Reference SQL (DuckDB, tables as views under their own names): what each
# stream holds once it has read its whole table, written as a batch query.
STREAM_FEED_VOLUME_SQL = feed_sql._FEED_RECORDS_SQL + """
SELECT date_trunc('hour', received_at) AS window_start, site, count(*) AS lines,
       count(*) FILTER (WHERE status = 'record') AS records
FROM parsed GROUP BY date_trunc('hour', received_at), site
"""

STREAM_LOAD_SCRAPES_SQL = feed_sql._FEED_RECORDS_SQL + """
, firsts AS (
    SELECT row_key, epoch_us(received_at) // 1000 AS first_ms, title, url, cleaned_text FROM (
        SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY received_at, line_id) AS r FROM keyed
    ) WHERE r = 1
)
""" + feed_sql._record_cells_sql("firsts", "first_ms")

STREAM_EXTRACT_FEED_ENTITIES_SQL = extraction_sql.entities_sql(extraction_sql.names_sql(
    "SELECT DISTINCT row_key, cleaned_text FROM (" + feed_sql._FEED_RECORDS_SQL + " SELECT * FROM keyed) "
    "WHERE cleaned_text IS NOT NULL"
))

STREAM_ENRICH_TABLE_SQL = """
SELECT DISTINCT 'articles' AS store, split_part(row_key, '#', 1) AS row_key, label AS family, mention AS qualifier,
       '' AS value, CAST(split_part(row_key, '#', 2) AS BIGINT) + 1 AS version
FROM (""" + extraction_sql.entities_sql(extraction_sql.names_sql(
    "SELECT DISTINCT row_key || '#' || CAST(version AS VARCHAR) AS row_key, value AS cleaned_text FROM cells "
    "WHERE store = 'articles' AND family = 'orig' AND qualifier = 'cleaned_text' AND value IS NOT NULL"
)) + """)
WHERE label IN (SELECT family FROM column_families WHERE store = 'articles')
"""
