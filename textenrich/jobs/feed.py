"""Jobs on the raw scrape feed: parsing, validation, keys and the load job."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.html import looks_like_html
from textenrich.functions.keys import content_key, drawn_key, random_key
from textenrich.jobs import common
from textenrich.operators.cells import append_cells, cells_of
from textenrich.schemas import ARTICLES, CELL_COLUMNS, CELLS_SCHEMA, ORIG, SCRAPE_FIELDS
from textenrich.session import scratch_path
from textenrich.sources import feed as feed_ops
from textenrich.sources.tables import TableSpec, read_table, write_table


def read_scrapes(spark: SparkSession, base: str) -> DataFrame:
    """Records of the feed under the declared three-string schema."""
    return feed_ops.read_scrapes(common.scrape_feed(spark, base))


def quarantine_scrape_lines(spark: SparkSession, base: str, target: TableSpec | None = None) -> DataFrame:
    """Lines that are not records, with the reason; with ``target`` they are
    also written to their own table."""
    out = feed_ops.quarantine_scrape_lines(common.scrape_feed(spark, base))
    if target is not None:
        write_table(out, target, mode="append")
    return out


def assign_row_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each record with a new random row key.

    The keys are fixed by one random draw for the run and the line's id, so every
    later use sees the same keys, though nothing is stored.
    """
    key = drawn_key(secrets.token_hex(16), F.col("line_id"))
    return read_scrapes(spark, base).select("line_id", key.alias("row_key"), *SCRAPE_FIELDS)


def assign_content_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each record with the SHA-256 content key of its fields."""
    records = read_scrapes(spark, base)
    return records.select(
        "line_id", content_key(*[F.col(f) for f in SCRAPE_FIELDS]).alias("row_key"), *SCRAPE_FIELDS
    )


def record_cells(keyed: DataFrame, store: str, version: int) -> DataFrame:
    """One orig cell per non-null field of each keyed record."""
    long = keyed.select("row_key", *SCRAPE_FIELDS).unpivot("row_key", list(SCRAPE_FIELDS), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.lit(store).alias("store"),
        "row_key",
        F.lit(ORIG).alias("family"),
        "qualifier",
        "value",
        F.lit(version).cast("long").alias("version"),
    )


def load_scrapes(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Load job: every record gets a new random key and its fields become orig
    cells; with ``target`` the cells are appended there."""
    version = common.write_version(spark, base, version)
    out = record_cells(assign_row_keys(spark, base), store, version)
    if target is not None:
        append_cells(out, target)
    return out


def load_scrape_files(
    spark: SparkSession, path: str, version: int, store: str = ARTICLES, target: TableSpec | None = None
) -> DataFrame:
    """Load job from a folder of JSON-lines files: every record gets a new random
    key and its fields become orig cells of ``store``.

    Lines end with LF, CR LF or CR.  The cells are written once, to ``target`` or
    else to a table in the shared scratch folder, and read back from there, which
    keeps the drawn keys.  Give each load a ``version`` of its own.
    """
    if target is None:
        target = TableSpec("parquet", scratch_path(spark, "scrape-files"))
    keyed = feed_ops.read_scrape_files(spark, path).select(random_key().alias("row_key"), *SCRAPE_FIELDS)
    append_cells(record_cells(keyed, store, version), target)
    written = cells_of(read_table(spark, target, CELLS_SCHEMA), store, ORIG)
    return written.where(F.col("version") == version).select(*CELL_COLUMNS)


def load_scrapes_content_keys(
    spark: SparkSession,
    base: str,
    store: str = ARTICLES,
    version: int | None = None,
    target: TableSpec | None = None,
) -> DataFrame:
    """Load job with content keys: equal records share one key and cells
    already stored with the same value are not written again, so a rerun
    appends nothing."""
    version = common.write_version(spark, base, version)
    # The key stands for the whole record, and a digest for a stored value, so no texts are compared.
    digest = F.sha2("value", 256).alias("digest")
    records = assign_content_keys(spark, base).dropDuplicates(["row_key"])
    new = record_cells(records, store, version).select("*", digest)
    stored = cells_of(common.cells(spark, base), store, ORIG).select("row_key", "qualifier", digest)
    out = new.join(stored, ["row_key", "qualifier", "digest"], "left_anti").select(*CELL_COLUMNS)
    if target is not None:
        append_cells(out, target)
    return out


def duplicate_scrapes(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once, by identical fields."""
    parsed = feed_ops.parse_feed(common.scrape_feed(spark, base).select("line_id", "received_at", "line"))
    records = parsed.where(F.col("status") == "record").select(
        content_key(*[F.col(f) for f in SCRAPE_FIELDS]).alias("row_key"), "line_id", "received_at"
    )
    return (
        records.groupBy("row_key")
        .agg(
            F.count("*").alias("copies"),
            F.min("line_id").alias("first_line_id"),
            F.min("received_at").alias("first_received_at"),
        )
        .where(F.col("copies") >= 2)
    )


def latest_scrape_per_url(spark: SparkSession, base: str) -> DataFrame:
    """The latest record of each url (received_at, then line_id), with the
    number of records carrying that url."""
    parsed = feed_ops.parse_feed(common.scrape_feed(spark, base).select("line_id", "received_at", "line"))
    records = parsed.where((F.col("status") == "record") & F.col("url").isNotNull())
    latest = F.max(F.struct("received_at", "line_id", "title", "cleaned_text"))
    return records.groupBy("url").agg(latest.alias("_l"), F.count("*").alias("copies")).select(
        "url",
        F.col("_l.line_id").alias("line_id"),
        F.col("_l.received_at").alias("received_at"),
        F.col("_l.title").alias("title"),
        F.col("_l.cleaned_text").alias("cleaned_text"),
        "copies",
    )


def feed_volume_by_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Lines, records, blank and malformed lines, and records with text per
    crawl and site."""
    parsed = feed_ops.parse_feed(common.scrape_feed(spark, base).select("crawl_id", "site", "line"))
    status = F.col("status")
    with_text = (status == "record") & F.col("cleaned_text").isNotNull() & (F.col("cleaned_text") != "")
    return parsed.groupBy("crawl_id", "site").agg(
        F.count("*").alias("lines"),
        F.count_if(status == "record").alias("records"),
        F.count_if(status == "blank").alias("blank"),
        F.count_if(status == "malformed").alias("malformed"),
        F.count_if(with_text).alias("with_text"),
    )


def html_records_in_feed(spark: SparkSession, base: str) -> DataFrame:
    """Records whose text is a raw HTML page, to route to article extraction."""
    records = read_scrapes(spark, base)
    return records.where(looks_like_html(F.col("cleaned_text"))).select(
        "line_id", "url", F.length("cleaned_text").cast("int").alias("html_chars")
    )


# Reference SQL (DuckDB, tables as views under their own names).  A record is
# a line that is valid JSON whose value is an object; fields are read by name
# as strings, non-string values as their JSON text.
_FEED_RECORDS_SQL = """
WITH parsed AS (
    SELECT *,
           CASE WHEN trim(line, ' \t\n\r') = '' THEN 'blank'
                WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN 'record'
                ELSE 'malformed' END AS status
    FROM scrape_feed
), records AS (
    SELECT line_id, received_at,
           json_extract_string(line, '$.title') AS title,
           json_extract_string(line, '$.url') AS url,
           json_extract_string(line, '$.cleaned_text') AS cleaned_text
    FROM parsed WHERE status = 'record'
), keyed AS (
    SELECT *, sha256(
        CASE WHEN title IS NULL THEN 'N' ELSE 'S' || octet_length(encode(title)) || ':' || title END ||
        CASE WHEN url IS NULL THEN 'N' ELSE 'S' || octet_length(encode(url)) || ':' || url END ||
        CASE WHEN cleaned_text IS NULL THEN 'N'
             ELSE 'S' || octet_length(encode(cleaned_text)) || ':' || cleaned_text END) AS row_key
    FROM records
)
"""

READ_SCRAPES_SQL = _FEED_RECORDS_SQL + """
SELECT line_id, title, url, cleaned_text FROM records
"""

QUARANTINE_SCRAPE_LINES_SQL = _FEED_RECORDS_SQL + """
SELECT line_id, crawl_id, site, received_at, line, status AS reason FROM parsed WHERE status <> 'record'
"""

FEED_VOLUME_BY_CRAWL_SQL = _FEED_RECORDS_SQL + """
SELECT p.crawl_id, p.site, count(*) AS lines,
       count(*) FILTER (WHERE p.status = 'record') AS records,
       count(*) FILTER (WHERE p.status = 'blank') AS blank,
       count(*) FILTER (WHERE p.status = 'malformed') AS malformed,
       count(*) FILTER (WHERE r.cleaned_text IS NOT NULL AND r.cleaned_text <> '') AS with_text
FROM parsed p LEFT JOIN records r ON r.line_id = p.line_id
GROUP BY p.crawl_id, p.site
"""

ASSIGN_CONTENT_KEYS_SQL = _FEED_RECORDS_SQL + """
SELECT line_id, row_key, title, url, cleaned_text FROM keyed
"""

DUPLICATE_SCRAPES_SQL = _FEED_RECORDS_SQL + """
SELECT row_key, count(*) AS copies, min(line_id) AS first_line_id, min(received_at) AS first_received_at
FROM keyed GROUP BY row_key HAVING count(*) >= 2
"""

LATEST_SCRAPE_PER_URL_SQL = _FEED_RECORDS_SQL + """
SELECT url, line_id, received_at, title, cleaned_text, copies FROM (
    SELECT *, count(*) OVER (PARTITION BY url) AS copies,
           row_number() OVER (PARTITION BY url ORDER BY received_at DESC, line_id DESC) AS r
    FROM records WHERE url IS NOT NULL
) WHERE r = 1
"""

HTML_RECORDS_IN_FEED_SQL = _FEED_RECORDS_SQL + """
SELECT line_id, url, CAST(length(cleaned_text) AS INTEGER) AS html_chars
FROM records
WHERE regexp_matches(cleaned_text, '(?i)<(html|head|body|article|div|p)[>\\s]')
"""

def _record_cells_sql(keyed: str, version: str) -> str:
    """Orig cells of the non-null fields of the ``keyed`` records."""
    return f"""
SELECT 'articles' AS store, row_key, 'orig' AS family, qualifier, value, {version} AS version
FROM (UNPIVOT (SELECT * FROM {keyed}) ON title, url, cleaned_text INTO NAME qualifier VALUE value)
"""


LOAD_SCRAPES_CONTENT_KEYS_SQL = _FEED_RECORDS_SQL + """
, fields AS (SELECT row_key, title, url, cleaned_text FROM keyed)
, new_cells AS (SELECT DISTINCT * FROM (""" + _record_cells_sql("fields", "(SELECT max(version) + 1 FROM cells)") + """))
SELECT * FROM new_cells n
WHERE NOT EXISTS (SELECT 1 FROM cells c
                  WHERE c.store = n.store AND c.row_key = n.row_key AND c.family = n.family
                    AND c.qualifier = n.qualifier AND c.value = n.value)
"""
