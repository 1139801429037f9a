"""Removing everything that was scraped from given sites.

A takedown request or a blocked source concerns the feed, every store and the tagger
output alike.  Feed lines are found by their site or the url of their record, and
documents by the content key of such a record or by any url they ever had.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.hosts import url_host
from textenrich.functions.keys import content_key
from textenrich.jobs.feed import ASSIGN_CONTENT_KEYS_SQL, READ_SCRAPES_SQL
from textenrich.schemas import ORIG, SCRAPE_FIELDS
from textenrich.session import kept
from textenrich.sources.feed import parse_feed
from textenrich.sources.tables import TableSpec, load_table, partition_columns, publish_table

# In the order of replacement: each is found with the help of later ones, so that a
# stopped run can be repeated.
TABLES = ("feed_entities", "tagged_tokens", "cells", "scrape_feed")


def _busiest_site(feed: DataFrame) -> list[str]:
    counts = feed.where("site is not null").groupBy(F.lower("site").alias("site")).agg(F.count("*").alias("n"))
    return [r["site"] for r in counts.orderBy(F.desc("n"), "site").limit(1).collect()]


def lines_of_sites(feed: DataFrame, hosts: Sequence[str]) -> DataFrame:
    """(line_id, row_key) of the feed's lines from the given hosts; the key is null for
    lines that aren't records."""
    lines = parse_feed(feed.select("line_id", "site", "line"))
    key = F.when(F.col("status") == "record", content_key(*[F.col(f) for f in SCRAPE_FIELDS]))
    return lines.where(_any_of(hosts, F.lower("site"), url_host(F.col("url")))).select("line_id", key.alias("row_key"))


def _any_of(hosts: Sequence[str], *found: Column) -> Column:
    test = F.lit(False)
    for host in found:
        test = test | F.coalesce(host.isin(*hosts), F.lit(False))
    return test


def remove_site(
    spark: SparkSession, base: str, hosts: Sequence[str] | None = None, tables: dict[str, str] | None = None
) -> DataFrame:
    """Report, and with ``tables`` remove, all rows that come from the given sites.

    Hosts are lower-case and compared exactly, so subdomains are other hosts; without
    any, the site with most feed lines is taken.  ``tables`` gives the published table
    behind each of ``TABLES``; they are then read instead of the folder, and replaced
    one by one, each at once and with its partitions (not its buckets).  A stopped run
    can be repeated and completes the removal.

    Returns (source, id, removed): the rows lost by each feed line or document key.
    """
    data = {name: spark.table(tables[name]) if tables else load_table(spark, base, name) for name in TABLES}
    hosts = _busiest_site(data["scrape_feed"]) if hosts is None else hosts
    lines = kept(lines_of_sites(data["scrape_feed"], hosts))
    urls = data["cells"].where((F.col("family") == ORIG) & (F.col("qualifier") == "url"))
    keys = lines.select("row_key").union(urls.where(_any_of(hosts, url_host(F.col("value")))).select("row_key"))
    keys = kept(keys.where("row_key is not null").distinct())
    gone = {name: keys for name in TABLES} | {"scrape_feed": lines.select("line_id")}

    report = None
    for name in TABLES:
        (key,) = gone[name].columns
        counts = data[name].join(gone[name], key, "left_semi").groupBy(key).agg(F.count("*").alias("removed"))
        counts = counts.select(F.lit(name).alias("source"), F.col(key).cast("string").alias("id"), "removed")
        report = counts if report is None else report.union(counts)
    if tables:
        report = kept(report)
        for name in TABLES:
            left = data[name].join(gone[name], gone[name].columns, "left_anti").select(*data[name].columns)
            publish_table(left, tables[name], partition_columns(spark, TableSpec("table", tables[name])) or ())
    return report


# Reference SQL (DuckDB, tables as views under their own names).
REMOVE_SITE_SQL = """
WITH records AS (""" + READ_SCRAPES_SQL + """)
, keyed AS (""" + ASSIGN_CONTENT_KEYS_SQL + """)
, host AS (
    SELECT lower(site) AS host FROM scrape_feed WHERE site IS NOT NULL
    GROUP BY lower(site) ORDER BY count(*) DESC, lower(site) LIMIT 1
)
, lines AS (
    SELECT f.line_id FROM scrape_feed f LEFT JOIN records r ON r.line_id = f.line_id
    WHERE lower(f.site) IN (FROM host)
       OR (strpos(r.url, '://') > 0 AND lower(regexp_extract(r.url, '^.*?://([^/?#:]*)', 1)) IN (FROM host))
)
, keys AS (
    SELECT k.row_key FROM keyed k WHERE k.line_id IN (FROM lines)
    UNION
    SELECT row_key FROM cells
    WHERE family = 'orig' AND qualifier = 'url' AND strpos(value, '://') > 0
      AND lower(regexp_extract(value, '^.*?://([^/?#:]*)', 1)) IN (FROM host)
)
SELECT 'scrape_feed' AS source, CAST(line_id AS VARCHAR) AS id, count(*) AS removed
FROM scrape_feed WHERE line_id IN (FROM lines) GROUP BY line_id
UNION ALL SELECT 'feed_entities', row_key, count(*) FROM feed_entities WHERE row_key IN (FROM keys) GROUP BY row_key
UNION ALL SELECT 'cells', row_key, count(*) FROM cells WHERE row_key IN (FROM keys) GROUP BY row_key
UNION ALL SELECT 'tagged_tokens', row_key, count(*) FROM tagged_tokens WHERE row_key IN (FROM keys) GROUP BY row_key
"""
