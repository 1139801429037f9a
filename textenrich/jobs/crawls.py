"""Reports that connect crawls of the scrape feed with stored entities.

The entities of feed records are stored under content keys (``feed_entities``), and
a record's key follows from its fields.  So a crawl's documents are found by key, and
no text leaves the tasks that parse the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textenrich.functions.keys import content_key
from textenrich.functions.ordering import top_k_per_group
from textenrich.jobs import common
from textenrich.jobs.feed import ASSIGN_CONTENT_KEYS_SQL
from textenrich.schemas import SCRAPE_FIELDS
from textenrich.sources.feed import parse_feed
from textenrich.sources.tables import load_table


def crawl_documents(spark: SparkSession, base: str) -> DataFrame:
    """The distinct (crawl_id, row_key) of the feed's records.

    A record that a crawl delivered repeatedly is one document; one delivered in
    several crawls belongs to each.
    """
    lines = parse_feed(common.scrape_feed(spark, base).select("crawl_id", "line")).where("status = 'record'")
    return lines.select("crawl_id", content_key(*[F.col(f) for f in SCRAPE_FIELDS]).alias("row_key")).distinct()


def _crawl_entities(documents: DataFrame, entities: DataFrame) -> DataFrame:
    held = entities.select("row_key", "family", "qualifier").distinct()
    return documents.join(held, "row_key").groupBy("crawl_id", "family", "qualifier").agg(F.count("*").alias("documents"))


def entities_per_crawl(spark: SparkSession, base: str) -> DataFrame:
    """Stored entities of each crawl's documents, with the number that hold each."""
    return _crawl_entities(crawl_documents(spark, base), load_table(spark, base, "feed_entities"))


def trending_entities(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The ``k`` entities of each crawl whose share of the documents rose most since
    the crawl before.

    Only documents with stored entities count.  Crawls without any are passed over,
    and the first one has no row.
    """
    documents, entities = crawl_documents(spark, base), load_table(spark, base, "feed_entities")
    tagged = documents.join(entities.select("row_key").distinct(), "row_key", "left_semi")
    sizes = tagged.groupBy("crawl_id").agg(F.count("*").alias("size"))
    # One row for each crawl.
    order = Window.orderBy("crawl_id")
    sizes = sizes.select("*", F.lead("crawl_id").over(order).alias("next"), F.lag("crawl_id").over(order).alias("previous"))
    shares = _crawl_entities(tagged, entities).join(sizes, "crawl_id").withColumn("share", F.col("documents") / F.col("size"))
    before = shares.select(F.col("next").alias("crawl_id"), "family", "qualifier", F.col("share").alias("previous_share"))
    both = shares.where("previous is not null").join(before, ["crawl_id", "family", "qualifier"], "left").select(
        "crawl_id", "family", "qualifier", "documents", "share", F.coalesce("previous_share", F.lit(0.0)).alias("previous_share")
    )
    rising = both.withColumn("rise", F.round(F.col("share") - F.col("previous_share"), 9)).where("rise > 0")
    best = top_k_per_group(rising, ["crawl_id"], [F.desc("rise"), F.col("family"), F.col("qualifier")], k, ["family", "qualifier"])
    return best.select(
        "crawl_id", F.col("rank").cast("int").alias("rank"), "family", "qualifier", "documents", "share", "previous_share", "rise"
    )


# Reference SQL (DuckDB, tables as views under their own names).
_CRAWL_ENTITIES_SQL = """
WITH keys AS (""" + ASSIGN_CONTENT_KEYS_SQL + """)
, held AS (SELECT DISTINCT row_key, family, qualifier FROM feed_entities)
, crawl_docs AS (
    SELECT DISTINCT f.crawl_id, k.row_key FROM scrape_feed f JOIN keys k ON k.line_id = f.line_id
)
, per_crawl AS (
    SELECT d.crawl_id, h.family, h.qualifier, count(*) AS documents
    FROM crawl_docs d JOIN held h ON h.row_key = d.row_key GROUP BY ALL
)
"""

ENTITIES_PER_CRAWL_SQL = _CRAWL_ENTITIES_SQL + "SELECT * FROM per_crawl"

TRENDING_ENTITIES_SQL = _CRAWL_ENTITIES_SQL + """
, sizes AS (
    SELECT crawl_id, count(*) AS size, lag(crawl_id) OVER (ORDER BY crawl_id) AS previous
    FROM crawl_docs WHERE row_key IN (SELECT row_key FROM held) GROUP BY crawl_id
)
, shares AS (SELECT p.*, s.previous, p.documents / s.size AS share FROM per_crawl p JOIN sizes s USING (crawl_id))
, rises AS (
    SELECT a.*, coalesce(b.share, 0) AS previous_share, round(a.share - coalesce(b.share, 0), 9) AS rise
    FROM shares a LEFT JOIN shares b
      ON b.crawl_id = a.previous AND b.family = a.family AND b.qualifier = a.qualifier
    WHERE a.previous IS NOT NULL
)
SELECT * FROM (
    SELECT crawl_id, CAST(row_number() OVER (PARTITION BY crawl_id ORDER BY rise DESC, family, qualifier) AS INTEGER) AS rank,
           family, qualifier, documents, share, previous_share, rise
    FROM rises WHERE rise > 0
) WHERE rank <= 20
"""
