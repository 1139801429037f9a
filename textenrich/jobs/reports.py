"""Reports over a store's entity cells.

Entity cells of a store are the distinct (row_key, family, qualifier) of its
cells in declared families other than ``orig``; values are ignored and
qualifiers compared exactly.  Every report starts from that set, which is an
aggregation with map-side combine, so a document re-enriched thousands of
times collapses before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textenrich.functions.hosts import url_host
from textenrich.functions.ordering import top_k_per_group
from textenrich.jobs import common
from textenrich.operators.cells import cells_of, document_fields, entity_cells_of_store, keep_declared_families
from textenrich.schemas import ARTICLES, ORIG


def stored_entities(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    return entity_cells_of_store(common.cells(spark, base), common.column_families(spark, base), store)


def entity_counts_by_label(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Entity cells, documents and distinct mentions per family."""
    return stored_entities(spark, base, store).groupBy("family").agg(
        F.count("*").alias("cells"),
        F.countDistinct("row_key").alias("documents"),
        F.countDistinct("qualifier").alias("mentions"),
    )


def entity_document_frequency(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Number of documents holding each (family, qualifier)."""
    return stored_entities(spark, base, store).groupBy("family", "qualifier").agg(F.count("*").alias("documents"))


def top_mentions_per_label(spark: SparkSession, base: str, store: str = ARTICLES, k: int = 10) -> DataFrame:
    """The ``k`` qualifiers of each family held by the most documents."""
    freq = entity_document_frequency(spark, base, store)
    ranked = top_k_per_group(
        freq, ["family"], [F.col("documents").desc(), F.col("qualifier").asc()], k, salt_cols=["qualifier"]
    )
    return ranked.select("family", F.col("rank").cast("int").alias("rank"), "qualifier", "documents")


def entities_by_site(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """Documents and distinct mentions per source site and family; the site
    is the host of the document's newest url."""
    cells = common.cells(spark, base)
    sites = document_fields(cells, store, "url").select("row_key", url_host(F.col("url")).alias("site"))
    ents = stored_entities(spark, base, store)
    return (
        ents.join(sites, "row_key", "left")
        .groupBy("site", "family")
        .agg(F.countDistinct("row_key").alias("documents"), F.countDistinct("qualifier").alias("mentions"))
    )


def entity_cooccurrence(spark: SparkSession, base: str, store: str = ARTICLES, min_docs: int = 2) -> DataFrame:
    """Pairs of entities held by at least ``min_docs`` common documents.

    An entity in fewer than ``min_docs`` documents cannot be in such a pair,
    so entities are pruned by their own document count before pairing.  The
    pairing is a self-join on row_key; adaptive execution splits the join
    partition of a document with very many entities across tasks.
    """
    ents = stored_entities(spark, base, store).select("row_key", "family", "qualifier")
    frequent = (
        ents.groupBy("family", "qualifier").agg(F.count("*").alias("n")).where(F.col("n") >= min_docs).drop("n")
    )
    kept = ents.join(frequent, ["family", "qualifier"], "left_semi").select(
        "row_key", F.struct("family", "qualifier").alias("e")
    )
    a, b = kept.alias("a"), kept.alias("b")
    pairs = a.join(b, (F.col("a.row_key") == F.col("b.row_key")) & (F.col("a.e") < F.col("b.e")))
    return (
        pairs.groupBy(F.col("a.e").alias("ea"), F.col("b.e").alias("eb"))
        .agg(F.count("*").alias("documents"))
        .where(F.col("documents") >= min_docs)
        .select(
            F.col("ea.family").alias("family_a"),
            F.col("ea.qualifier").alias("mention_a"),
            F.col("eb.family").alias("family_b"),
            F.col("eb.qualifier").alias("mention_b"),
            "documents",
        )
    )


def approx_distinct_mentions(spark: SparkSession, base: str, store: str = ARTICLES, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct qualifiers per family (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    # Repeated cells and versions do not change the estimate, so they stay.
    cells = keep_declared_families(cells_of(common.cells(spark, base), store), common.column_families(spark, base))
    return cells.where(F.col("family") != F.lit(ORIG)).groupBy("family").agg(
        F.approx_count_distinct("qualifier", rsd).cast("double").alias("mentions")
    )


def approx_top_mentions(
    spark: SparkSession, base: str, store: str = ARTICLES, share: float = 0.01, sample_target: int = 400
) -> DataFrame:
    """Entities held by at least ``share`` of the documents with entity cells.

    Candidates come from a deterministic sample of documents (by row-key
    hash), large enough that an entity at the threshold is expected
    ``sample_target`` times; candidates at half the threshold in the sample
    are kept, so a qualifying entity is missed only with negligible
    probability.  Their document counts are then taken exactly over all
    documents.
    """
    ents = stored_entities(spark, base, store).select("row_key", "family", "qualifier")
    total_docs = ents.select("row_key").distinct().count()
    if total_docs == 0:
        return ents.select("family", "qualifier", F.lit(0.0).alias("documents")).limit(0)
    threshold = share * total_docs
    rate = min(1.0, sample_target / max(threshold, 1e-9))
    buckets = 1_000_000
    in_sample = F.pmod(F.xxhash64("row_key"), F.lit(buckets)) < F.lit(int(math.ceil(rate * buckets)))
    sampled = ents.where(in_sample).groupBy("family", "qualifier").agg(F.count("*").alias("n"))
    candidates = sampled.where(F.col("n") >= F.lit(0.5 * threshold * rate)).select("family", "qualifier")
    exact = ents.join(candidates, ["family", "qualifier"], "left_semi").groupBy("family", "qualifier").agg(
        F.count("*").cast("double").alias("documents")
    )
    return exact.where(F.col("documents") >= F.lit(threshold))


def documents_mentioning(
    spark: SparkSession, base: str, store: str = ARTICLES, family: str | None = None, mention: str | None = None
) -> DataFrame:
    """Documents holding entity cell (family, mention), with title and url.
    Without an entity the one held by the most documents is used."""
    if family is None or mention is None:
        top = (
            entity_document_frequency(spark, base, store)
            .orderBy(F.col("documents").desc(), "family", "qualifier")
            .limit(1)
            .collect()
        )
        family, mention = (top[0]["family"], top[0]["qualifier"]) if top else ("", "")
    ents = stored_entities(spark, base, store).where(
        (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(mention))
    )
    docs = document_fields(common.cells(spark, base), store, "title", "url")
    return ents.select("row_key").join(docs, "row_key", "left").select("row_key", "title", "url")


def entities_for_document(spark: SparkSession, base: str, store: str = ARTICLES, row_key: str | None = None) -> DataFrame:
    """The entity cells of one document.  Without ``row_key`` the document
    with the most entity cells is used."""
    ents = stored_entities(spark, base, store)
    if row_key is None:
        top = (
            ents.groupBy("row_key").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "row_key").limit(1).collect()
        )
        row_key = top[0]["row_key"] if top else ""
    return ents.where(F.col("row_key") == F.lit(row_key)).select("family", "qualifier", "version")


def entity_maps(cells: DataFrame, column_families: DataFrame, store: str) -> DataFrame:
    """One map from label to sorted mentions for each document with entity cells."""
    per_family = entity_cells_of_store(cells, column_families, store).groupBy("row_key", "family").agg(
        F.array_sort(F.collect_list("qualifier")).alias("mentions")
    )
    return per_family.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("family", "mentions"))).alias("entities")
    )


def stored_entity_maps(spark: SparkSession, base: str, store: str = ARTICLES) -> DataFrame:
    """A store's entity cells as one label-to-mentions map per document."""
    return entity_maps(common.cells(spark, base), common.column_families(spark, base), store)


# Reference SQL (DuckDB, tables as views under their own names) for the
# default store 'articles'.  Tests compare the reports above with these.
_STORED_ENTITIES_SQL = """
WITH ents AS (
    SELECT DISTINCT row_key, family, qualifier
    FROM cells
    WHERE store = 'articles' AND family <> 'orig'
      AND family IN (SELECT family FROM column_families WHERE store = 'articles')
)
"""

ENTITY_COUNTS_BY_LABEL_SQL = _STORED_ENTITIES_SQL + """
SELECT family, count(*) AS cells, count(DISTINCT row_key) AS documents,
       count(DISTINCT qualifier) AS mentions
FROM ents GROUP BY family
"""

ENTITY_DOCUMENT_FREQUENCY_SQL = _STORED_ENTITIES_SQL + """
SELECT family, qualifier, count(*) AS documents FROM ents GROUP BY family, qualifier
"""

TOP_MENTIONS_PER_LABEL_SQL = _STORED_ENTITIES_SQL + """
, freq AS (SELECT family, qualifier, count(*) AS documents FROM ents GROUP BY family, qualifier)
SELECT family, rank, qualifier, documents FROM (
    SELECT family, qualifier, documents,
           CAST(row_number() OVER (PARTITION BY family ORDER BY documents DESC, qualifier ASC) AS INTEGER) AS rank
    FROM freq
) WHERE rank <= 10
"""

ENTITIES_BY_SITE_SQL = _STORED_ENTITIES_SQL + """
, urls AS (
    SELECT row_key, value AS url FROM (
        SELECT row_key, value, row_number() OVER (
            PARTITION BY row_key ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS r
        FROM cells WHERE store = 'articles' AND family = 'orig' AND qualifier = 'url'
    ) WHERE r = 1
), sites AS (
    SELECT row_key,
           CASE WHEN strpos(url, '://') > 0 THEN lower(regexp_extract(url, '^.*?://([^/?#:]*)', 1)) END AS site
    FROM urls
)
SELECT s.site, e.family, count(DISTINCT e.row_key) AS documents, count(DISTINCT e.qualifier) AS mentions
FROM ents e LEFT JOIN sites s ON s.row_key = e.row_key
GROUP BY s.site, e.family
"""

ENTITY_COOCCURRENCE_SQL = _STORED_ENTITIES_SQL + """
SELECT a.family AS family_a, a.qualifier AS mention_a, b.family AS family_b, b.qualifier AS mention_b,
       count(*) AS documents
FROM ents a JOIN ents b
  ON a.row_key = b.row_key
 AND (a.family < b.family OR (a.family = b.family AND a.qualifier < b.qualifier))
GROUP BY a.family, a.qualifier, b.family, b.qualifier
HAVING count(*) >= 2
"""

STORED_ENTITY_MAPS_SQL = _STORED_ENTITIES_SQL + """
SELECT row_key, map_from_entries(list(struct_pack(k := family, v := mentions))) AS entities
FROM (SELECT row_key, family, list_sort(list(qualifier)) AS mentions FROM ents GROUP BY row_key, family)
GROUP BY row_key
"""

# The default subjects: the entity held by the most documents (then family
# and qualifier ascending), and the document with the most entity cells (then
# row_key ascending).
DOCUMENTS_MENTIONING_SQL = _STORED_ENTITIES_SQL + """
, top AS (
    SELECT family, qualifier FROM ents GROUP BY family, qualifier
    ORDER BY count(*) DESC, family, qualifier LIMIT 1
), newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY row_key, qualifier ORDER BY version DESC, (value IS NOT NULL) DESC, value DESC) AS r
        FROM cells WHERE store = 'articles' AND family = 'orig'
    ) WHERE r = 1
)
SELECT e.row_key, t.value AS title, u.value AS url
FROM ents e JOIN top ON top.family = e.family AND top.qualifier = e.qualifier
LEFT JOIN newest t ON t.row_key = e.row_key AND t.qualifier = 'title'
LEFT JOIN newest u ON u.row_key = e.row_key AND u.qualifier = 'url'
"""

ENTITIES_FOR_DOCUMENT_SQL = """
WITH ents AS (
    SELECT row_key, family, qualifier, max(version) AS version
    FROM cells
    WHERE store = 'articles' AND family <> 'orig'
      AND family IN (SELECT family FROM column_families WHERE store = 'articles')
    GROUP BY row_key, family, qualifier
), top AS (
    SELECT row_key FROM ents GROUP BY row_key ORDER BY count(*) DESC, row_key LIMIT 1
)
SELECT family, qualifier, version FROM ents WHERE row_key = (SELECT row_key FROM top)
"""
