"""Queries over the stored tables agree with their reference SQL in DuckDB."""

import pytest

from comparison import data_dir, diff, duck, rows_of_spark, rows_of_sql
from textenrich.jobs import crawls, enrichment, export, extraction, feed, related, reports, store, tagged, takedown
from textenrich.streaming import jobs as streaming

CASES = [
    (reports.entity_counts_by_label, reports.ENTITY_COUNTS_BY_LABEL_SQL),
    (reports.entity_document_frequency, reports.ENTITY_DOCUMENT_FREQUENCY_SQL),
    (reports.top_mentions_per_label, reports.TOP_MENTIONS_PER_LABEL_SQL),
    (reports.entities_by_site, reports.ENTITIES_BY_SITE_SQL),
    (reports.entity_cooccurrence, reports.ENTITY_COOCCURRENCE_SQL),
    (store.scan_family, store.SCAN_FAMILY_SQL),
    (store.documents_from_cells, store.DOCUMENTS_FROM_CELLS_SQL),
    (store.require_text, store.REQUIRE_TEXT_SQL),
    (store.rows_without_text, store.ROWS_WITHOUT_TEXT_SQL),
    (store.compact_cells, store.COMPACT_CELLS_SQL),
    (tagged.latest_tagging, tagged.LATEST_TAGGING_SQL),
    (tagged.merge_spans, tagged.MERGE_SPANS_SQL),
    (tagged.render_mentions, tagged.RENDER_MENTIONS_SQL),
    (tagged.drop_outside, tagged.DROP_OUTSIDE_SQL),
    (tagged.distinct_entities, tagged.DISTINCT_ENTITIES_SQL),
    (feed.read_scrapes, feed.READ_SCRAPES_SQL),
    (feed.quarantine_scrape_lines, feed.QUARANTINE_SCRAPE_LINES_SQL),
    (feed.feed_volume_by_crawl, feed.FEED_VOLUME_BY_CRAWL_SQL),
    (feed.assign_content_keys, feed.ASSIGN_CONTENT_KEYS_SQL),
    (feed.duplicate_scrapes, feed.DUPLICATE_SCRAPES_SQL),
    (feed.latest_scrape_per_url, feed.LATEST_SCRAPE_PER_URL_SQL),
    (feed.html_records_in_feed, feed.HTML_RECORDS_IN_FEED_SQL),
    (extraction.tokenize, extraction.TOKENIZE_SQL),
    (extraction.split_sentences, extraction.SPLIT_SENTENCES_SQL),
    (extraction.tag_names, extraction.TAG_NAMES_SQL),
    (extraction.extract_entities, extraction.EXTRACT_ENTITIES_SQL),
    (enrichment.enrich_table, enrichment.ENRICH_TABLE_SQL),
    (enrichment.enrich_to_sink, enrichment.ENRICH_TO_SINK_SQL),
    (enrichment.stale_entity_cells, enrichment.STALE_ENTITY_CELLS_SQL),
    (enrichment.documents_to_enrich, enrichment.DOCUMENTS_TO_ENRICH_SQL),
    (extraction.validate_gazetteer, extraction.VALIDATE_GAZETTEER_SQL),
    (tagged.merge_entity_maps, tagged.MERGE_ENTITY_MAPS_SQL),
    (tagged.entity_cells, tagged.ENTITY_CELLS_SQL),
    (tagged.keep_declared_families, tagged.KEEP_DECLARED_FAMILIES_SQL),
    (tagged.dropped_entity_labels, tagged.DROPPED_ENTITY_LABELS_SQL),
    (tagged.upsert_cells, tagged.UPSERT_CELLS_SQL),
    (tagged.entity_cells_from_tagged_tokens, tagged.UPSERT_CELLS_SQL),
    (tagged.tagger_agreement, tagged.TAGGER_AGREEMENT_SQL),
    (tagged.validate_tagged_tokens, tagged.VALIDATE_TAGGED_TOKENS_SQL),
    (extraction.tag_with_model, extraction.TAG_WITH_MODEL_SQL),
    (extraction.extract_entities_with_model, extraction.EXTRACT_ENTITIES_WITH_MODEL_SQL),
    (enrichment.enrich_table_with_model, enrichment.ENRICH_TABLE_WITH_MODEL_SQL),
    (enrichment.enrich_table_incremental, enrichment.ENRICH_TABLE_INCREMENTAL_SQL),
    (reports.stored_entity_maps, reports.STORED_ENTITY_MAPS_SQL),
    (store.store_documents, store.STORE_DOCUMENTS_SQL),
    (store.copy_table, store.COPY_TABLE_SQL),
    (feed.load_scrapes_content_keys, feed.LOAD_SCRAPES_CONTENT_KEYS_SQL),
    (reports.documents_mentioning, reports.DOCUMENTS_MENTIONING_SQL),
    (reports.entities_for_document, reports.ENTITIES_FOR_DOCUMENT_SQL),
    (store.cell_history, store.CELL_HISTORY_SQL),
    (store.migrate_to_content_keys, store.MIGRATE_TO_CONTENT_KEYS_SQL),
    (enrichment.refresh_entities, enrichment.REFRESH_ENTITIES_SQL),
    (export.export_enriched_documents, export.EXPORT_ENRICHED_DOCUMENTS_SQL),
    (tagged.suggest_gazetteer_entries, tagged.SUGGEST_GAZETTEER_ENTRIES_SQL),
    (crawls.entities_per_crawl, crawls.ENTITIES_PER_CRAWL_SQL),
    (crawls.trending_entities, crawls.TRENDING_ENTITIES_SQL),
    (extraction.entity_evidence, extraction.ENTITY_EVIDENCE_SQL),
    (related.related_documents, related.RELATED_DOCUMENTS_SQL),
    (takedown.remove_site, takedown.REMOVE_SITE_SQL),
]

STREAM_CASES = [
    (streaming.stream_feed_volume, streaming.STREAM_FEED_VOLUME_SQL),
    (streaming.stream_load_scrapes, streaming.STREAM_LOAD_SCRAPES_SQL),
    (streaming.stream_extract_feed_entities, streaming.STREAM_EXTRACT_FEED_ENTITIES_SQL),
    (streaming.stream_enrich_table, streaming.STREAM_ENRICH_TABLE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    base = data_dir(scale)
    got = rows_of_spark(query(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("query,sql", STREAM_CASES, ids=[q.__name__ for q, _ in STREAM_CASES])
def test_stream_over_whole_table_matches_reference_sql(spark, query, sql):
    base = data_dir("sf0.001")
    got = rows_of_spark(query(spark, base))
    want = rows_of_sql(duck(base), sql)
    assert got == want, diff(got, want)
