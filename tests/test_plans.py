"""Physical plans keep the properties the jobs rely on at scale."""

import re

from comparison import data_dir, rows_of_spark
from textenrich.jobs import common, enrichment, extraction, reports, store, tagged
from textenrich.operators.cells import upsert_cells
from textenrich.sources.tables import TableSpec


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _physical(spark, df) -> str:
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def _tokenizer_passes(df) -> int:
    return len(re.findall(r"regexp_extract_all\(cleaned_text", _optimized(df)))


def test_each_text_is_tokenized_once(spark):
    base = data_dir("sf0.001")
    for query in (extraction.split_sentences, extraction.tag_numbers, extraction.extract_entities,
                  extraction.extract_entities_all_labels, extraction.label_tokens):
        assert _tokenizer_passes(query(spark, base)) == 1, query.__name__


def test_names_of_a_sentence_are_worked_out_once_for_all_its_words(spark):
    for query in (extraction.tag_names, extraction.label_tokens):
        plan = _optimized(query(spark, data_dir("sf0.001")))
        assert "flatten(transform(winners" in plan and "coalesce(flatten" not in plan, query.__name__


def test_gazetteer_extraction_shuffles_only_the_store(spark):
    plan = _physical(spark, extraction.extract_entities(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # One shuffle of the store's cells by row key, one of the small gazetteer
    # while removing repeats; tokens, spans and entities stay where they are.
    assert len(exchanges) == 2
    assert any(e.startswith("row_key") for e in exchanges)
    assert "BroadcastHashJoin" in plan


def test_no_python_outside_model_tagging(spark):
    base = data_dir("sf0.001")
    for query in (extraction.extract_entities, extraction.extract_entities_all_labels, extraction.label_tokens):
        plan = _physical(spark, query(spark, base))
        assert "EvalPython" not in plan, query.__name__
    assert "ArrowEvalPython" in _physical(spark, extraction.tag_with_model(spark, base))


def test_store_and_family_filters_reach_the_scan(spark):
    plan = _physical(spark, store.scan_family(spark, data_dir("sf0.001")))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "EqualTo(store,articles)" in scan and "EqualTo(family,orig)" in scan
    assert "ReadSchema: struct<store:string,row_key:string,family:string,qualifier:string,value:string,version:bigint>" in scan


def test_a_bucketed_store_is_resolved_without_a_shuffle(spark):
    base, name = data_dir("sf0.001"), "bucketed_cells"
    store.replace_store(spark, name, common.cells(spark, base), buckets=4)
    source = TableSpec("table", name)
    for query in (store.scan_family, store.documents_from_cells):
        found = query(spark, base, source=source)
        assert "Exchange" not in _physical(spark, found), query.__name__
        assert rows_of_spark(found) == rows_of_spark(query(spark, base))
    # Appends keep the buckets.
    added = enrichment.enrich_html_with_model(spark, base, source=source, sink_source=source, target=source)
    assert added.count() > 0 and "Exchange" not in _physical(spark, store.scan_family(spark, base, source=source))
    spark.sql(f"DROP VIEW {name}")


def test_texts_and_token_arrays_are_not_shuffled_where_unused(spark):
    base = data_dir("sf0.001")
    assert "tokens#" not in _exchanged(spark, tagged.latest_tagging(spark, base))
    for query in (reports.entities_by_site, reports.documents_mentioning):
        assert re.search(r"Filter .*family#\d+ = orig.*qualifier#\d+ (=|IN)", _optimized(query(spark, base))), query.__name__
    cells = common.cells(spark, base)
    batch = cells.where("family = 'PERSON'")
    assert re.search("Join.*LeftSemi", _physical(spark, upsert_cells(cells, batch, "articles")))


def test_stored_texts_are_not_shuffled_by_family(spark):
    cells = common.cells(spark, data_dir("sf0.001"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _physical(spark, upsert_cells(cells, cells.where("family = 'PERSON'"), "articles"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search("BroadcastHashJoin.*LeftSemi", plan) and not re.search(r"hashpartitioning\(family#\d+, \d+\)", plan)


def _exchanged(spark, df) -> str:
    """The columns that each aggregation hands to an exchange."""
    lines = _physical(spark, df).split("\n")
    below = [lines[i + 1] for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    return "\n".join(line.rpartition("output=")[2] for line in below)
