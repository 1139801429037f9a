"""Writing to a store keeps every earlier cell readable."""

import pytest

from textenrich.jobs import enrichment, store
from textenrich.operators.cells import CELL_COLUMNS, append_cells, compact_cells
from textenrich.schemas import CELLS_SCHEMA
from textenrich.sources.feed import parse_feed
from textenrich.sources.tables import TableSpec, load_table

FAMILIES = "store string, family string, max_versions int"


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS_SCHEMA)


@pytest.mark.parametrize("layout", [(), ("family",)])
def test_appends_follow_the_layout_of_the_table(spark, tmp_path, layout):
    path = str(tmp_path / "cells")
    old = [("s", "r", "orig", "title", "t", 1), ("s", "r", "PERSON", "Ann Lee", "", 1)]
    new = [("s", "r", "PERSON", "Omar Diaz", "", 2)]
    _cells(spark, old).write.partitionBy(*layout).parquet(path)
    append_cells(_cells(spark, new), TableSpec("parquet", path))
    assert sorted(map(tuple, spark.read.parquet(path).select(*CELL_COLUMNS).collect())) == sorted(old + new)


def test_enriching_a_store_in_place_keeps_its_cells_and_adds_nothing_twice(spark, tmp_path):
    import os

    source, base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path)
    for name in ("cells", "column_families", "gazetteer"):
        load_table(spark, source, name).write.parquet(f"{base}/{name}.parquet")
    before = load_table(spark, base, "cells").count()
    target = TableSpec("parquet", f"{base}/cells.parquet")
    added = [load_table(spark, base, "cells").count() for _ in range(2) if enrichment.enrich_table(spark, base, target=target)]
    assert before < added[0] == added[1]


def test_compaction_counts_versions_not_values(spark):
    rows = [("s", "r", "orig", "title", v, n) for v, n in (("a", 38), ("b", 38), ("c", 5), ("d", 1))]
    limits = spark.createDataFrame([("s", "orig", 2)], FAMILIES)
    kept = compact_cells(_cells(spark, rows), limits, salt_buckets=1).select("version", "value").collect()
    assert sorted(map(tuple, kept)) == [(5, "c"), (38, "b")]


def test_replaced_store_shows_the_new_cells(spark, tmp_path):
    old = _cells(spark, [("s", "r", "orig", "title", v, 1) for v in "abc"])
    old.write.partitionBy("family").option("path", str(tmp_path / "old")).saveAsTable("replaced_store")
    left = store.replace_store(spark, "replaced_store", _cells(spark, [("s", "r", "orig", "title", "c", 1)]))
    assert [r["value"] for r in spark.table("replaced_store").collect()] == ["c"]
    assert spark.table(left).count() == 3


def test_lines_that_hold_more_than_one_object_are_no_records(spark):
    lines = ['{"title":"a"}', '{"title":"a"}]', '{"title":"a"}] junk', '{"title":"a"},{"title":"b"}', '{"title":"a"} junk', "[]", "5", " "]
    feed = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    status = [r["status"] for r in parse_feed(feed).orderBy("line_id").collect()]
    assert status == ["record", *["malformed"] * 6, "blank"]


def test_numbers_keep_their_text(spark):
    lines = ['{"title":1e5,"url": 1.10 ,"cleaned_text":-0.50E+2}', '{"title":"say \\"url\\": 1.10, twice","url":7}', '{"title":1.,"url":"u"}']
    feed = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    rows = parse_feed(feed).orderBy("line_id").select("title", "url", "cleaned_text").collect()
    assert list(map(tuple, rows)) == [("1e5", "1.10", "-0.50E+2"), ('say "url": 1.10, twice', "7", None), (None, None, None)]
