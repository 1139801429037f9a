"""Jobs that rewrite, move, load and export whole stores."""

import re

import pytest

from comparison import data_dir, rows_of_spark
from textenrich.jobs import common, enrichment, export, feed, store
from textenrich.operators.inference import shape_labeller
from textenrich.schemas import CELL_COLUMNS, CELLS_SCHEMA
from textenrich.sources import tables
from textenrich.sources.tables import TableSpec, publish_table, shown_table


def _cells(spark, rows):
    return spark.createDataFrame(rows, CELLS_SCHEMA)


@pytest.fixture
def published(spark):
    """The cells of the smallest scale as a published table."""
    name = "published_cells"
    publish_table(common.cells(spark, data_dir("sf0.001")).select(*CELL_COLUMNS), name, ("family",))
    yield name
    spark.sql(f"DROP VIEW {name}")


def test_refreshing_twice_changes_nothing_more(spark, published):
    base = data_dir("sf0.001")
    before = rows_of_spark(spark.table(published))
    changes = enrichment.refresh_entities(spark, base, table=published)
    assert {r["change"] for r in changes.collect()} == {"added", "removed"}
    after = rows_of_spark(spark.table(published))
    gone = {tuple(r)[:3] for r in changes.where("change = 'removed'").collect()}
    new = {tuple(r)[:3] for r in changes.where("change = 'added'").collect()}
    kept = [r for r in before if r[0] != "articles" or r[1:4] not in gone]
    top = max(r[5] for r in before) + 1
    want = [*kept, *[("articles", *k, "", top) for k in new]]
    assert sorted(map(str, after)) == sorted(map(str, want))
    assert enrichment.refresh_entities(spark, base, table=published).count() == 0


def test_a_stopped_rewrite_leaves_the_table_as_it_was(spark, published, monkeypatch):
    shown, rows = shown_table(spark, published), spark.table(published).count()

    def stop(*args):
        raise RuntimeError("stopped")

    write = tables.write_table
    monkeypatch.setattr(tables, "write_table", lambda *args: (write(*args), stop()))
    with pytest.raises(RuntimeError):
        enrichment.refresh_entities(spark, data_dir("sf0.001"), table=published)
    assert shown_table(spark, published) == shown and spark.table(published).count() == rows
    monkeypatch.undo()
    assert enrichment.refresh_entities(spark, data_dir("sf0.001"), table=published).count() > 0


def test_appends_to_a_published_store_reach_its_table(spark, published):
    target, base = TableSpec("table", published), data_dir("sf0.001")
    first, second = (
        enrichment.enrich_html_with_model(spark, base, source=target, sink_source=target, target=target).collect() for _ in range(2)
    )
    assert {r["store"] for r in first} == {"entities-out"} and second == []


def test_source_and_sink_have_formats_of_their_own(spark, tmp_path):
    base, source, sink = data_dir("sf0.001"), TableSpec("orc", str(tmp_path / "a")), TableSpec("json", str(tmp_path / "b"))
    store.copy_table(spark, base, "pages-raw", source)
    _cells(spark, [("entities-out", "none", "MISC", "x", "", 1)]).write.json(sink.location)
    added = enrichment.enrich_html_with_model(spark, base, source=source, sink_source=sink, target=sink)
    assert rows_of_spark(added.drop("version")) == rows_of_spark(enrichment.enrich_html_with_model(spark, base).drop("version"))
    assert spark.read.json(sink.location).count() == added.count() + 1


def test_wrong_number_of_labels_fails_the_job(spark):
    def broken():
        label = shape_labeller()
        return lambda words: label(words)[1:]

    with pytest.raises(Exception, match="label"):
        enrichment.enrich_html_with_model(spark, data_dir("sf0.001"), load_model=broken).collect()


def test_family_names_stay_text_in_every_format(spark, tmp_path):
    rows = [("s", "r", family, "q", "", 1) for family in ("007", "08", "1e3")]
    _cells(spark, rows).write.parquet(str(tmp_path / "cells.parquet"))
    for fmt in ("parquet", "orc", "json"):
        copied = store.copy_table(spark, str(tmp_path), "s", TableSpec(fmt, str(tmp_path / fmt)))
        assert rows_of_spark(copied) == rows


def test_migrating_a_migrated_store_changes_nothing(spark, tmp_path):
    rows = [
        ("s", "a", "orig", "title", "same", 1), ("s", "a", "orig", "title", "older", 0), ("s", "a", "PERSON", "Ann Lee", "", 2),
        ("s", "b", "orig", "title", "same", 5), ("s", "b", "orig", "url", None, 5), ("s", "b", "PERSON", "Omar Diaz", None, 6),
        ("s", "c", "orig", "title", "same", 1), ("s", "c", "orig", "url", "", 1), ("s", "c", "orig", "url", "", 1),
        ("s", "d", "orig", "title", None, 1), ("s", "e", "PERSON", "No Text", "", 1), ("other", "a", "orig", "title", "same", 1),
    ]
    old, new = (tmp_path / x / "cells.parquet" for x in ("old", "new"))
    _cells(spark, rows).write.parquet(str(old))
    keys = TableSpec("parquet", str(tmp_path / "keys"))
    moved = store.migrate_to_content_keys(spark, str(old.parent), "s", target=TableSpec("parquet", str(new)), keys_target=keys)
    key = {r["row_key"]: r["content_key"] for r in spark.read.parquet(keys.location).collect()}
    assert set(key) == {"a", "b", "c"} and key["a"] == key["b"] != key["c"]
    want = {("s", key.get(r[1], r[1]), *r[2:]) for r in rows if r[0] == "s"}
    assert {tuple(r) for r in moved.collect()} == want and moved.count() == len(want)
    assert rows_of_spark(store.migrate_to_content_keys(spark, str(new.parent), "s")) == rows_of_spark(moved)
    assert spark.read.parquet(str(old)).count() == len(rows)


def test_files_with_any_line_ends_are_loaded_once_each(spark, tmp_path):
    line = '{"title":"%s","url":"u"}'
    (tmp_path / "a.json").write_bytes("\n".join([line % "a", line % "b", "", "no record"]).encode())
    (tmp_path / "b.json").write_bytes("\r\n".join([line % "a", line % "cé", " "]).encode())
    (tmp_path / "c.json").write_bytes("\r".join([line % "a", '{"title":null}', line % "d"]).encode())
    target = TableSpec("parquet", str(tmp_path / "store"))
    loaded = feed.load_scrape_files(spark, str(tmp_path / "*.json"), 3, "s", target)
    feed.load_scrape_files(spark, str(tmp_path / "a.json"), 4, "s", target)
    records = {}
    for r in loaded.collect():
        assert (r["store"], r["family"], r["version"]) == ("s", "orig", 3)
        records.setdefault(r["row_key"], []).append((r["qualifier"], r["value"]))
    assert sorted(sorted(x) for x in records.values()) == [[("title", t), ("url", "u")] for t in ["a", "a", "a", "b", "cé", "d"]]
    assert spark.read.parquet(target.location).count() == 12 + 4


def test_row_keys_are_random_but_fixed_for_a_run(spark):
    keyed = feed.assign_row_keys(spark, data_dir("sf0.001"))
    keys = {r["line_id"]: r["row_key"] for r in keyed.collect()}
    assert keys == {r["line_id"]: r["row_key"] for r in keyed.repartition(7).collect()}
    assert len(set(keys.values())) == len(keys) == feed.read_scrapes(spark, data_dir("sf0.001")).count()
    assert all(re.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", k) for k in keys.values())
    again = feed.assign_row_keys(spark, data_dir("sf0.001")).collect()
    assert not set(keys.values()) & {r["row_key"] for r in again}


def test_a_repeated_export_replaces_the_last_one(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "export")

    def exported(text):
        base = tmp_path / text[:3]
        _cells(spark, [("s", "r", "orig", "cleaned_text", text, 1), ("s", "r", "X", "e", "", 1)]).write.parquet(str(base / "cells.parquet"))
        spark.createDataFrame([("s", "X")], "store string, family string").write.parquet(str(base / "column_families.parquet"))
        return export.export_enriched_documents(spark, str(base), "s", folder).collect()

    first = exported("one \r\n line")
    assert [tuple(r) for r in first] == [("r", None, None, "one \r\n line", {"X": ["e"]})]
    assert exported("two")[0]["cleaned_text"] == "two" == export.read_export(spark, folder).first()["cleaned_text"]
    monkeypatch.setattr(export, "_name_current", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        exported("three")
    assert [r["cleaned_text"] for r in export.read_export(spark, folder).collect()] == ["two"]
