"""Removing sites from published tables, also after a run that stopped midway."""

import pytest

from comparison import data_dir, rows_of_spark
from textenrich.jobs import takedown
from textenrich.sources.tables import load_table, publish_table


def publish(spark, prefix):
    tables = {name: f"{prefix}_{name}" for name in takedown.TABLES}
    for name, table in tables.items():
        publish_table(load_table(spark, data_dir("sf0.001"), name), table, ("family",) if name == "cells" else ())
    return tables


def test_removes_what_it_reports_and_nothing_else(spark):
    base, tables = data_dir("sf0.001"), publish(spark, "takedown")
    before = {name: spark.table(table).count() for name, table in tables.items()}
    hosts = takedown._busiest_site(spark.table(tables["scrape_feed"]))
    report = rows_of_spark(takedown.remove_site(spark, base, hosts, tables))
    assert report == rows_of_spark(takedown.remove_site(spark, base))
    for name, table in tables.items():
        lost = sum(removed for source, _, removed in report if source == name)
        assert before[name] - spark.table(table).count() == lost
    assert takedown.remove_site(spark, base, hosts, tables).count() == 0


def test_a_stopped_run_is_completed_by_the_next(spark, monkeypatch):
    base, tables = data_dir("sf0.001"), publish(spark, "stopped")
    hosts = takedown._busiest_site(spark.table(tables["scrape_feed"]))
    whole = rows_of_spark(takedown.remove_site(spark, base, hosts))
    done = []

    def stop_at_cells(df, table, partition_by):
        if table == tables["cells"]:
            raise RuntimeError("stopped")
        done.append(table)
        publish_table(df, table, partition_by)

    with monkeypatch.context() as patch:
        patch.setattr(takedown, "publish_table", stop_at_cells)
        with pytest.raises(RuntimeError):
            takedown.remove_site(spark, base, hosts, tables)
    assert done == [tables["feed_entities"], tables["tagged_tokens"]]
    rest = rows_of_spark(takedown.remove_site(spark, base, hosts, tables))
    assert rest == [r for r in whole if r[0] in ("cells", "scrape_feed")]
    assert takedown.remove_site(spark, base, hosts, tables).count() == 0
