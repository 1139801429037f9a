"""Shared pieces of the jobs: reading the named tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textenrich.operators.cells import documents_from_cells, next_version, require_text
from textenrich.schemas import CELLS_SCHEMA
from textenrich.sources.tables import TableSpec, load_table, read_table


def cells(spark: SparkSession, base: str, source: TableSpec | None = None) -> DataFrame:
    """The cells of ``source``, or else of the ``cells`` table in the folder."""
    return load_table(spark, base, "cells") if source is None else read_table(spark, source, CELLS_SCHEMA)


def column_families(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "column_families")


def gazetteer(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "gazetteer")


def scrape_feed(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "scrape_feed")


def tagged_tokens(spark: SparkSession, base: str) -> DataFrame:
    return load_table(spark, base, "tagged_tokens")


def text_documents(spark: SparkSession, base: str, store: str) -> DataFrame:
    """Documents of a store that have a text cell."""
    return require_text(documents_from_cells(cells(spark, base), store))


def write_version(spark: SparkSession, base: str, version: int | None, source: TableSpec | None = None) -> int:
    """The version to write: the given one, else one above every stored cell."""
    return version if version is not None else next_version(cells(spark, base, source))
