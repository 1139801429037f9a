"""Schemas and fixed names shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Declared fields of a scraped record, in stored order.
SCRAPE_FIELDS = ("title", "url", "cleaned_text")

SCRAPE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in SCRAPE_FIELDS])

# Family that holds a document's own fields; every other family holds entities.
ORIG = "orig"
TEXT_QUALIFIER = "cleaned_text"

# Default store names.
ARTICLES = "articles"
PAGES_RAW = "pages-raw"
ENTITIES_OUT = "entities-out"

# Label of a token outside any entity.
OUTSIDE = "O"

CELL_COLUMNS = ("store", "row_key", "family", "qualifier", "value", "version")
CELL_KEY = ("store", "row_key", "family", "qualifier")

CELLS_SCHEMA = T.StructType(
    [
        T.StructField("store", T.StringType()),
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)

TOKEN_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("sent", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

ENTITY_MAP_TYPE = T.MapType(T.StringType(), T.ArrayType(T.StringType()))
