"""Entity maps and entity cells.

An entity map is ``map<label, array<mention>>`` per document.  All grouping
here is by document key, which the upstream tagging already partitions by, so
these steps add no shuffle of their own; a document's entities are bounded by
its tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_map(entities: DataFrame, documents: DataFrame, keys: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """One row per document of ``documents``: each label of its entities maps
    to the mentions ordered by ``first_pos``; no entities give an empty map."""
    per_label = entities.groupBy(*keys, "label").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("first_pos", "mention"))), lambda e: e["mention"]
        ).alias("mentions")
    )
    maps = per_label.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("label", "mentions"))).alias("entities")
    )
    empty = F.create_map().cast("map<string,array<string>>")
    return (
        documents.select(*keys)
        .distinct()
        .join(maps, list(keys), "left")
        .select(*keys, F.coalesce("entities", empty).alias("entities"))
    )


def merge_entity_maps(maps: DataFrame, key: str = "row_key") -> DataFrame:
    """One map per row key: for every label in any of its maps, the distinct
    mentions sorted in UTF-8 byte order.  All-empty maps give an empty map."""
    flat = maps.select(key, F.explode_outer("entities").alias("label", "mentions")).select(
        key, "label", F.explode_outer("mentions").alias("mention")
    )
    per_label = flat.groupBy(key, "label").agg(F.array_sort(F.collect_set("mention")).alias("mentions"))
    entry = F.when(F.col("label").isNotNull(), F.struct("label", "mentions"))
    return per_label.groupBy(key).agg(F.map_from_entries(F.collect_list(entry)).alias("entities"))


def entity_cells(maps: DataFrame, store: str, version: int) -> DataFrame:
    """One empty-valued cell per (row_key, label, mention) of the maps."""
    flat = maps.select("row_key", F.explode("entities").alias("label", "mentions"))
    return cells_of_entities(flat.select("row_key", "label", F.explode("mentions").alias("mention")), store, version)


def cells_of_entities(entities: DataFrame, store: str, version: int) -> DataFrame:
    """One empty-valued cell per distinct (row_key, label, mention): the label is the
    family and the mention the qualifier."""
    return entities.select(
        F.lit(store).alias("store"),
        "row_key",
        F.col("label").alias("family"),
        F.col("mention").alias("qualifier"),
        F.lit("").alias("value"),
        F.lit(version).cast("long").alias("version"),
    ).distinct()


def dropped_entity_labels(cells: DataFrame, column_families: DataFrame, store: str) -> DataFrame:
    """Entity families the write-back drops because the store does not declare
    them: their cell count and distinct documents."""
    declared = column_families.where(F.col("store") == F.lit(store)).select("family").distinct()
    return (
        cells.where(F.col("store") == F.lit(store))
        .join(declared, "family", "left_anti")
        .groupBy("family")
        .agg(F.count("*").alias("cells"), F.countDistinct("row_key").alias("documents"))
    )
