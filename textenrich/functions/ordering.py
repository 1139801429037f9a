"""Orderings shared by the cell and report jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_order(version: str = "version", value: str = "value") -> Column:
    """Sort key of a cell version: higher version first, then a non-null value,
    then the larger value in UTF-8 byte order (Spark compares strings by bytes).
    """
    return F.struct(
        F.col(version).alias("version"),
        F.col(value).isNotNull().alias("has_value"),
        F.col(value).alias("value"),
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: Column | int,
    salt_cols: list[str],
    rank_name: str = "rank",
    salt_buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order_cols``.

    Ranking runs in two steps so that one huge group never lands in a single
    task: rows are first cut to ``k`` per (group, salt) bucket, spreading a hot
    group over ``salt_buckets`` tasks, then ranked once more per group, where
    at most ``k * salt_buckets`` rows remain.  ``order_cols`` must order rows
    totally for the ranks to be deterministic; ``salt_cols`` spread the rows
    of one group and should include the columns that make a row unique.
    """
    from pyspark.sql import Window

    limit = k if isinstance(k, Column) else F.lit(k)
    salt = F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    cut = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= limit)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        cut.withColumn(rank_name, F.row_number().over(w2))
        .where(F.col(rank_name) <= limit)
        .drop("_salt", "_r1")
    )


def global_rank(spark, df: DataFrame, order_cols: list[Column], rank_name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, ... in ``order_cols`` order without moving them
    into one task.

    Rows are range-sorted across partitions and tagged with
    ``monotonically_increasing_id`` (partition index in the high bits, row
    index in the low 33 bits), checkpointed so the tags are fixed, and each
    row's rank is its partition's offset plus its index.  Only one count per
    partition reaches the driver.  ``order_cols`` must order rows totally.
    """
    from textenrich.session import checkpoint_dir

    checkpoint_dir(spark)
    tagged = (
        df.orderBy(*order_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), 33))
        .checkpoint(eager=True)
    )
    counts = sorted((r["_part"], r["n"]) for r in tagged.groupBy("_part").agg(F.count("*").alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    low_bits = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        tagged.join(F.broadcast(offset_df), "_part")
        .withColumn(rank_name, F.col("_offset") + low_bits + 1)
        .drop("_id", "_part", "_offset")
    )
