"""Intermediate tables in the shared checkpoint folder.

Writing a table and reading it back cuts its lineage with data that survives a
lost executor, and gives the planner the table's true size, so that it
broadcasts small sides and can split hot keys of large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textenrich.session import scratch_path

# Spark's own setting to delete shuffle files once the query that made them ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A folder of intermediate tables for one run of one operator."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.base = scratch_path(spark, name)
        self.count = 0
        self.paths: dict[DataFrame, str] = {}

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the stored table.

        Nothing reads the shuffles behind it again, so they are freed at once.
        """
        self.count += 1
        path = f"{self.base}/{self.count}"
        before = self.spark.conf.get(CLEANUP, "false")
        self.spark.conf.set(CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(CLEANUP, before)
        stored = self.spark.read.schema(df.schema).parquet(path)
        self.paths[stored] = path
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Delete stored tables that no later step reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            path = jvm.org.apache.hadoop.fs.Path(self.paths.pop(table))
            path.getFileSystem(conf).delete(path, True)
