"""Working tables that one computation writes and removes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hrledger.session import new_run_dir


class Scratch:
    """A new folder under the shared folder; ``finish`` writes the result elsewhere and removes the folder."""

    def __init__(self, spark: SparkSession, kind: str):
        self.spark, self.kind = spark, kind
        self.folder = new_run_dir(spark, f"{kind}-work")

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write a table and return it as read from there."""
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def finish(self, rows: DataFrame) -> DataFrame:
        target = new_run_dir(self.spark, self.kind)
        rows.write.parquet(target)
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return self.spark.read.parquet(target)
