"""Parquet tables under one root folder: raw, stage, increment, history and control.

Each table is a folder of Parquet files, partitioned by ``datepart`` where the
data is dated. The write modes are the ones the feeds need:

* ``append``: add a batch, keeping duplicates;
* ``replace``: replace the whole table, through a staged copy when the new
  contents are computed from the table itself;
* ``replace_unless_empty``: keep the previous contents when the batch is empty;
* ``overwrite_partitions``: replace only the partitions present in the batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hrledger.session import shuffles_dropped


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _by_partition(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Group rows by their output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution co-locate each partition
    value's rows (few files per day) while splitting a day that holds a large
    share of the rows, so a hot day never lands on a single task.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def over_all_cores(df: DataFrame) -> DataFrame:
    """Deal rows out anew if they come in fewer tasks than there are cores, as from one large file; ``df`` must not shuffle."""
    return df.hint("rebalance") if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism else df


class Lake:
    """Tables of one deployment under ``root``; ``root`` must be on shared storage on a cluster."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        fs, p = _fs_path(self.spark, self.path(name))
        return bool(fs.exists(p))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table, or an empty frame of ``schema`` if it was never written."""
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(name))

    def create(self, name: str, schema: T.StructType, partition_by: list[str] | None = None) -> None:
        """Create an empty table if it does not exist yet."""
        if self.exists(name):
            return
        writer = self.spark.createDataFrame([], schema).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def typed(self, name: str, schema: T.StructType) -> DataFrame:
        """The table with its declared column types (partition values come back typed), or an empty frame."""
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())

    def _save(self, df: DataFrame, name: str, partition_by: list[str] | None, mode: str, overwrite: str = "static", grouped: bool = False) -> None:
        """Write rows to a table; ``overwrite`` says whether overwriting replaces all partitions or those in ``df`` (``dynamic``).

        ``grouped`` rows, here and below, lie together by partition already, such as those of one day, and are written without a shuffle.
        """
        writer = (df if grouped else _by_partition(df, partition_by)).write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", overwrite)
        with shuffles_dropped(self.spark):
            writer.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: list[str] | None = None, grouped: bool = False) -> None:
        self._save(df, name, partition_by, "append", grouped=grouped)

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, grouped: bool = False) -> None:
        """Write a table from rows that do not come from the table itself (overwrites it)."""
        self._save(df, name, partition_by, "overwrite", grouped=grouped)

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
        """Replace the whole table. The rows are staged first, so ``df`` may read the table itself."""
        staged = self.stage(df)
        self.write(self.spark.read.parquet(staged), name, partition_by)
        self.drop_staged(staged)

    def replace_unless_empty(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                             reads_target: bool = True, grouped: bool = False) -> bool:
        """Replace the table with ``df`` unless it has no rows; returns whether it replaced.

        ``reads_target=False`` declares that ``df`` does not read this table, so
        it is written directly instead of through a staged copy.
        """
        staged = self.stage(df) if reads_target else None
        rows = self.spark.read.parquet(staged) if staged else df
        filled = not rows.isEmpty()
        if filled:
            self.write(rows, name, partition_by, grouped)
        if staged:
            self.drop_staged(staged)
        return filled

    def overwrite_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        """Replace only the partitions that ``df`` has rows for; the others keep their files.

        The rows are staged first, so ``df`` may be computed from the partitions it replaces.
        """
        staged = self.stage(df)
        self._save(self.spark.read.parquet(staged), name, partition_by, "overwrite", "dynamic")
        self.drop_staged(staged)

    def empty_partition(self, name: str, schema: T.StructType, column: str, value: object) -> None:
        """Overwrite one partition of a table with no rows."""
        rest = T.StructType([f for f in schema.fields if f.name != column])
        self.spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{self.path(name)}/{column}={value}")

    def stage(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new staging folder of this lake and return its path."""
        path = self.path(f"_staging/{uuid.uuid4().hex}")
        with shuffles_dropped(self.spark):
            _by_partition(df, partition_by).write.mode("errorifexists").partitionBy(*partition_by or []).parquet(path)
        self._made.append(path)
        return path

    def drop_staged(self, path: str) -> None:
        """Remove a staging folder that this lake object wrote itself."""
        if path not in self._made:
            raise ValueError(f"not a staging folder of this run: {path}")
        fs, p = _fs_path(self.spark, path)
        fs.delete(p, True)
        self._made.remove(path)
