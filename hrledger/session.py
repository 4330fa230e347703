"""Session settings the jobs rely on, and where they keep their working tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Session settings every job and query here relies on.

    * Times are UTC wall-clock times, so the session reads and writes them in UTC.
    * Constraint propagation is off: the feed plans carry dozens of aliased
      conditional columns, and inferring constraints over them grows without
      bound at planning time. The joins filter null keys explicitly instead.
    * Parquet files are compressed with zstd: every feed keeps several copies of
      its rows, and they take a good third less disk than with snappy.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    if spark.conf.get("spark.sql.constraintPropagation.enabled", "true") != "false":
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    if spark.conf.get("spark.sql.parquet.compression.codec", None) != "zstd":
        spark.conf.set("spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting that holds within the block and is put back after it."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shuffles_dropped(spark: SparkSession):
    """Writes within the block remove their shuffle files as soon as they end, and not when their plans are garbage-collected, which may be never."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; the jobs need a shared folder for their tables")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/hrledger/{kind}-{uuid.uuid4().hex[:12]}"
