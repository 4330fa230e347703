"""Writes leave no shuffle files behind, and tables are compressed with zstd. The rows are made up."""

import time
from pathlib import Path

from pyarrow import parquet

from hrledger.plans import jobs


def shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for f in Path(folder).rglob("shuffle_*.data")}


def test_writes_remove_their_shuffle_files(spark):
    lake = jobs.new_lake(spark, "test-disk")
    rows = spark.range(1000).selectExpr("id", "DATE'2024-01-01' + CAST(id % 3 AS int) AS datepart")
    before = shuffle_files(spark)
    lake.append(rows, "days", ["datepart"])
    lake.stage(rows.repartition(3, "id"))
    for _ in range(50):  # Spark removes them in the background
        if shuffle_files(spark) <= before:
            break
        time.sleep(0.1)
    assert shuffle_files(spark) <= before
    assert lake.read("days").count() == 1000


def test_tables_are_compressed_with_zstd(spark):
    lake = jobs.new_lake(spark, "test-disk")
    lake.write(spark.range(10), "ids")
    (file, *_) = Path(lake.path("ids").removeprefix("file:")).glob("*.parquet")
    assert parquet.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
