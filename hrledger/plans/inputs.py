"""The four input tables of a deployment, read from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrledger.schema import HISTORY_COLUMNS, HISTORY_TYPES
from hrledger.session import use_utc


class Inputs:
    """``hr_deliveries``, ``identity_accounts``, ``employee_history`` and ``load_control`` under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def hr_deliveries(self) -> DataFrame:
        return self.table("hr_deliveries")

    @property
    def identity_accounts(self) -> DataFrame:
        return self.table("identity_accounts")

    @property
    def load_control(self) -> DataFrame:
        return self.table("load_control")

    @property
    def employee_history(self) -> DataFrame:
        """The history with its times as UTC timestamps, columns in stored order."""
        h = self.table("employee_history")
        return h.select(*[F.col(c).cast(HISTORY_TYPES[c]).alias(c) for c in HISTORY_COLUMNS])
