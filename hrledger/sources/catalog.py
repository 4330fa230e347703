"""A lake whose tables are declared in the session catalog and written through it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.session import setting, shuffles_dropped
from hrledger.sources.files import create_table, recreate_table
from hrledger.sources.tables import Lake, _by_partition


def overwrite_mode(spark: SparkSession, mode: str):
    """Inserts into catalog tables take the overwrite mode from the session only, so it is set there and put back."""
    return setting(spark, "spark.sql.sources.partitionOverwriteMode", mode)


class CatalogLake(Lake):
    """A lake with external tables in the catalog database ``database``.

    ``tables`` gives each declared table's columns; those with a ``datepart`` are partitioned by it. Rows are bound to columns
    by name and cast to the declared types. Tables that are not declared stay plain folders.
    """

    def __init__(self, spark: SparkSession, root: str, database: str, tables: dict[str, T.StructType]):
        super().__init__(spark, root)
        self.database = database
        self.tables = tables

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def partitions(self, name: str) -> list[str]:
        return [c for c in self.tables[name].fieldNames() if c == "datepart"]

    def declare(self) -> None:
        """Declare every table that the catalog doesn't have yet."""
        for name, schema in self.tables.items():
            create_table(self.spark, self.table_name(name), schema, self.path(name), self.partitions(name))

    def redeclare(self) -> None:
        """Drop all tables from the catalog and declare them again over their files, with all partitions."""
        for name, schema in self.tables.items():
            recreate_table(self.spark, self.table_name(name), schema, self.path(name), self.partitions(name))

    def exists(self, name: str) -> bool:
        return name in self.tables or super().exists(name)

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        return self.spark.table(self.table_name(name)) if name in self.tables else super().read(name, schema)

    def typed(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read(name).select(*schema.fieldNames()) if name in self.tables else super().typed(name, schema)

    def _save(self, df: DataFrame, name: str, partition_by: list[str] | None, mode: str, overwrite: str = "static", grouped: bool = False) -> None:
        if name not in self.tables:
            super()._save(df, name, partition_by, mode, overwrite, grouped)
            return
        rows = df.select(*(F.col(f.name).cast(f.dataType) for f in self.tables[name]))
        with overwrite_mode(self.spark, overwrite), shuffles_dropped(self.spark):
            (rows if grouped else _by_partition(rows, self.partitions(name))).write.insertInto(self.table_name(name), overwrite=mode == "overwrite")
