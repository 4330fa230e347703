"""Feed tables declared in the catalog: written through it, and declared again over their files. Rows are made up for the tests."""

import datetime as dt

from hrledger.plans import jobs, queries
from hrledger.sources.catalog import CatalogLake


def test_catalog_tables_bind_by_name_and_replace_what_they_should(spark):
    made = jobs.new_lake(spark, "test-catalog")
    schema = spark.createDataFrame([], "k int, v string, datepart date").schema
    lake = CatalogLake(spark, made.root, "hrledger_catalog_" + made.root[-12:], {"dated": schema})
    lake.declare()
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")

    def rows(*days):
        return spark.createDataFrame([(f"v{d}", dt.date(2024, 1, d), d) for d in days], "v string, datepart date, k long")

    def kept():
        return sorted(r["k"] for r in lake.read("dated").collect())

    assert lake.read("dated").count() == 0
    lake.append(rows(1, 2), "dated", ["datepart"])
    lake.append(rows(2), "dated", ["datepart"])
    assert kept() == [1, 2, 2]
    lake.overwrite_partitions(lake.read("dated").where("k = 2").distinct(), "dated", ["datepart"])
    assert kept() == [1, 2]
    assert {tuple(r) for r in lake.read("dated").collect()} == {(d, f"v{d}", dt.date(2024, 1, d)) for d in (1, 2)}
    lake.redeclare()
    assert kept() == [1, 2]
    lake.append(rows(4), "dated", ["datepart"])
    assert not lake.replace_unless_empty(rows(3).limit(0), "dated", ["datepart"])
    assert kept() == [1, 2, 4]
    assert lake.replace_unless_empty(rows(3), "dated", ["datepart"])
    assert kept() == [3]
    lake.redeclare()
    assert kept() == [3]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode
