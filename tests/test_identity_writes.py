"""Identity rows of one run belong to one day, so their tables are written without dealing them out by day."""

import datetime as dt

import pytest

from hrledger.plans import jobs
from hrledger.plans.cycle import DailyCycle
from hrledger.sources import catalog, tables

RUN_TS = dt.datetime(2024, 7, 10)


@pytest.fixture
def dealt_out(monkeypatch) -> list[list[str]]:
    """The partition columns of every write that deals its rows out."""
    found = []

    def by_partition(df, partition_by):
        if partition_by:
            found.append(partition_by)
        return df

    monkeypatch.setattr(tables, "_by_partition", by_partition)
    monkeypatch.setattr(catalog, "_by_partition", by_partition)
    return found


def load(lake, folder):
    ids = lake.spark.read.parquet(f"{folder}/identity_accounts.parquet")
    jobs.load_identity(lake, ids, RUN_TS, RUN_TS)
    assert {lake.read(t).count() for t in (jobs.ID_RAW, jobs.ID_STAGE, jobs.ID_INCREMENT)} == {ids.count()}


def test_identity_load_does_not_shuffle_by_day(spark, sf0001, dealt_out):
    load(jobs.new_lake(spark, "test-identity-writes"), sf0001)
    assert dealt_out == []


def test_catalog_tables_take_identity_rows_without_a_shuffle(spark, sf0001, dealt_out):
    load(jobs.new_catalog_lake(spark, "test-identity-catalog"), sf0001)
    assert dealt_out == []


def test_resumable_cycle_writes_the_identity_increment_once(spark, sf0001, monkeypatch):
    staged = []
    stage = tables.Lake.stage
    monkeypatch.setattr(tables.Lake, "stage", lambda lake, df, *more: staged.append(df.columns) or stage(lake, df, *more))
    run = DailyCycle(jobs.new_lake(spark, "test-identity-cycle"), "run", RUN_TS)
    run.identity_load(spark.read.parquet(f"{sf0001}/identity_accounts.parquet"))
    assert staged == []
