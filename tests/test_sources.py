"""Feed files and catalog tables round-trip through their readers and writers."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hrledger.operators.control import count_records, mark_or_default
from hrledger.plans.inputs import Inputs
from hrledger.schema import DEFAULT_MARK, HR_FEED
from hrledger.sources.tables import Lake


def test_replace_unless_empty_and_partition_scopes(spark):
    lake = Lake(spark, tempfile.mkdtemp(prefix="scopes-", dir="/tmp"))
    day1 = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "k int, datepart date")
    day2 = spark.createDataFrame([(2, dt.date(2024, 1, 2))], "k int, datepart date")
    lake.write(day1, "inc", ["datepart"])
    lake.overwrite_partitions(day2, "inc", ["datepart"])
    assert sorted(r["k"] for r in lake.read("inc").collect()) == [1, 2]
    assert lake.replace_unless_empty(day2, "inc", ["datepart"])
    assert [r["k"] for r in lake.read("inc").collect()] == [2]
    assert not lake.replace_unless_empty(day2.limit(0), "inc", ["datepart"])
    assert [r["k"] for r in lake.read("inc").collect()] == [2]


def test_first_mark_or_default_and_counts(spark, sf0001):
    control = Inputs(spark, sf0001).load_control
    assert mark_or_default(control.limit(0), HR_FEED, DEFAULT_MARK).first()["mark"] == DEFAULT_MARK
    assert mark_or_default(control, HR_FEED, DEFAULT_MARK).first()["mark"] > DEFAULT_MARK
    row = count_records(control, F.col("raw_load_tm").isNull()).first()
    assert row["n_records"] == control.count() and row["n_matching"] >= 1
