"""HR loads of several delivery days. The deliveries are made up from one document of the test tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from hrledger.operators.history import apply_changes
from hrledger.plans import jobs
from hrledger.plans.feeds import all_clean_hr_rows


def test_a_day_costs_only_its_writes(spark, sf0001):
    document = spark.read.parquet(f"{sf0001}/hr_deliveries.parquet").orderBy(F.length("document").desc()).first()["document"]

    def run(n_days):
        days = [dt.datetime(2024, 1, 1, 6) + dt.timedelta(days=k) for k in range(n_days)]
        rows = [(f"f{k}.json", at, document) for k, at in enumerate(days)]
        lake = jobs.new_lake(spark, "test-daily-load")
        group = f"daily-load-{n_days}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            jobs.run_daily(lake, spark.createDataFrame(rows, "file_name string, delivered_at timestamp, document string"), None, days[-1], consolidate_history=False)
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        marks = jobs.read_table(lake, jobs.CONTROL, jobs.CONTROL_SCHEMA).orderBy("raw_load_tm").collect()
        assert [r["raw_load_tm"] for r in marks] == days
        assert {r["file_name"] for r in jobs.read_table(lake, jobs.HR_INCREMENT, jobs.HR_SCHEMA).collect()} == {f"f{n_days - 1}.json"}
        assert jobs.read_table(lake, jobs.HR_STAGE, jobs.HR_SCHEMA).select("file_name").distinct().count() == n_days
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert run(6) - run(2) <= 4 * 6
