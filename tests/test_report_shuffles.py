"""What reports shuffle, and what they send through Spark's driver."""

import pytest

from hrledger.operators import hierarchy
from hrledger.plans import queries as q
from tests.helpers import rows_of


@pytest.fixture
def plan_of(spark):
    """The plan that Spark ran for a table, with all columns written out."""
    before = spark.conf.get("spark.sql.debug.maxToStringFields")
    spark.conf.set("spark.sql.debug.maxToStringFields", "1000")

    def plan(df) -> str:
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()

    yield plan
    spark.conf.set("spark.sql.debug.maxToStringFields", before)


def test_latest_account_rows_carry_only_their_columns(spark, sf0001, plan_of):
    assert "PHONE#" not in plan_of(q.identity_latest_per_account(spark, sf0001))


def test_snapshot_diff_carries_only_compared_columns(spark, sf0001, plan_of):
    assert "PHONE#" not in plan_of(q.identity_snapshot_diff(spark, sf0001))


def test_revocation_latency_carries_only_what_tells_open_accounts(spark, sf0001, plan_of):
    assert "PHONE#" not in plan_of(q.access_revocation_latency(spark, sf0001))


def test_duplicate_accounts_are_told_apart_by_hashes(spark, sf0001, plan_of):
    plan = plan_of(q.identity_duplicate_accounts(spark, sf0001))
    assert not [line for line in plan.splitlines() if "Exchange" in line and "PHONE#" in line]


REPORTING_LINES = [(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, 99)]  # made up for the test


def test_reporting_lines_are_not_broadcast(spark, plan_of):
    current = spark.createDataFrame(REPORTING_LINES, "employee_id int, manager_employee_id int")
    assert "BroadcastExchange" not in plan_of(hierarchy.reporting_chain(current))


def test_steps_to_managers_are_not_broadcast(spark, monkeypatch, plan_of):
    """Each round's steps are written before they are counted, so the plans of the rounds are looked at."""
    frame, plans = type(spark.range(1)), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *more: plans.append(plan_of(df)) or checkpoint(df, *more))
    current = spark.createDataFrame(REPORTING_LINES, "employee_id int, manager_employee_id int")
    assert rows_of(hierarchy.span_of_control(current)) == [(1, 2, 4, 3), (2, 1, 2, 2), (4, 1, 1, 1)]
    assert plans and not any("BroadcastExchange" in plan for plan in plans)
