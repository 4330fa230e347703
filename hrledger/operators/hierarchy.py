"""Reporting lines over the current employees.

Every employee walks up its chain of managers one level per round. A round
is one join of the still-walking frontier with the manager edges, so the
number of rounds is the depth of the deepest chain (not the number of
employees), and each round's frontier is checkpointed to cut lineage. The
joins are merge joins: a broadcast would pass the edges through Spark's driver in every round. A walk
stops at the top (no manager, or oneself), at a manager with no current
row (broken) or on reaching an employee already on its path (cycle). The
steps taken are kept as (report, manager, distance) rows, from which the
span of control of every manager is an aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrledger.schema import HR_KEY

OK, BROKEN, CYCLE = "ok", "broken", "cycle"


def walk_up(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Walk each current employee's chain to the top.

    Returns ``(outcome, steps)``: ``outcome`` has employee_id, top_manager_id,
    depth and status; ``steps`` has employee_id, manager_id and distance for
    every manager reached along a current-row edge.
    """
    spark = current.sparkSession
    edges = current.select(F.col(HR_KEY).alias("_node"), F.col("manager_employee_id").alias("_node_mgr")).checkpoint()
    frontier = edges.select(
        F.col("_node").alias("start"), F.col("_node").alias("cur"), F.col("_node_mgr").alias("mgr"),
        F.lit(0).alias("depth"), F.array(F.col("_node")).alias("path"),
    )
    outcome_schema = "employee_id int, top_manager_id int, depth int, status string"
    step_schema = "employee_id int, manager_id int, distance int"
    outcomes: list[DataFrame] = []
    steps: list[DataFrame] = []
    while True:
        frontier = frontier.checkpoint()
        if frontier.isEmpty():
            break
        at_top = F.col("mgr").isNull() | (F.col("mgr") == F.col("cur"))
        outcomes.append(
            frontier.where(at_top).select(
                F.col("start").alias("employee_id"), F.col("cur").alias("top_manager_id"), "depth", F.lit(OK).alias("status")
            )
        )
        moving = frontier.where(~at_top).join(edges.hint("merge"), F.col("mgr") == F.col("_node"), "left")
        unknown = F.col("_node").isNull()
        looped = ~unknown & F.array_contains(F.col("path"), F.col("mgr"))
        outcomes.append(
            moving.where(unknown).select(
                F.col("start").alias("employee_id"), F.col("mgr").alias("top_manager_id"),
                (F.col("depth") + 1).alias("depth"), F.lit(BROKEN).alias("status"),
            )
        )
        outcomes.append(
            moving.where(looped).select(
                F.col("start").alias("employee_id"), F.lit(None).cast("int").alias("top_manager_id"),
                (F.col("depth") + 1).alias("depth"), F.lit(CYCLE).alias("status"),
            )
        )
        advancing = moving.where(~unknown & ~looped)
        steps.append(
            advancing.select(
                F.col("start").alias("employee_id"), F.col("mgr").alias("manager_id"),
                (F.col("depth") + 1).alias("distance"),
            ).checkpoint()
        )
        frontier = advancing.select(
            "start", F.col("mgr").alias("cur"), F.col("_node_mgr").alias("mgr"), (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.array(F.col("mgr"))).alias("path"),
        )
    outcome = spark.createDataFrame([], outcome_schema)
    for o in outcomes:
        outcome = outcome.unionByName(o)
    step_rows = spark.createDataFrame([], step_schema)
    for s in steps:
        step_rows = step_rows.unionByName(s)
    return outcome, step_rows


def reporting_chain(current: DataFrame) -> DataFrame:
    """Per current employee: top of its reporting line, steps taken and status."""
    outcome, _ = walk_up(current)
    return outcome.select(
        F.col("employee_id").cast("int"), F.col("top_manager_id").cast("int"), F.col("depth").cast("int"), "status"
    )


def span_of_control(current: DataFrame) -> DataFrame:
    """Per manager with direct reports: direct reports, all reports below, and the longest path up to them."""
    _, steps = walk_up(current)
    return steps.groupBy(F.col("manager_id")).agg(
        F.count_if(F.col("distance") == 1).alias("direct_reports"),
        F.count_distinct("employee_id").alias("total_reports"),
        F.max("distance").cast("int").alias("max_depth"),
    ).where(F.col("direct_reports") > 0)
