"""Hierarchy walks, the overlap sweep, the sparse-update fold and the estimates."""

import datetime as dt
import itertools
import math
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from hrledger.operators import hierarchy
from hrledger.operators.fold import latest_values
from hrledger.operators.history_reports import integrity_report
from hrledger.plans import feeds
from hrledger.plans import queries as q
from hrledger.plans.inputs import Inputs
from tests.helpers import rows_of


def walk(mgr, e):
    path, cur, depth = [e], e, 0
    while True:
        m = mgr[cur]
        if m is None or m == cur:
            return (e, cur, depth, "ok"), path
        if m not in mgr:
            return (e, m, depth + 1, "broken"), path
        if m in path:
            return (e, None, depth + 1, "cycle"), path
        path.append(m)
        cur, depth = m, depth + 1


def test_hierarchy_matches_walk(spark):
    # Made-up reporting lines: a tree, a self-manager, a broken link and a cycle with a tail.
    mgr = {1: None, 2: 1, 3: 1, 4: 2, 5: 4, 6: 6, 7: 99, 8: 9, 9: 10, 10: 8, 11: 8, 12: 11}
    df = spark.createDataFrame([(k, v) for k, v in mgr.items()], "employee_id int, manager_employee_id int")
    expected = sorted((walk(mgr, e)[0] for e in mgr), key=repr)
    assert rows_of(hierarchy.reporting_chain(df)) == expected
    reports = {}
    for e in mgr:
        _, path = walk(mgr, e)
        for dist, m in enumerate(path[1:], start=1):
            reports.setdefault(m, []).append((e, dist))
    span = []
    for m, rs in reports.items():
        direct = sum(1 for _, d in rs if d == 1)
        if direct:
            span.append((m, direct, len({e for e, _ in rs if e != m}), max(d for _, d in rs)))
    assert rows_of(hierarchy.span_of_control(df)) == sorted(span, key=repr)


def test_overlap_sweep_matches_pairs(spark):
    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    rows = []
    for key in range(1, 40):
        for _ in range(rnd.randint(1, 6)):
            s = base + dt.timedelta(days=rnd.randint(0, 20))
            e = s + dt.timedelta(days=rnd.randint(-3, 10))
            rows.append((key, s, e, rnd.choice(["Y", "N", None])))
    rows += rows[:5]
    df = spark.createDataFrame(rows, "employee_id int, effective_startdate timestamp, effective_enddate timestamp, active_ind string")
    expected = []
    for key, grp in itertools.groupby(sorted(rows, key=lambda r: r[0]), key=lambda r: r[0]):
        g = list(grp)
        n_active = sum(1 for r in g if r[3] is not None and r[3] != "N")
        ebs = sum(1 for r in g if r[2] < r[1])
        ov = sum(
            1 for a, b in itertools.combinations(g, 2)
            if (a[1] <= b[1] < a[2]) or (b[1] <= a[1] < b[2])
        )
        if n_active != 1 or ebs > 0 or ov > 0:
            expected.append((key, len(g), n_active, ebs, ov))
    assert rows_of(integrity_report(df)) == sorted(expected, key=repr)


def test_fold_of_two_runs_equals_fold_of_all(spark, sf001):
    rows = feeds.all_clean_hr_rows(Inputs(spark, sf001).hr_deliveries)
    whole = latest_values(rows)
    cut = dt.datetime(2024, 3, 15)
    first = latest_values(rows.where(F.col("load_datetime") < cut))
    second = rows.where(F.col("load_datetime") >= cut)
    carried = first.withColumnRenamed("last_load_datetime", "load_datetime").withColumns(
        {"file_name": F.lit(""), "record_no": F.lit(-1)}
    )
    refolded = latest_values(carried.unionByName(second.select(*carried.columns)))
    assert rows_of(refolded) == rows_of(whole)


def test_distinct_estimate_bounds(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in q.approx_distinct_accounts_by_department(spark, sf001).collect()}
    exact = duckdb.sql(f"""
        SELECT strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d')::DATE, "DEPARTMENT", count(DISTINCT "ID")
        FROM read_parquet('{sf001}/identity_accounts.parquet') GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for day, dept, n in exact:
        est = got[(day, dept)]
        assert est == n if n <= 100 else abs(est - n) <= 0.05 * n


def test_tenure_quantiles_are_values_near_rank(spark, sf001):
    cur = q.current_employee_snapshot(spark, sf001)
    hist = Inputs(spark, sf001).employee_history.select("employee_id", "hire_date")
    rows = q.approx_tenure_quantiles_by_location(spark, sf001).collect()
    snap = {r["employee_id"]: r["location"] for r in cur.collect()}
    hires = {}
    for r in q.history_reports.current_versions(Inputs(spark, sf001).employee_history).collect():
        if r["hire_date"] is not None:
            days = math.floor((dt.datetime(2024, 1, 1) - r["hire_date"]).total_seconds() / 86400)
            hires.setdefault(r["location"], []).append(days)
    assert hist is not None and snap
    for r in rows:
        vals = sorted(hires[r["location"]])
        n = len(vals)
        assert r["n_employees"] == n
        for quant, got in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            assert got in vals
            target = math.ceil(quant * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_small_groups_without_department_are_counted_exactly(spark):
    """Made-up accounts: 30 snapshot days with 100 accounts each that name no department."""
    from hrledger.operators.identity_reports import distinct_accounts_estimate

    rows = spark.range(3000).selectExpr(
        "id as ID", "cast(null as string) as DEPARTMENT",
        "concat('identity_accounts_202401', lpad(cast(id % 30 + 1 as string), 2, '0'), '_r00') as file_name",
    )
    assert {r["est_accounts"] for r in distinct_accounts_estimate(rows).collect()} == {100}
