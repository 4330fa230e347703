"""Mark history, reconciliation, stale values and revocation latency against plain Python."""

import datetime as dt
import json
import re

import duckdb
import pytest

from hrledger.operators.load_audit import stale_overwrites
from hrledger.plans import queries as q
from hrledger.plans.feeds import all_clean_hr_rows
from hrledger.schema import DEFAULT_MARK, HR_PAYLOAD
from tests.helpers import rows_of
from tests.test_consolidation import cleaned_hr, history_rows, latest_accounts
from tests.test_hr_feed import as_int

FOLDERS = pytest.mark.parametrize("which", ["sf001", "odd"])


def table(folder, name, columns="*"):
    return duckdb.sql(f"SELECT {columns} FROM read_parquet('{folder}/{name}.parquet')").fetchall()


def first_mark(folder):
    marks = [m for b, t, s, m in table(folder, "load_control", "business_name, table_name, stage, raw_load_tm") if (b, t, s) == ("HR", "hr_stage", "raw") and m]
    return max(marks, default=DEFAULT_MARK)


def file_day(name):
    """The day that the first run of exactly eight digits names."""
    run = re.search(r"(?<![0-9])[0-9]{8}(?![0-9])", name)
    try:
        return dt.datetime.strptime(run[0], "%Y%m%d").date() if run else None
    except ValueError:
        return None


@FOLDERS
def test_mark_history(spark, request, which):
    folder = request.getfixturevalue(which)
    files = table(folder, "hr_deliveries", "file_name, delivered_at, document")
    kept, mark, expected = [r["load_datetime"] for r in cleaned_hr(folder, use_mark=False)], first_mark(folder), []
    for day in sorted({at.date() for _, at, _ in files}):
        before, today = mark, [f for f in files if f[1].date() == day]
        mark = max([mark] + [at for at in kept if at.date() == day])
        late = sum(file_day(name) is not None and file_day(name) < day for name, _, _ in today)
        resent = sum(any(text == other and earlier < at for _, earlier, other in files) for _, at, text in today)
        expected.append((day, before, mark, len(today), sum(at <= before for _, at, _ in today), late, resent))
    assert rows_of(q.hr_mark_history(spark, folder)) == sorted(expected, key=repr)


@FOLDERS
def test_every_record_is_accounted_for(spark, request, which):
    folder = request.getfixturevalue(which)
    kept = {(r["file_name"], r["load_datetime"], r["record_no"]): r["employee_id"] for r in cleaned_hr(folder, use_mark=False)}
    known, mark, active = latest_accounts(folder), first_mark(folder), {}
    for r in history_rows(folder):
        active[r["employee_id"]] = active.get(r["employee_id"], False) or r["active_ind"] not in (None, "N")
    expected = []
    for name, at, text in table(folder, "hr_deliveries", "file_name, delivered_at, document"):
        try:
            records = next((v for k, v in json.loads(text).items() if k.lower() == "report_entry"), None) or []
        except ValueError:
            expected.append((name, at) + (None,) * 6)
            continue
        steps = [0] * 5
        for k in range(len(records)):
            employee = kept.get((name, at, k))
            steps[0 if at <= mark else 1 if (name, at, k) not in kept else 2 if employee not in known else 3 if active.get(employee) is False else 4] += 1
        expected.append((name, at, len(records), *steps))
    assert rows_of(q.hr_load_reconciliation(spark, folder)) == sorted(expected, key=repr)


@FOLDERS
def test_stale_overwrites(spark, request, which):
    folder = request.getfixturevalue(which)
    fields = {}
    for r in cleaned_hr(folder, use_mark=False):
        for c in HR_PAYLOAD:
            if r["employee_id"] is not None and r[c] is not None:
                value = r[c].strftime("%Y-%m-%d %H:%M:%S") if isinstance(r[c], dt.datetime) else str(r[c])
                landed = (r["load_datetime"], r["file_name"], r["record_no"], value)
                fields.setdefault((r["employee_id"], c), []).append((file_day(r["file_name"]) or r["load_datetime"].date(), landed))
    expected = []
    for key, found in fields.items():
        current, newest = max(landed for _, landed in found), max(found)[1]
        if current[3] != newest[3]:
            expected.append((*key, current[3], newest[3], current[1], newest[1]))
    assert rows_of(q.hr_stale_overwrites(spark, folder)) == sorted(expected, key=repr)


def test_late_file_overwrites_newer_values(spark):
    """Made-up deliveries: a file of the first day lands last and changes three fields, one of them to the same value."""
    old, new, plain = "hr_20240101.json", "hr_20240105.json", "no_day.json"
    records = [
        (new, dt.datetime(2024, 1, 5), {"Employee_ID": "7", "First_Name": "Eva", "Hire_Date": "2024-01-05", "Location": "Rome", "Job_Code": "A"}),
        (old, dt.datetime(2024, 1, 9), {"Employee_ID": "7", "First_Name": "Ada", "Hire_Date": "2023-12-31", "Location": "Rome", "Job_Code": None}),
        (plain, dt.datetime(2024, 1, 2), {"Employee_ID": "8", "First_Name": "Bo"}),
        (old, dt.datetime(2024, 1, 3), {"Employee_ID": "8", "First_Name": "Cy"}),
    ]
    rows = [(name, at, json.dumps({"Report_Entry": [record]})) for name, at, record in records]
    deliveries = spark.createDataFrame(rows, "file_name string, delivered_at timestamp, document string")
    found = rows_of(stale_overwrites(all_clean_hr_rows(deliveries)))
    assert found == sorted([
        (7, "first_name", "Ada", "Eva", old, new), (7, "hire_date", "2023-12-31 00:00:00", "2024-01-05 00:00:00", old, new), (8, "first_name", "Cy", "Bo", old, plain),
    ], key=repr)


@FOLDERS
def test_revocation_latency(spark, request, which):
    folder = request.getfixturevalue(which)
    last, low = {}, dt.datetime.min
    for employee, start, part, load, left in table(folder, "employee_org_history", "employee_id, effective_startdate, datepart, load_datetime, terminated_at"):
        last[employee] = max(last.get(employee, ()), (start, part, load or low, left or low))
    order = '"Load_Datetime" DESC NULLS LAST, "UPN" NULLS FIRST, "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST'
    states = duckdb.sql(f"""SELECT day, "ID", "USER_ID", "IS_TERMINATED" FROM (
        SELECT *, row_number() OVER (PARTITION BY day, "ID" ORDER BY {order}) AS n
        FROM (SELECT *, regexp_extract(file_name, '([0-9]{{8}})', 1) AS day FROM read_parquet('{folder}/identity_accounts.parquet'))) WHERE n = 1""").fetchall()
    snapshots = {}
    for day, account, user, ended in states:
        snapshots.setdefault(dt.datetime.strptime(day, "%Y%m%d").date(), {})[account] = (as_int(user) if user else None, (ended or "").strip(" ").lower() == "true")
    expected = []
    for employee, (_, _, _, left) in last.items():
        listed = [d for d in snapshots if left != low and d <= left.date()]
        for account in [a for a, (user, _) in snapshots[max(listed)].items() if user == employee] if listed else []:
            shut = min((d for d in snapshots if d >= left.date() and (account not in snapshots[d] or snapshots[d][account][1])), default=None)
            expected.append((employee, account, left, shut, (shut - left.date()).days if shut else None))
    assert expected and rows_of(q.access_revocation_latency(spark, folder)) == sorted(expected, key=repr)
