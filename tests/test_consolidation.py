"""The consolidated history against a plain-Python, change-by-change application of the rules."""

import datetime as dt
import re

import duckdb
import pytest

from hrledger.plans import queries as q
from hrledger.schema import (CARRIED, CARRIED_TYPES, HISTORY_COLUMNS, HR_FIELDS, HR_INT_COLUMNS, HR_PAYLOAD,
                             HR_TS_COLUMNS, OPEN_END, PLACEHOLDERS)
from tests.helpers import rows_of
from tests.test_hr_feed import as_int, as_ts, flat

RUN_TS = dt.datetime(2024, 7, 10)
FROM_HR = {"preferred_first_name": "preferred_name_first_name", "preferred_middle_name": "preferred_name_middle_name",
           "preferred_last_name": "preferred_name_last_name", "job_title": "position_title"}
FROM_ID = {"office_address": "ADDRESS", "email_work": "EMAIL_ADDRESS", "rsa_email_work": "EMAIL_ADDRESS",
           "rsa_unique_personel_id": "UPN"}


def nulls_first(v):
    return (v is not None, v if v is not None else 0)


def usable(c, v):
    if v is None:
        return False
    return not (CARRIED_TYPES[c] == "string" and v.upper() == "NULL")


def cleaned_hr(folder, use_mark=True):
    mark = duckdb.sql(f"""SELECT max(raw_load_tm) FROM read_parquet('{folder}/load_control.parquet')
        WHERE business_name = 'HR' AND table_name = 'hr_stage' AND stage = 'raw'""").fetchall()[0][0]
    mark = mark if use_mark else None
    cols = [f[1] for f in HR_FIELDS]
    out = []
    for name, at, i, *vals in flat(folder):
        r = {}
        for c, v in zip(cols, vals):
            r[c] = as_int(v) if c in HR_INT_COLUMNS else as_ts(v) if c in HR_TS_COLUMNS else v
            if c not in HR_INT_COLUMNS and c not in HR_TS_COLUMNS and c != "employee_id" and v is not None \
                    and v.upper() == "NULL":
                r[c] = None
        if all(r[c] is None for c in HR_PAYLOAD) or (mark is not None and at <= mark):
            continue
        r.update(load_datetime=at, file_name=name, record_no=i)
        out.append(r)
    return out


def accounts_by_day(folder):
    """Per snapshot day (yyyyMMdd text), the accounts of each employee id."""
    rows = duckdb.sql(f"""SELECT file_name, "USER_ID", "ADDRESS", "EMAIL_ADDRESS", "UPN"
        FROM read_parquet('{folder}/identity_accounts.parquet')""").fetchall()
    days = {}
    for name, uid, addr, email, upn in rows:
        emp = as_int(uid) if uid is not None else None
        if emp is not None:
            day = re.search(r"[0-9]{8}", name).group(0)
            days.setdefault(day, {}).setdefault(emp, []).append({"ADDRESS": addr, "EMAIL_ADDRESS": email, "UPN": upn})
    return days


def latest_accounts(folder):
    days = accounts_by_day(folder)
    return days[max(days)]


def history_rows(folder):
    rel = duckdb.sql(f"SELECT {', '.join(HISTORY_COLUMNS)} FROM read_parquet('{folder}/employee_history.parquet')")
    return [dict(zip(HISTORY_COLUMNS, r)) for r in rel.fetchall()]


def expected_history(folder, hist=None, hr=None, accounts_of=None):
    """History after applying every change in order; by default the pending batch against the latest snapshot."""
    if accounts_of is None:
        latest = latest_accounts(folder)

        def accounts_of(r):
            return latest.get(r["employee_id"], [])
    changes = {}
    for r in cleaned_hr(folder) if hr is None else hr:
        if r["employee_id"] is None:
            continue
        for acc in accounts_of(r):
            ch = {}
            for c in CARRIED:
                if c in PLACEHOLDERS:
                    ch[c] = " "
                elif c in FROM_ID:
                    ch[c] = acc[FROM_ID[c]]
                else:
                    ch[c] = r[FROM_HR.get(c, c)]
            ch.update(load_datetime=r["load_datetime"], datepart=r["load_datetime"].date(),
                      _order=(nulls_first(r["load_datetime"]), nulls_first(r["file_name"]),
                              nulls_first(r["record_no"]), nulls_first(acc["UPN"]),
                              nulls_first(acc["EMAIL_ADDRESS"]), nulls_first(acc["ADDRESS"])))
            changes.setdefault(r["employee_id"], []).append(ch)
    hist = history_rows(folder) if hist is None else hist
    by_key = {}
    for h in hist:
        by_key.setdefault(h["employee_id"], []).append(h)
    out = [h for h in hist if h["employee_id"] not in changes]
    for key, chs in changes.items():
        chs.sort(key=lambda x: x["_order"])
        rows = by_key.get(key, [])
        active = [h for h in rows if h["active_ind"] is not None and h["active_ind"] != "N"]
        if rows and not active:
            out.extend(rows)
            continue
        prev = None
        if active:
            prev = sorted(active, key=lambda h: (-h["effective_startdate"].timestamp(), -h["datepart"].toordinal(),
                                                  h["load_datetime"] is not None,
                                                  -(h["load_datetime"].timestamp() if h["load_datetime"] else 0),
                                                  nulls_first(h["position_title"])))[0]
            first_ld = chs[0]["load_datetime"] or RUN_TS
            for h in rows:
                if h in active:
                    h = dict(h, active_ind="N",
                             effective_enddate=dt.datetime.combine(first_ld.date() - dt.timedelta(days=1), dt.time()))
                out.append(h)
        for n, ch in enumerate(chs):
            start = ch["load_datetime"] or RUN_TS
            vals = {c: (ch[c] if prev is None or usable(c, ch[c]) else prev[c]) for c in CARRIED}
            nxt = chs[n + 1]["load_datetime"] if n + 1 < len(chs) else None
            row = dict(employee_id=key, **vals, active_ind="Y" if nxt is None else "N", effective_startdate=start,
                       effective_enddate=OPEN_END if nxt is None else
                       dt.datetime.combine(nxt.date() - dt.timedelta(days=1), dt.time()),
                       load_datetime=ch["load_datetime"], datepart=ch["datepart"])
            out.append(row)
            prev = row
    return sorted((tuple(r[c] for c in HISTORY_COLUMNS) for r in out), key=repr)


def accounts_of_day(folder):
    days = accounts_by_day(folder)
    ordered = sorted(days)

    def of(r):
        day = r["load_datetime"].strftime("%Y%m%d")
        usable_days = [d for d in ordered if d <= day]
        return days[usable_days[-1]].get(r["employee_id"], []) if usable_days else []

    return of


def test_rebuild_matches_python(spark, sf001):
    expected = expected_history(sf001, hist=[], hr=cleaned_hr(sf001, use_mark=False), accounts_of=accounts_of_day(sf001))
    assert rows_of(q.history_rebuild_from_changes(spark, sf001)) == expected


def test_replay_matches_python(spark, sf0001):
    expected = expected_history(sf0001, accounts_of=accounts_of_day(sf0001))
    assert rows_of(q.replay_daily_runs(spark, sf0001)) == expected


def folded_changes(folder):
    """The pending batch folded to one record per employee, each joined to one account."""
    rows = duckdb.sql(f"""SELECT file_name, "ID", "USER_ID", "ADDRESS", "EMAIL_ADDRESS", "UPN", "Load_Datetime"
        FROM read_parquet('{folder}/identity_accounts.parquet')""").fetchall()
    day = max(re.search(r"[0-9]{8}", r[0]).group(0) for r in rows)
    states = {}
    for name, acc_id, uid, addr, email, upn, ld in rows:
        if re.search(r"[0-9]{8}", name).group(0) != day:
            continue
        key = (ld is not None, ld or dt.datetime.min, tuple(-1 if v is None else 0 for v in (upn, email, addr)))
        cand = (key, (upn, email, addr), {"ID": acc_id, "USER_ID": uid, "ADDRESS": addr, "EMAIL_ADDRESS": email,
                                           "UPN": upn})
        best = states.get(acc_id)
        if best is None or (cand[0][0], cand[0][1]) > (best[0][0], best[0][1]) or (
                (cand[0][0], cand[0][1]) == (best[0][0], best[0][1])
                and tuple(nulls_first(v) for v in cand[1]) < tuple(nulls_first(v) for v in best[1])):
            states[acc_id] = cand
    by_emp = {}
    for _, _, acc in states.values():
        emp = as_int(acc["USER_ID"]) if acc["USER_ID"] is not None else None
        if emp is not None and (emp not in by_emp or acc["ID"] < by_emp[emp]["ID"]):
            by_emp[emp] = acc
    folded = {}
    for r in sorted(cleaned_hr(folder), key=lambda r: (r["load_datetime"], r["file_name"], r["record_no"])):
        if r["employee_id"] is None:
            continue
        cur = folded.setdefault(r["employee_id"], {"employee_id": r["employee_id"]})
        for c, v in r.items():
            if c in ("file_name", "record_no"):
                continue
            if v is not None or c not in cur:
                cur[c] = v if v is not None else cur.get(c)
        cur["load_datetime"] = max(cur["load_datetime"], r["load_datetime"])
    out = []
    for emp, r in folded.items():
        if emp in by_emp:
            out.append(dict(r, file_name="", record_no=0))
    return out, by_emp


def test_merge_batch_matches_python(spark, sf001):
    hr, by_emp = folded_changes(sf001)
    expected = expected_history(sf001, hr=hr, accounts_of=lambda r: [by_emp[r["employee_id"]]])
    assert rows_of(q.scd2_merge_batch(spark, sf001)) == expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hr_without_identity_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    latest = latest_accounts(folder)
    expected = sorted(
        ((r["file_name"], r["record_no"], r["load_datetime"], r["employee_id"]) for r in cleaned_hr(folder)
         if r["employee_id"] is None or r["employee_id"] not in latest),
        key=repr,
    )
    assert rows_of(q.hr_without_identity(spark, folder)) == expected


def latest_states(folder):
    """Account states (one per ID) of the latest snapshot day, read with DuckDB."""
    rows = duckdb.sql(f"""
        WITH d AS (SELECT regexp_extract(file_name, '([0-9]{{8}})', 1) AS day, * FROM
                   read_parquet('{folder}/identity_accounts.parquet'))
        SELECT "ID", "USER_ID", "UPN", "IS_TERMINATED" FROM (
          SELECT *, row_number() OVER (PARTITION BY "ID" ORDER BY "Load_Datetime" DESC NULLS LAST, "UPN" NULLS FIRST,
                                       "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST) AS rn
          FROM d WHERE day = (SELECT max(day) FROM d)) WHERE rn = 1""").fetchall()
    return [dict(zip(["ID", "USER_ID", "UPN", "IS_TERMINATED"], r)) for r in rows]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_terminated_access_review_matches_python(spark, request, which):
    from hrledger.plans.reference_sql import CURRENT_EMPLOYEE_SNAPSHOT_SQL
    from tests.helpers import duck_rows

    folder = request.getfixturevalue(which)
    status = {}
    for r in sorted(cleaned_hr(folder, use_mark=False), key=lambda r: (r["load_datetime"], r["file_name"],
                                                                        r["record_no"])):
        if r["employee_id"] is not None and r["active_status"] is not None:
            status[r["employee_id"]] = r["active_status"]
    cols, current = duck_rows(folder, CURRENT_EMPLOYEE_SNAPSHOT_SQL)
    for row in current:
        rec = dict(zip(cols, row))
        if rec["employee_id"] not in status and rec["active_status"] is not None:
            status[rec["employee_id"]] = rec["active_status"]
    expected = []
    for acc in latest_states(folder):
        emp = as_int(acc["USER_ID"]) if acc["USER_ID"] is not None else None
        st = status.get(emp)
        if st is None or st.strip(" ").lower() != "terminated":
            continue
        if acc["IS_TERMINATED"] is not None and acc["IS_TERMINATED"].strip(" ").lower() == "true":
            continue
        expected.append((emp, acc["ID"], acc["UPN"], st, acc["IS_TERMINATED"]))
    assert rows_of(q.terminated_access_review(spark, folder)) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_orphan_accounts_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    known = {r["employee_id"] for r in history_rows(folder)}
    known |= {as_int(row[3]) for row in flat(folder) if row[3] is not None}
    rows = duckdb.sql(f"""
        WITH d AS (SELECT regexp_extract(file_name, '([0-9]{{8}})', 1) AS day, * FROM
                   read_parquet('{folder}/identity_accounts.parquet'))
        SELECT "ID", "USER_ID", "UPN", "WORKERTYPE" FROM (
          SELECT *, row_number() OVER (PARTITION BY "ID" ORDER BY "Load_Datetime" DESC NULLS LAST, "UPN" NULLS FIRST,
                                       "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST) AS rn
          FROM d WHERE day = (SELECT max(day) FROM d)) WHERE rn = 1""").fetchall()
    expected = []
    for acc_id, uid, upn, wt in rows:
        emp = as_int(uid) if uid is not None else None
        if emp is None:
            expected.append((acc_id, uid, upn, wt, "no_employee_id"))
        elif emp not in known:
            expected.append((acc_id, uid, upn, wt, "unknown_employee"))
    assert rows_of(q.identity_orphan_accounts(spark, folder)) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_new_hires_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    latest = {}
    for r in sorted(cleaned_hr(folder, use_mark=False), key=lambda r: (r["load_datetime"], r["file_name"],
                                                                        r["record_no"])):
        if r["employee_id"] is None:
            continue
        cur = latest.setdefault(r["employee_id"], {"hire_date": None, "location": None, "worker_type": None})
        for c in cur:
            if r[c] is not None:
                cur[c] = r[c]
    groups = {}
    for v in latest.values():
        if v["hire_date"] is None:
            continue
        key = (v["hire_date"].date().replace(day=1), v["location"])
        n, k = groups.get(key, (0, 0))
        contingent = v["worker_type"] is not None and v["worker_type"].strip(" ").lower() == "contingent worker"
        groups[key] = (n + 1, k + int(contingent))
    expected = sorted(((m, loc, n, k) for (m, loc), (n, k) in groups.items()), key=repr)
    assert rows_of(q.new_hires_by_month(spark, folder)) == expected


def test_increment_after_daily_runs_matches_python(spark, sf0001):
    cols = [f[1] for f in HR_FIELDS]
    rows = cleaned_hr(sf0001)
    last_day = max(r["load_datetime"].date() for r in rows)
    expected = sorted(
        (tuple(r[c] for c in cols) + (r["load_datetime"], r["file_name"], r["record_no"], last_day)
         for r in rows if r["load_datetime"].date() == last_day),
        key=repr,
    )
    assert rows_of(q.hr_increment_after_daily_runs(spark, sf0001)) == expected


def test_held_changes_match_python(spark, sf0001):
    """Every change without an account waits until a later day's snapshot lists the employee."""
    snapshots = accounts_by_day(sf0001)
    records = cleaned_hr(sf0001)
    expected, held = history_rows(sf0001), []
    for day in sorted({r["load_datetime"].strftime("%Y%m%d") for r in records}) + [None]:
        usable_days = [d for d in snapshots if day is None or d <= day]
        accounts = snapshots[max(usable_days)] if usable_days else {}
        offered = held + [r for r in records if r["load_datetime"].strftime("%Y%m%d") == day and r["employee_id"] is not None]
        matched = [r for r in offered if r["employee_id"] in accounts]
        held = [r for r in offered if r["employee_id"] not in accounts]
        rows = expected_history(sf0001, hist=expected, hr=matched, accounts_of=lambda r: accounts[r["employee_id"]])
        expected = [dict(zip(HISTORY_COLUMNS, row)) for row in rows]
    assert rows_of(q.merge_held_changes(spark, sf0001)) == rows
