"""HR document parsing, gates and typing against a plain-Python reading of the same files."""

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from hrledger.plans import queries as q
from hrledger.schema import HR_FIELDS, HR_INT_COLUMNS, HR_PAYLOAD, HR_TS_COLUMNS
from tests.helpers import rows_of

SOURCE = {dst: src for src, dst, _ in HR_FIELDS}


def deliveries(folder):
    return duckdb.sql(f"SELECT file_name, delivered_at, document FROM read_parquet('{folder}/hr_deliveries.parquet')").fetchall()


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def records(doc):
    try:
        parsed = json.loads(doc)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    entries = None
    for k, v in parsed.items():
        if k.lower() == "report_entry":
            entries = v
            break
    out = []
    for rec in entries or []:
        low = {}
        for k, v in rec.items():
            if low.get(k.lower()) is None:
                low[k.lower()] = text(v)
        out.append(low)
    return out


def flat(folder):
    rows = []
    for name, at, doc in deliveries(folder):
        recs = records(doc)
        for i, r in enumerate(recs or []):
            rows.append((name, at, i, *[r.get(SOURCE[c].lower()) for c in [f[1] for f in HR_FIELDS]]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_flatten_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    assert rows_of(q.hr_records_flatten(spark, folder)) == flat(folder)


def as_int(v):
    if v is None:
        return None
    t = v.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def as_ts(v):
    if v is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        try:
            return dt.datetime.fromisoformat(v)
        except ValueError:
            return None
    m = re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(Z|[+-][0-9]{2}:?[0-9]{2})?", v)
    if not m:
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def test_landing_types_match_python(spark, sf001):
    cols = [f[1] for f in HR_FIELDS]
    expected = []
    for row in flat(sf001):
        name, at, i, *vals = row
        typed = []
        for c, v in zip(cols, vals):
            typed.append(as_int(v) if c in HR_INT_COLUMNS else as_ts(v) if c in HR_TS_COLUMNS else v)
        expected.append((*typed, at, name, i, at.date()))
    assert rows_of(q.land_hr_raw(spark, sf001)) == sorted(expected, key=repr)


def test_sentinels_idempotent_and_key_untouched(spark, odd):
    from hrledger.operators.clean import null_sentinels

    once = q.hr_null_sentinels(spark, odd)
    twice = null_sentinels(once, HR_PAYLOAD)
    assert rows_of(once) == rows_of(twice)
    raw_keys = sorted(r["employee_id"] or "" for r in q.hr_records_flatten(spark, odd).collect())
    assert sorted(r["employee_id"] or "" for r in once.collect()) == raw_keys


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latest_values_match_python_fold(spark, request, which):
    folder = request.getfixturevalue(which)
    cols = [f[1] for f in HR_FIELDS]
    typed_rows = []
    for name, at, i, *vals in flat(folder):
        typed = {}
        for c, v in zip(cols, vals):
            if c in HR_INT_COLUMNS:
                typed[c] = as_int(v)
            elif c in HR_TS_COLUMNS:
                typed[c] = as_ts(v)
            elif c != "employee_id" and v is not None and v.upper() == "NULL":
                typed[c] = None
            else:
                typed[c] = v
        if typed["employee_id"] is None or all(typed[c] is None for c in HR_PAYLOAD):
            continue
        typed_rows.append(((at, name, i), typed))
    typed_rows.sort(key=lambda x: x[0])
    folded = {}
    for (at, _, _), r in typed_rows:
        cur = folded.setdefault(r["employee_id"], {c: None for c in HR_PAYLOAD} | {"last": at})
        for c in HR_PAYLOAD:
            if r[c] is not None:
                cur[c] = r[c]
        cur["last"] = max(cur["last"], at)
    expected = sorted(((k, *[v[c] for c in HR_PAYLOAD], v["last"]) for k, v in folded.items()), key=repr)
    assert rows_of(q.hr_latest_values_per_employee(spark, folder)) == expected


def raw_records(doc):
    """Records of a document with their raw JSON values (None for JSON null), names lower-cased."""
    try:
        parsed = json.loads(doc)
    except ValueError:
        return None
    entries = next((v for k, v in parsed.items() if k.lower() == "report_entry"), None)
    return [{k.lower(): v for k, v in r.items()} for r in entries or []]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_fill_rates_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    expected = []
    for name, at, doc in deliveries(folder):
        recs = raw_records(doc)
        if recs is None:
            continue
        for src, dst, _ in HR_FIELDS:
            vals = [text(r.get(src.lower())) for r in recs]
            n_null = sum(1 for v in vals if v is None)
            n_sent = sum(1 for v in vals if v is not None and v.upper() == "NULL")
            n_blank = sum(1 for v in vals if v is not None and v.strip(" ") == "")
            expected.append((name, at, dst, len(vals), n_null, n_sent, n_blank, len(vals) - n_null - n_sent - n_blank))
    assert rows_of(q.hr_field_fill_rates(spark, folder)) == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quarantine_and_duplicates_match_python(spark, request, which):
    folder = request.getfixturevalue(which)
    cols = [f[1] for f in HR_FIELDS]
    bad, per_landing = [], {}
    for name, at, i, *vals in flat(folder):
        r = dict(zip(cols, vals))
        clean = {c: (None if c != "employee_id" and v is not None and v.upper() == "NULL" else v) for c, v in r.items()}
        for c in HR_INT_COLUMNS + HR_TS_COLUMNS:
            v = clean[c]
            if v is not None and (as_int(v) if c in HR_INT_COLUMNS else as_ts(v)) is None:
                bad.append((name, at, i, r["employee_id"], c, v))
        if all(clean[c] is None for c in HR_PAYLOAD):
            continue
        emp = as_int(r["employee_id"])
        if emp is not None:
            per_landing.setdefault((name, at), []).append((i, emp, tuple(clean[c] for c in HR_PAYLOAD)))
    assert rows_of(q.hr_quarantine_bad_values(spark, folder)) == sorted(bad, key=repr)
    dup = []
    for (name, at), recs in per_landing.items():
        # Two identical landings share (name, at); split them back by record position.
        landings = {}
        for i, emp, payload in recs:
            landings.setdefault(i, []).append((emp, payload))
        copies = max(len(v) for v in landings.values())
        for copy in range(copies):
            by_emp = {}
            for i, items in landings.items():
                if copy < len(items):
                    emp, payload = items[copy]
                    by_emp.setdefault(emp, []).append(payload)
            for emp, payloads in by_emp.items():
                if len(payloads) >= 2:
                    dup.append((name, at, emp, len(payloads), len(set(payloads))))
    assert rows_of(q.hr_duplicate_keys_per_file(spark, folder)) == sorted(dup, key=repr)


@pytest.mark.parametrize("document,valid,ids", [
    ('{"Report_Entry": [{"Employee_ID": "1"}, {"Employee_ID": "2"}], "Total": 2}', True, ["1", "2"]),
    ('{"Meta": {"page": [1]}, "Report_Entry": [{"Employee_ID": 7}]}', True, ["7"]),
    ('{"Report_Entry": [null, {"Employee_ID": "3"}]}', True, [None, "3"]),
    ('{"Other": 1}', True, []),
    ('{"Report_Entry": [{"Employee_ID": "4"}]} extra', False, []),
    ('{"Report_Entry": [{"Employee_ID": "5"}]}}', False, []),
    ('{"Report_Entry": [{"Employee_ID": "5"}]}] not json at all', False, []),
    ('{"Report_Entry": [{"Employee_ID": "5"}]}} not json at all', False, []),
    ('{"Report_Entry": [{"Employee_ID": "5"}]}, {"Report_Entry": []}', False, []),
    ('{"Report_Entry": [{"Employee_ID": "5"}]}, "more": {}', False, []),
    ('{"Report_Entry": [{"Employee_ID": "6"', False, []),
    ("", False, []),
])
def test_documents_with_other_keys_or_stray_text(spark, document, valid, ids):
    """Made-up deliveries: other top-level keys are no error, text after the document is."""
    from hrledger.sources.hr_documents import flatten_records, parse_documents, record_field_names

    rows = spark.sql("select 'f.json' file_name, timestamp'2024-01-01' delivered_at").withColumn("document", F.lit(document))
    parsed = parse_documents(rows)
    assert parsed.first()["valid_json"] is valid
    assert [r["employee_id"] for r in flatten_records(parsed).orderBy("record_no").collect()] == ids
    names = parsed.select(record_field_names(parsed).alias("names")).first()["names"]
    assert names == (["employee_id"] if ids else [])
