"""Type-2 merge rules on small hand-built histories and batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.operators import history as h
from hrledger.plans import jobs
from hrledger.plans.jobs import BATCH_SCHEMA, HISTORY_SCHEMA
from hrledger.schema import BATCH_COLUMNS, HISTORY_COLUMNS, OPEN_END
from tests.helpers import rows_of

RUN_TS = dt.datetime(2024, 7, 10)
D = dt.datetime


def hist_row(key, start, end, flag="Y", **attrs):
    row = {c: None for c in HISTORY_COLUMNS}
    row.update(employee_id=key, active_ind=flag, effective_startdate=start, effective_enddate=end,
               load_datetime=start, datepart=start.date())
    row.update(attrs)
    return tuple(row[c] for c in HISTORY_COLUMNS)


def change_row(key, load, **attrs):
    row = {c: None for c in BATCH_COLUMNS}
    row.update(employee_id=key, active_ind="Y", load_datetime=load, datepart=load.date() if load else None)
    row.update(attrs)
    return row


def changes_df(spark, rows, extra=True):
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("file_name", "f.json")
        r.setdefault("record_no", i)
        out.append(r)
    schema = T.StructType(BATCH_SCHEMA.fields + [T.StructField("file_name", T.StringType()),
                                                 T.StructField("record_no", T.IntegerType())])
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in out], schema)


def batch_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in BATCH_COLUMNS) for r in rows], BATCH_SCHEMA)


def by_key(df):
    out = {}
    for r in df.collect():
        out.setdefault(r["employee_id"], []).append(r.asDict())
    for v in out.values():
        v.sort(key=lambda x: (x["effective_startdate"], x["active_ind"] or ""))
    return out


@pytest.fixture()
def base_history(spark):
    rows = [
        hist_row(1, D(2023, 1, 1, 6), OPEN_END, first_name="A", last_name="Old", office_address="NULL"),
        hist_row(2, D(2022, 1, 1, 6), D(2022, 12, 31), flag="N", first_name="B"),
        hist_row(3, D(2023, 2, 1, 6), OPEN_END, first_name="C"),
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_merge_truth_table(spark, base_history):
    batch = batch_df(spark, [
        change_row(1, D(2024, 1, 2, 6), first_name=None, last_name="null", office_address="x"),
        change_row(2, D(2024, 1, 2, 6), first_name="lost"),
        change_row(4, D(2024, 1, 2, 6), first_name="New", office_address="NULL"),
    ])
    out = by_key(h.merge_batch(base_history, batch, RUN_TS))
    # Active key: closed at midnight before the load day, filled version opened.
    old, new = out[1]
    assert old["active_ind"] == "N" and old["effective_enddate"] == D(2024, 1, 1)
    assert new["active_ind"] == "Y" and new["first_name"] == "A" and new["last_name"] == "Old"
    assert new["office_address"] == "x" and new["effective_enddate"] == OPEN_END
    assert new["effective_startdate"] == D(2024, 1, 2, 6) and new["datepart"] == dt.date(2024, 1, 2)
    # Only closed versions: the change is lost.
    assert len(out[2]) == 1 and out[2][0]["first_name"] == "B"
    # No change: untouched.
    assert len(out[3]) == 1 and out[3][0]["active_ind"] == "Y"
    # New key: opened as received, text NULL kept.
    assert len(out[4]) == 1 and out[4][0]["office_address"] == "NULL" and out[4][0]["first_name"] == "New"


def test_blank_values_overwrite_and_null_tokens_do_not(spark, base_history):
    batch = batch_df(spark, [
        change_row(1, D(2024, 1, 2, 6), first_name="", last_name=" ", middle_name="nUlL"),
    ])
    filled = h.carry_forward(batch, base_history, RUN_TS).collect()[0]
    assert filled["first_name"] == "" and filled["last_name"] == " " and filled["middle_name"] is None


def test_close_can_end_before_start(spark):
    hist = spark.createDataFrame([hist_row(1, D(2024, 1, 1, 6), OPEN_END, first_name="A")], HISTORY_SCHEMA)
    batch = batch_df(spark, [change_row(1, D(2024, 1, 2, 6), first_name="B")])
    closed = h.close_versions(hist, batch, RUN_TS).collect()[0]
    assert closed["effective_enddate"] == D(2024, 1, 1) and closed["effective_startdate"] == D(2024, 1, 1, 6)


def test_null_load_time_uses_run_time(spark):
    hist = spark.createDataFrame([hist_row(1, D(2024, 1, 1, 6), OPEN_END, first_name="A")], HISTORY_SCHEMA)
    batch = batch_df(spark, [change_row(1, None, first_name="B")])
    out = by_key(h.merge_batch(hist, batch, RUN_TS))[1]
    closed = [r for r in out if r["active_ind"] == "N"][0]
    opened = [r for r in out if r["active_ind"] == "Y"][0]
    assert closed["effective_enddate"] == D(2024, 7, 9) and opened["effective_startdate"] == RUN_TS


def test_skip_unchanged_is_idempotent(spark, base_history):
    batch = batch_df(spark, [change_row(1, D(2024, 1, 2, 6), first_name="Z")])
    once = h.merge_batch(base_history, batch, RUN_TS, skip_unchanged=True)
    twice = h.merge_batch(once, batch.withColumn("load_datetime", F.lit(D(2024, 1, 3, 6))), RUN_TS,
                          skip_unchanged=True)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    same = batch_df(spark, [change_row(3, D(2024, 1, 2, 6), first_name="C")])
    assert h.merge_batch(base_history, same, RUN_TS, skip_unchanged=True).count() == base_history.count()


def test_merge_laws(spark, base_history):
    batch = batch_df(spark, [change_row(k, D(2024, 1, 2, 6), first_name=f"n{k}") for k in (1, 2, 3, 4, 5)])
    out = h.merge_batch(base_history, batch, RUN_TS)
    opened = h.open_versions(base_history, batch, RUN_TS).count()
    assert out.count() == base_history.count() + opened
    active = out.where(h.is_active_flag("active_ind")).groupBy("employee_id").count().collect()
    assert all(r["count"] == 1 for r in active)
    closed_before = {tuple(r) for r in base_history.where(F.col("active_ind") == "N").collect()}
    assert closed_before <= {tuple(r) for r in out.collect()}


def test_sequenced_changes_equal_consecutive_merges(spark, base_history):
    c1 = change_row(1, D(2024, 1, 2, 6), first_name="B", last_name=None)
    c2 = change_row(1, D(2024, 1, 5, 6), first_name=None, last_name="New")
    c3 = change_row(9, D(2024, 1, 3, 6), first_name="N9", last_name="NULL")
    c4 = change_row(9, D(2024, 1, 4, 6), first_name=None, last_name="L9")
    seq = h.apply_changes(base_history, changes_df(spark, [c2, c1, c4, c3]), RUN_TS)
    step = base_history
    for c in (c1, c3):
        step = spark.createDataFrame(h.merge_batch(step, batch_df(spark, [c]), RUN_TS).collect(), HISTORY_SCHEMA)
    for c in (c2, c4):
        step = spark.createDataFrame(h.merge_batch(step, batch_df(spark, [c]), RUN_TS).collect(), HISTORY_SCHEMA)
    assert sorted(map(tuple, seq.collect()), key=repr) == sorted(map(tuple, step.collect()), key=repr)
    key1 = by_key(seq)[1]
    assert [r["active_ind"] for r in key1] == ["N", "N", "Y"]
    assert key1[1]["effective_enddate"] == D(2024, 1, 4) and key1[2]["first_name"] == "B"


def test_collapse_is_idempotent(spark):
    rows = [
        hist_row(1, D(2023, 1, 1, 6), D(2023, 1, 31), flag="N", first_name="A"),
        hist_row(1, D(2023, 2, 1, 6), D(2023, 2, 28), flag="N", first_name="A"),
        hist_row(1, D(2023, 3, 1, 6), OPEN_END, first_name="B"),
    ]
    hist = spark.createDataFrame(rows, HISTORY_SCHEMA)
    once = h.collapse_unchanged(hist)
    assert once.count() == 2
    first = [r for r in once.collect() if r["first_name"] == "A"][0]
    assert first["effective_enddate"] == D(2023, 2, 28) and first["effective_startdate"] == D(2023, 1, 1, 6)
    assert sorted(map(tuple, h.collapse_unchanged(once).collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@pytest.mark.parametrize("chunk", [1, 2])
def test_chunked_scan_equals_consecutive_merges(spark, base_history, chunk):
    c1 = change_row(1, D(2024, 1, 2, 6), first_name="B", last_name=None)
    c2 = change_row(1, D(2024, 1, 2, 6), first_name=None, last_name="Mid")
    c3 = change_row(1, D(2024, 1, 5, 6), first_name=None, last_name="New")
    c4 = change_row(9, D(2024, 1, 3, 6), first_name="N9", last_name="NULL")
    c5 = change_row(9, D(2024, 1, 3, 6), first_name=None, last_name=None)
    c6 = change_row(9, D(2024, 1, 4, 6), first_name=None, last_name="L9")
    seq = h.apply_changes(base_history, changes_df(spark, [c6, c3, c1, c5, c2, c4]), RUN_TS, chunk_records=chunk)
    step = base_history
    ordered = sorted([(c, i) for i, c in enumerate([c6, c3, c1, c5, c2, c4])],
                     key=lambda x: (x[0]["load_datetime"], x[1]))
    for c, _ in ordered:
        step = spark.createDataFrame(h.merge_batch(step, batch_df(spark, [c]), RUN_TS).collect(), HISTORY_SCHEMA)
    assert sorted(map(tuple, seq.collect()), key=repr) == sorted(map(tuple, step.collect()), key=repr)


def test_chunk_size_does_not_change_real_merge(spark, sf001):
    from hrledger.plans import feeds
    from hrledger.plans.inputs import Inputs

    inp = Inputs(spark, sf001)
    changes = feeds.hr_changes(inp.hr_deliveries, inp.load_control, inp.identity_accounts)
    whole = h.apply_changes(inp.employee_history, changes, RUN_TS)
    tiny = h.apply_changes(inp.employee_history, changes, RUN_TS, chunk_records=1)
    assert sorted(map(tuple, whole.collect()), key=repr) == sorted(map(tuple, tiny.collect()), key=repr)


def partition_files(lake):
    """The data files of each day's partition of the history."""
    rows = lake.spark.read.parquet(lake.path(jobs.HISTORY)).select("datepart", F.col("_metadata.file_name").alias("f")).distinct()
    return {r["datepart"]: r["f"] for r in rows.collect()}


def test_merge_rewrites_only_days_it_changes(spark, base_history):
    # Key 2 has only closed versions, one of them opened on the day of its new change; key 1 closes and opens a version.
    same_day = spark.createDataFrame([hist_row(5, D(2024, 1, 3, 6), OPEN_END)], HISTORY_SCHEMA)
    lake = jobs.new_lake(spark, "touched-days")
    jobs.seed(lake, history=base_history.union(same_day))
    history = jobs.read_table(lake, jobs.HISTORY, HISTORY_SCHEMA)
    before = partition_files(lake)
    batch = batch_df(spark, [change_row(1, D(2024, 1, 2, 6), first_name="x"), change_row(2, D(2024, 1, 3, 6), first_name="lost")])
    expected = rows_of(h.merge_batch(history, batch, RUN_TS))
    jobs.write_history(lake, history, h.merge_batch(history, batch, RUN_TS), batch)
    spark.catalog.refreshByPath(lake.path(jobs.HISTORY))
    assert rows_of(jobs.read_table(lake, jobs.HISTORY, HISTORY_SCHEMA)) == expected
    after = partition_files(lake)
    assert {d for d in after if after[d] != before.get(d)} == {dt.date(2023, 1, 1), dt.date(2024, 1, 2)}


def test_collapse_empties_partitions_and_keeps_others(spark):
    rows = [
        hist_row(1, D(2023, 1, 1), D(2023, 1, 31), flag="N", first_name="A"),
        hist_row(1, D(2023, 2, 1), OPEN_END, first_name="A"),
        hist_row(2, D(2023, 3, 1), OPEN_END, first_name="B"),
    ]
    lake = jobs.new_lake(spark, "collapse-days")
    jobs.seed(lake, history=spark.createDataFrame(rows, HISTORY_SCHEMA))
    before = partition_files(lake)
    expected = rows_of(h.collapse_unchanged(jobs.read_table(lake, jobs.HISTORY, HISTORY_SCHEMA)))
    jobs.collapse_history(lake)
    spark.catalog.refreshByPath(lake.path(jobs.HISTORY))
    assert rows_of(jobs.read_table(lake, jobs.HISTORY, HISTORY_SCHEMA)) == expected
    after = partition_files(lake)
    assert set(after) == {dt.date(2023, 1, 1), dt.date(2023, 3, 1)}
    assert after[dt.date(2023, 3, 1)] == before[dt.date(2023, 3, 1)]


def test_unsound_history_can_fail_the_run(spark, base_history):
    # Key 2 has no active version.
    assert [r["employee_id"] for r in jobs.check_history(jobs.new_lake(spark, "sound"), base_history).collect()] == [2]
    with pytest.raises(jobs.UnsoundHistory):
        jobs.check_history(jobs.new_lake(spark, "sound"), base_history, fail=True)
    sound = base_history.where("employee_id != 2")
    assert jobs.check_history(jobs.new_lake(spark, "sound"), sound, fail=True).count() == 0
