"""Named queries over a deployment folder of input tables.

Each function takes a Spark session and the folder holding
``hr_deliveries``, ``identity_accounts``, ``employee_history`` and
``load_control`` as Parquet, and returns a DataFrame. Queries that stand for a
job with side effects (loading, merging, publishing, streaming) run that job
against a fresh set of tables under the session's shared folder and return
what it wrote, read back; the others are pure reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrledger.operators import hierarchy, history, history_reports, hr_reports, identity_reports, load_audit
from hrledger.operators.consolidate import consolidated_batch as _consolidated_batch
from hrledger.operators.control import append_marks, control_records_per_file, mark_of, marks_to_commit
from hrledger.operators.control import feed_watermarks as _feed_watermarks
from hrledger.operators.fold import latest_values
from hrledger.functions import parse_int32, utc_time
from hrledger.plans import cycle, feeds, jobs
from hrledger.plans.inputs import Inputs
from hrledger.schema import DEFAULT_MARK, HR_FEED, HR_KEY, HR_PAYLOAD, IDENTITY_FEED
from hrledger.operators.clean import drop_empty_records, null_sentinels
from hrledger.sources.hr_documents import hr_records
from hrledger.sources.identity import latest_account_states, latest_snapshot
from hrledger.sources.tables import Lake

RUN_TS = feeds.DEFAULT_RUN_TS
AS_OF = dt.datetime(2023, 7, 1)
WINDOW_START, WINDOW_END = dt.datetime(2023, 1, 1), dt.datetime(2023, 7, 1)
HEADCOUNT_FIRST, HEADCOUNT_LAST = dt.date(2022, 2, 1), dt.date(2024, 1, 1)
TENURE_AS_OF = dt.datetime(2024, 1, 1)


# --- HR deliveries -------------------------------------------------------------------------------


def hr_records_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.text_records(Inputs(spark, folder).hr_deliveries)


def hr_null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.sentinel_free_records(Inputs(spark, folder).hr_deliveries)


def hr_drop_empty_records(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.nonempty_records(Inputs(spark, folder).hr_deliveries)


def hr_field_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    return hr_reports.field_fill_rates(Inputs(spark, folder).hr_deliveries)


def hr_duplicate_keys_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return hr_reports.duplicate_keys_per_file(
        Inputs(spark, folder).hr_deliveries,
        lambda d: drop_empty_records(null_sentinels(hr_records(d, keep=["doc_sha", "_copies"]), HR_PAYLOAD), HR_PAYLOAD),
    )


def hr_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    return hr_reports.resent_files(Inputs(spark, folder).hr_deliveries)


def hr_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return hr_reports.late_deliveries(Inputs(spark, folder).hr_deliveries)


def hr_latest_values_per_employee(spark: SparkSession, folder: str) -> DataFrame:
    return latest_values(feeds.all_clean_hr_rows(Inputs(spark, folder).hr_deliveries))


def new_hires_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return hr_reports.hires_by_month(hr_latest_values_per_employee(spark, folder))


def _hr_mark(inp: Inputs) -> Column:
    """The HR mark in the control log; a time before all deliveries if there is none."""
    return F.coalesce(mark_of(inp.load_control, HR_FEED).scalar(), utc_time(DEFAULT_MARK))


def hr_mark_history(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return load_audit.mark_history(inp.hr_deliveries, feeds.all_clean_hr_rows(inp.hr_deliveries), _hr_mark(inp))


def hr_load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return load_audit.load_reconciliation(inp.hr_deliveries, latest_snapshot(inp.identity_accounts), inp.employee_history, _hr_mark(inp))


def hr_stale_overwrites(spark: SparkSession, folder: str) -> DataFrame:
    return load_audit.stale_overwrites(feeds.all_clean_hr_rows(Inputs(spark, folder).hr_deliveries))


def access_revocation_latency(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return identity_reports.revocation_latency(inp.table("employee_org_history"), inp.identity_accounts)


def hr_without_identity(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    batch = feeds.hr_batch_from_deliveries(inp.hr_deliveries, inp.load_control)
    known = latest_snapshot(inp.identity_accounts).select(parse_int32("USER_ID").alias(HR_KEY)).where(
        F.col(HR_KEY).isNotNull()
    ).distinct()
    return batch.join(known, HR_KEY, "left_anti").select("file_name", "record_no", "load_datetime", HR_KEY)


# --- Identity snapshots --------------------------------------------------------------------------

def identity_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.duplicate_accounts(Inputs(spark, folder).identity_accounts)


def identity_user_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.user_id_conflicts(Inputs(spark, folder).identity_accounts)


def identity_user_id_compact(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.compact_user_ids(Inputs(spark, folder).identity_accounts)


def identity_dates_typed(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.typed_dates(Inputs(spark, folder).identity_accounts)


def identity_latest_per_account(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.latest_per_account(Inputs(spark, folder).identity_accounts)


def identity_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.snapshot_diff(Inputs(spark, folder).identity_accounts)


def identity_account_history(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.account_periods(Inputs(spark, folder).identity_accounts)


def identity_service_accounts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.service_accounts_by_department(Inputs(spark, folder).identity_accounts)


def identity_orphan_accounts(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    hr_keys = feeds.text_records(inp.hr_deliveries).select(parse_int32(HR_KEY).alias(HR_KEY))
    known = inp.employee_history.select(HR_KEY).unionByName(hr_keys).where(F.col(HR_KEY).isNotNull())
    return identity_reports.orphan_accounts(inp.identity_accounts, known)


def approx_distinct_accounts_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return identity_reports.distinct_accounts_estimate(Inputs(spark, folder).identity_accounts)


def control_records_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return control_records_per_file(Inputs(spark, folder).identity_accounts, IDENTITY_FEED)


def feed_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    return _feed_watermarks(Inputs(spark, folder).load_control)


# --- History -------------------------------------------------------------------------------------

def active_versions(spark: SparkSession, folder: str) -> DataFrame:
    return history.active_versions(Inputs(spark, folder).employee_history)


_RECENCY = ["effective_startdate", "datepart", "load_datetime", "position_title", "active_ind"]


def _current(inp: Inputs, columns: list[str]) -> DataFrame:
    """Current versions with only ``columns`` (plus what picking the newest needs) read from the history."""
    keep = [HR_KEY] + [c for c in dict.fromkeys(columns + _RECENCY) if c != HR_KEY]
    return history_reports.current_versions(inp.employee_history.select(*keep))


def current_employee_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["first_name", "last_name", "primary_work_email", "position_title", "location", "manager_employee_id",
            "supervisory_org_name", "cost_center_id", "active_status", "effective_startdate"]
    return _current(Inputs(spark, folder), cols).select(HR_KEY, *cols, "n_active")


def history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    cols = [HR_KEY, "effective_startdate", "effective_enddate", "position_title", "location", "manager_employee_id",
            "supervisory_organization_id", "cost_center_id", "active_status"]
    hist = Inputs(spark, folder).employee_history.select(*dict.fromkeys(cols + _RECENCY))
    return history_reports.as_of(hist, AS_OF).select(*cols)


def history_changes_between(spark: SparkSession, folder: str) -> DataFrame:
    return history_reports.changes_between(Inputs(spark, folder).employee_history, WINDOW_START, WINDOW_END)


def headcount_by_org_month(spark: SparkSession, folder: str) -> DataFrame:
    return history_reports.headcount_by_month(Inputs(spark, folder).employee_history, HEADCOUNT_FIRST, HEADCOUNT_LAST)


def attribute_change_log(spark: SparkSession, folder: str) -> DataFrame:
    return history_reports.attribute_changes(Inputs(spark, folder).employee_history)


def history_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return jobs.check_history(jobs.new_lake(spark, "integrity"), inp.employee_history)


def manager_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.reporting_chain(_current(Inputs(spark, folder), ["manager_employee_id"]))


def span_of_control(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.span_of_control(_current(Inputs(spark, folder), ["manager_employee_id"]))


def approx_tenure_quantiles_by_location(spark: SparkSession, folder: str) -> DataFrame:
    cur = _current(Inputs(spark, folder), ["location", "hire_date"]).where(F.col("hire_date").isNotNull())
    tenure = F.floor((utc_time(TENURE_AS_OF).cast("long") - F.col("hire_date").cast("long")) / 86400).cast("int")
    return cur.select("location", tenure.alias("tenure_days")).groupBy("location").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.percentile_approx("tenure_days", [0.5, 0.9], 10000).alias("_q"),
    ).select("location", "n_employees", F.col("_q")[0].cast("int").alias("p50_days"),
             F.col("_q")[1].cast("int").alias("p90_days"))


def _latest_accounts(ids: DataFrame) -> DataFrame:
    return latest_account_states(ids).withColumn("_emp", parse_int32("USER_ID")).where(F.col("_emp").isNotNull())


def email_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    cur = _current(inp, ["primary_work_email"]).select(HR_KEY, "primary_work_email")
    acc = _latest_accounts(inp.identity_accounts).select("_emp", "ID", "EMAIL_ADDRESS")
    pairs = cur.join(acc, cur[HR_KEY] == acc["_emp"], "inner")
    hr_e, id_e = F.col("primary_work_email"), F.col("EMAIL_ADDRESS")
    kind = (
        F.when(hr_e.isNull() | id_e.isNull(), "missing")
        .when(F.lower(F.trim(hr_e)) == F.lower(F.trim(id_e)), "case_or_space")
        .otherwise("different")
    )
    return pairs.where(~F.coalesce(hr_e == id_e, F.lit(False))).select(
        HR_KEY, "ID", hr_e.alias("hr_email"), id_e.alias("identity_email"), kind.alias("kind")
    )


def employee_directory(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    cur = _current(inp, ["first_name", "last_name", "primary_work_email", "position_title", "location",
                         "manager_employee_id"])
    acc = _latest_accounts(inp.identity_accounts).groupBy("_emp").agg(
        F.count_distinct("ID").alias("n_accounts"),
        F.min_by(F.struct("UPN", "DEPARTMENT"), F.col("ID")).alias("_a"),
    )
    joined = cur.join(acc, cur[HR_KEY] == acc["_emp"], "left")
    return joined.select(
        HR_KEY, "first_name", "last_name", "primary_work_email", "position_title", "location", "manager_employee_id",
        F.col("_a.UPN").alias("upn"), F.col("_a.DEPARTMENT").alias("department"),
        F.coalesce(F.col("n_accounts"), F.lit(0)).alias("n_accounts"),
    )


def terminated_access_review(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    latest = latest_values(feeds.all_clean_hr_rows(inp.hr_deliveries)).select(
        HR_KEY, F.col("active_status").alias("_hr_status")
    )
    cur = _current(inp, ["active_status"]).select(HR_KEY, F.col("active_status").alias("_cur"))
    status = latest.join(cur, HR_KEY, "full_outer").select(
        HR_KEY, F.coalesce(F.col("_hr_status"), F.col("_cur")).alias("hr_status")
    ).where(F.lower(F.trim("hr_status")) == F.lit("terminated"))
    acc = _latest_accounts(inp.identity_accounts).select("_emp", "ID", "UPN", "IS_TERMINATED")
    return status.join(acc, status[HR_KEY] == acc["_emp"], "inner").where(
        ~F.coalesce(F.lower(F.trim("IS_TERMINATED")) == F.lit("true"), F.lit(False))
    ).select(HR_KEY, "ID", "UPN", "hr_status", F.col("IS_TERMINATED").alias("is_terminated"))


# --- Consolidation and type-2 merge (pure views) -------------------------------------------------

def consolidated_batch(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    batch = feeds.hr_batch_from_deliveries(inp.hr_deliveries, inp.load_control)
    return _consolidated_batch(batch, latest_snapshot(inp.identity_accounts))


def _folded(inp: Inputs) -> DataFrame:
    return feeds.folded_changes(inp.hr_deliveries, inp.load_control, inp.identity_accounts)


def carry_forward_changes(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return history.carry_forward(_folded(inp), inp.employee_history, RUN_TS)


def scd2_close_versions(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return history.close_versions(inp.employee_history, _folded(inp), RUN_TS)


def scd2_open_versions(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return history.open_versions(inp.employee_history, _folded(inp), RUN_TS)


def lost_changes_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return history.lost_changes(inp.employee_history, _folded(inp))



# --- Jobs with side effects ----------------------------------------------------------------------

def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _lake(spark: SparkSession, kind: str, inp: Inputs, with_history: bool = False) -> Lake:
    lake = jobs.new_lake(spark, kind)
    jobs.seed(lake, control=inp.load_control, history=inp.employee_history if with_history else None)
    return lake


def land_hr_raw(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return jobs.land_hr(jobs.new_lake(spark, "land"), inp.hr_deliveries)


def catalog_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the feeds' catalog tables in one run, declare them anew over their kept files, and count what they hold."""
    inp = Inputs(spark, folder)
    lake = jobs.new_catalog_lake(spark, "catalog")
    jobs.seed(lake, control=inp.load_control, history=inp.employee_history)
    batch = jobs.load_hr(lake, inp.hr_deliveries, _now())
    jobs.load_identity(lake, inp.identity_accounts, RUN_TS, _now())
    jobs.consolidate(lake, RUN_TS, identity=latest_snapshot(inp.identity_accounts), hr=batch)
    lake.redeclare()
    return jobs.table_sizes(lake)


def history_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    return history_reports.version_gaps(Inputs(spark, folder).employee_history)


def org_changes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return history_reports.organization_moves(Inputs(spark, folder).table("employee_org_history"))


def _merged(spark: SparkSession, folder: str, kind: str, skip_unchanged: bool) -> DataFrame:
    """Merge the folded batch into the input history and write the next history as a new table."""
    inp = Inputs(spark, folder)
    lake = jobs.new_lake(spark, kind)
    batch = spark.read.parquet(lake.stage(_folded(inp)))
    lake.write(history.merge_batch(inp.employee_history, batch, RUN_TS, skip_unchanged), jobs.HISTORY, ["datepart"])
    return jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)


def scd2_merge_batch(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder, "merge", skip_unchanged=False)


def skip_unchanged_merge(spark: SparkSession, folder: str) -> DataFrame:
    return _merged(spark, folder, "merge-skip", skip_unchanged=True)


def history_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    lake = _lake(spark, "partition-overwrite", inp, with_history=True)
    current = jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)
    batch = spark.read.parquet(lake.stage(_folded(inp)))
    jobs.write_history(lake, current, history.merge_batch(current, batch, RUN_TS), batch)
    return jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)


def history_collapse_unchanged_versions(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    lake = _lake(spark, "collapse", inp, with_history=True)
    jobs.collapse_history(lake)
    return jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)


def hr_quarantine_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    lake = jobs.new_lake(spark, "quarantine")
    lake.append(hr_reports.bad_values(feeds.sentinel_free_records(inp.hr_deliveries)), jobs.HR_QUARANTINE)
    return lake.read(jobs.HR_QUARANTINE)


def commit_watermark_log(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    lake = _lake(spark, "commit-marks", inp)
    candidates = control_records_per_file(inp.identity_accounts, IDENTITY_FEED)
    log = jobs.read_table(lake, jobs.CONTROL, jobs.CONTROL_SCHEMA)
    to_commit = marks_to_commit(log, candidates, IDENTITY_FEED)
    lake.append(append_marks(log.limit(0), to_commit, _now()), jobs.CONTROL)
    return jobs.read_table(lake, jobs.CONTROL, jobs.CONTROL_SCHEMA)


def hr_increment_after_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    lake = _lake(spark, "daily-hr", inp)
    jobs.run_daily(lake, inp.hr_deliveries, None, RUN_TS, consolidate_history=False)
    return jobs.read_table(lake, jobs.HR_INCREMENT, jobs.HR_SCHEMA)


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    lake = _lake(spark, "replay", inp, with_history=True)
    jobs.run_daily(lake, inp.hr_deliveries, inp.identity_accounts, RUN_TS, consolidate_history=True)
    return jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)


def merge_held_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The daily replay in which changes that arrive before the employee's account wait for it."""
    inp = Inputs(spark, folder)
    lake = _lake(spark, "held", inp, with_history=True)
    jobs.run_daily(lake, inp.hr_deliveries, inp.identity_accounts, RUN_TS, hold=True)
    return jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)


def history_rebuild_from_changes(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    changes = feeds.changes_with_snapshot_of_day(feeds.all_clean_hr_rows(inp.hr_deliveries), inp.identity_accounts)
    lake = jobs.new_lake(spark, "rebuild")
    jobs.rebuild_history(lake, changes, RUN_TS)
    return jobs.read_table(lake, jobs.HISTORY, jobs.HISTORY_SCHEMA)


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A cycle stopped after writing its history but before logging it, then resumed.

    The resumed run recomputes its history version from the version current
    before it, so the result equals one uninterrupted run.
    """
    inp = Inputs(spark, folder)
    lake = _lake(spark, "restart", inp, with_history=True)
    try:
        cycle.DailyCycle(lake, "run-1", RUN_TS).run(inp.hr_deliveries, inp.identity_accounts, stop_at="history_written")
    except cycle.StoppedRun:
        pass
    return cycle.DailyCycle(lake, "run-1", RUN_TS).run(inp.hr_deliveries, inp.identity_accounts)
