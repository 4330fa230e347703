"""Checks and views over the stacked identity snapshots.

A snapshot is every row whose file name names the same day. Most reports
first reduce each snapshot to one state per account (see
``sources.identity.account_states``), a partial aggregation that stays
balanced however many copies one account or one ``USER_ID`` has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrledger.functions import compact_whitespace, parse_identity_date, parse_int32
from hrledger.operators.pick import count_rows_and_distinct, pick_first
from hrledger.schema import IDENTITY_SOURCE
from hrledger.sources.identity import account_state_order, account_states, latest_snapshot, with_snapshot_day

# Fields compared between consecutive snapshots, in reporting order.
DIFF_FIELDS = ["USER_ID", "EMAIL_ADDRESS", "TITLE", "DEPARTMENT", "LOCATION", "JOB_STATUS", "IS_TERMINATED", "SUPERVISOR_ID"]
SERVICE_USER_ID = "N/A"


def duplicate_accounts(ids: DataFrame) -> DataFrame:
    """Accounts listed two or more times in one snapshot, with how many distinct copies."""
    fields = [c for c in IDENTITY_SOURCE if c != "ID"]
    counted = count_rows_and_distinct(with_snapshot_day(ids), ["snapshot_day", "ID"], fields)
    return counted.where(F.col("n_rows") >= 2)


def user_id_conflicts(ids: DataFrame) -> DataFrame:
    """Employee ids claimed by two or more accounts in one snapshot."""
    keyed = with_snapshot_day(ids).withColumn("employee_id", parse_int32("USER_ID")).where(
        F.col("employee_id").isNotNull()
    )
    return keyed.groupBy("snapshot_day", "employee_id").agg(
        F.count_distinct("ID").alias("n_accounts"),
        F.sort_array(F.collect_set("USER_ID")).alias("user_ids"),
    ).where(F.col("n_accounts") >= 2)


def compact_user_ids(ids: DataFrame) -> DataFrame:
    """USER_ID without any whitespace, and the employee id it names when it is an integer."""
    compact = compact_whitespace("USER_ID")
    return ids.select(
        "ID", "file_name", F.col("USER_ID").alias("user_id"), compact.alias("user_id_compact"),
        parse_int32(compact).alias("employee_id"),
    )


def typed_dates(ids: DataFrame) -> DataFrame:
    """The four text dates as timestamps, in either of the feed's layouts."""
    return ids.select(
        "ID", "file_name",
        parse_identity_date("HIRE_DATE").alias("hire_ts"),
        parse_identity_date("TERMINATION_DATE").alias("termination_ts"),
        parse_identity_date("CREATION_DATE").alias("creation_ts"),
        parse_identity_date("DELETION_DATE").alias("deletion_ts"),
    )


def latest_per_account(ids: DataFrame) -> DataFrame:
    """One current row per account: its state in the latest snapshot listing it, and its span of snapshots."""
    cols = ["USER_ID", "EMAIL_ADDRESS", "UPN", "TITLE", "DEPARTMENT", "JOB_STATUS", "IS_TERMINATED", "Load_Datetime"]
    states = account_states(ids, columns=cols)
    per_id = states.groupBy("ID").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("snapshot_day")).alias("_s"),
        F.min("snapshot_day").alias("first_snapshot_day"),
        F.max("snapshot_day").alias("last_snapshot_day"),
        F.count(F.lit(1)).cast("int").alias("n_snapshots"),
    )
    return per_id.select(
        "ID", *[F.col(f"_s.{c}").alias(c) for c in cols[:-1]],
        F.col("_s.Load_Datetime").cast("timestamp").alias("Load_Datetime"),
        "first_snapshot_day", "last_snapshot_day", "n_snapshots",
    )


def snapshot_days(ids: DataFrame) -> DataFrame:
    """Each snapshot day with the previous one (null for the first).

    A window over the distinct days only: one row per day.
    """
    days = with_snapshot_day(ids).select("snapshot_day").where(F.col("snapshot_day").isNotNull()).distinct()
    return days.withColumn("prev_day", F.lag("snapshot_day").over(Window.orderBy("snapshot_day")))


def snapshot_diff(ids: DataFrame, fields: list[str] = DIFF_FIELDS) -> DataFrame:
    """Accounts added, removed or changed between each snapshot and the previous one."""
    states = account_states(ids, columns=fields)
    days = snapshot_days(ids).where(F.col("prev_day").isNotNull())
    cur = states.join(days, "snapshot_day", "inner").alias("c")
    prev = states.join(
        days.select(F.col("snapshot_day").alias("_next"), F.col("prev_day").alias("snapshot_day")), "snapshot_day"
    ).select(F.col("_next").alias("snapshot_day"), "ID", *fields).alias("p")
    both = cur.join(prev, ["snapshot_day", "ID"], "full_outer")
    in_cur = F.col("c.prev_day").isNotNull()
    in_prev = F.col(f"p.{fields[0]}").isNotNull() | F.col("p.ID").isNotNull()
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"c.{f}").eqNullSafe(F.col(f"p.{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    return both.select(
        "snapshot_day", "ID",
        F.when(in_cur & F.col("p.ID").isNull(), "added").when(~in_cur, "removed").otherwise("changed").alias("change_type"),
        F.when(in_cur & F.col("p.ID").isNotNull(), diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        in_prev.alias("_in_prev"),
    ).where((F.col("change_type") != "changed") | (F.size("changed_fields") > 0)).drop("_in_prev")


def account_periods(ids: DataFrame, fields: list[str] = DIFF_FIELDS) -> DataFrame:
    """One row per account and run of successive snapshots that list it with the same details.

    ``valid_to`` is the day of the snapshot after the run, null if the run reaches the latest one. Files without a day in
    their name are left out. Windows run over one row per account and snapshot day.
    """
    order = account_state_order()[:4] + [f for f in fields if f != "EMAIL_ADDRESS"]
    needed = dict.fromkeys(["ID", "Load_Datetime", "UPN", "EMAIL_ADDRESS", "ADDRESS", *fields])
    dated = with_snapshot_day(ids).where(F.col("snapshot_day").isNotNull()).select("snapshot_day", *needed)
    by_day = Window.orderBy("snapshot_day")
    days = dated.select("snapshot_day").distinct().select(
        "snapshot_day", F.row_number().over(by_day).alias("_no"), F.lead("snapshot_day").over(by_day).alias("_next")
    )
    states = pick_first(dated, ["snapshot_day", "ID"], order).join(days, "snapshot_day")
    w = Window.partitionBy("ID").orderBy("_no")
    details = F.struct(*fields)
    goes_on = (F.lag("_no").over(w) == F.col("_no") - 1) & F.lag(details).over(w).eqNullSafe(details)
    runs = states.withColumn("_starts", F.when(goes_on, 0).otherwise(1)).withColumn("_run", F.sum("_starts").over(w))
    return runs.groupBy("ID", "_run", *fields).agg(
        F.min("snapshot_day").alias("valid_from"), F.max_by("_next", "_no").alias("valid_to"), F.count(F.lit(1)).alias("n_snapshots")
    ).drop("_run")


def service_accounts_by_department(ids: DataFrame) -> DataFrame:
    """Service-account rows and distinct accounts per snapshot day and department."""
    svc = with_snapshot_day(ids).where(F.col("USER_ID") == F.lit(SERVICE_USER_ID))
    return svc.groupBy("snapshot_day", F.col("DEPARTMENT").alias("department")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ID").alias("n_accounts")
    )


def orphan_accounts(ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Accounts of the latest snapshot naming no employee id, or one that is not known.

    ``known_ids`` has one column, ``employee_id``.
    """
    states = account_states(latest_snapshot(ids)).withColumn("_emp", parse_int32("USER_ID"))
    no_id = states.where(F.col("_emp").isNull()).withColumn("reason", F.lit("no_employee_id"))
    unknown = (
        states.where(F.col("_emp").isNotNull())
        .join(known_ids.select(F.col("employee_id").alias("_emp")).distinct(), "_emp", "left_anti")
        .withColumn("reason", F.lit("unknown_employee"))
    )
    cols = ["ID", "USER_ID", "UPN", "WORKERTYPE", "reason"]
    return no_id.select(*cols).unionByName(unknown.select(*cols))


def distinct_accounts_estimate(ids: DataFrame, exact_below: int = 100, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts per snapshot day and department, estimated with HyperLogLog++.

    Groups whose estimate is small (at most ``exact_below`` with a wide safety
    margin) are counted exactly in a second, much smaller pass, so small
    groups are always exact and large ones cost one sketch each.
    """
    dated = with_snapshot_day(ids).select("snapshot_day", F.col("DEPARTMENT").alias("department"), "ID")
    est = dated.groupBy("snapshot_day", "department").agg(
        F.approx_count_distinct("ID", rsd).alias("_est"), F.count(F.lit(1)).alias("n_rows")
    )
    limit = int(exact_below * 2)
    small = est.where(F.col("_est") <= limit).select("snapshot_day", "department")
    same_group = dated.snapshot_day.eqNullSafe(small.snapshot_day) & dated.department.eqNullSafe(small.department)
    exact = dated.join(small, same_group, "left_semi").groupBy("snapshot_day", "department").agg(
        F.count_distinct("ID").alias("_exact")
    )
    joined = est.join(exact, [est.snapshot_day.eqNullSafe(exact.snapshot_day), est.department.eqNullSafe(exact.department)], "left")
    return joined.select(
        est.snapshot_day, est.department,
        F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias("est_accounts"), "n_rows",
    )


def revocation_latency(versions: DataFrame, ids: DataFrame) -> DataFrame:
    """Per leaver and account: the first snapshot on or after the termination in which the account is gone or marked terminated.

    A leaver's accounts are those of the latest snapshot dated on or before the termination. The list of snapshot days, and the days on which an account was
    open, are arrays of at most one entry a day.
    """
    last = versions.groupBy("employee_id").agg(F.max_by("terminated_at", F.struct("effective_startdate", "datepart", "load_datetime", "terminated_at")).alias("terminated_at"))
    leavers = last.where("terminated_at is not null").select("employee_id", F.col("terminated_at").cast("timestamp").alias("terminated_at"), F.to_date("terminated_at").alias("_left"))
    states = account_states(ids, columns=["USER_ID", "IS_TERMINATED"]).select("snapshot_day", "ID", parse_int32("USER_ID").alias("_emp"), "IS_TERMINATED").where("snapshot_day is not null")
    days = with_snapshot_day(ids).agg(F.array_sort(F.collect_set("snapshot_day")).alias("_days"))
    dated = leavers.crossJoin(F.broadcast(days))  # a single row
    dated = dated.withColumn("_listed", F.array_max(F.filter("_days", lambda d: d <= F.col("_left"))))
    accounts = dated.join(states, (F.col("_listed") == F.col("snapshot_day")) & (F.col("employee_id") == F.col("_emp"))).select("employee_id", "ID", "terminated_at", "_left", "_days")
    shut = F.coalesce(F.lower(F.trim("IS_TERMINATED")) == "true", F.lit(False))
    open_days = states.where(~shut).groupBy("ID").agg(F.collect_set("snapshot_day").alias("_open"))
    held = accounts.join(open_days, "ID", "left").withColumn("_open", F.coalesce("_open", F.array().cast("array<date>")))
    revoked = F.array_min(F.filter("_days", lambda d: (d >= F.col("_left")) & ~F.array_contains("_open", d)))
    return held.withColumn("revoked_on", revoked).select("employee_id", "ID", "terminated_at", "revoked_on", F.date_diff("revoked_on", "_left").alias("latency_days"))
