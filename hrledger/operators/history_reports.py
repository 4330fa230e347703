"""Point-in-time views, change logs and integrity checks over the type-2 history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrledger.functions import is_active_flag, utc_time
from hrledger.operators.history import RUN_ORDER, version_recency
from hrledger.operators.key_ranges import MOST_ROWS, cut_large_keys, in_range, with_neighbours
from hrledger.operators.pick import pick_first
from hrledger.schema import CARRIED, CARRIED_TYPES, HISTORY_COLUMNS, HR_KEY

# Ascending version order within a key; nulls first.
VERSION_ORDER = ["effective_startdate", "datepart", "load_datetime"]


def current_versions(history: DataFrame) -> DataFrame:
    """One row per employee with an active version: the newest active version, plus ``n_active``."""
    active = history.where(is_active_flag("active_ind"))
    rest = [c for c in history.columns if c != HR_KEY]
    picked = active.groupBy(HR_KEY).agg(
        F.min_by(F.struct(*rest), F.struct(*version_recency(history.columns))).alias("_v"),
        F.count(F.lit(1)).alias("n_active"),
    )
    return picked.select(HR_KEY, *[F.col(f"_v.{c}").alias(c) for c in rest], "n_active")


def as_of(history: DataFrame, t: dt.datetime) -> DataFrame:
    """Each employee's version in force at ``t`` (start <= t < end), newest if several cover it."""
    covering = history.where((F.col("effective_startdate") <= utc_time(t)) & (F.col("effective_enddate") > utc_time(t)))
    return pick_first(covering, [HR_KEY], version_recency(history.columns))


def _month_starts_covered(start: Column, end: Column, first: dt.date, last: dt.date) -> Column:
    """Month starts within [first, last] that fall in [start, end), as an array of dates."""
    start_day = F.trunc(start, "month")
    lo = F.when(start.cast("timestamp") == start_day.cast("timestamp"), start_day).otherwise(F.add_months(start_day, 1))
    end_day = F.trunc(end, "month")
    hi = F.when(end.cast("timestamp") == end_day.cast("timestamp"), F.add_months(end_day, -1)).otherwise(end_day)
    lo = F.greatest(lo, F.lit(first))
    hi = F.least(hi, F.lit(last))
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))


def headcount_by_month(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Employees per supervisory organisation at each month start in [first, last], reported by month end.

    Each version is expanded only to the month starts it covers (no join
    against a calendar), then one version per employee and instant is kept.
    """
    cols = [HR_KEY, "supervisory_organization_id", "active_status", "position_title", *VERSION_ORDER,
            "effective_enddate"]
    expanded = history.select(
        *cols,
        F.explode(_month_starts_covered(F.col("effective_startdate"), F.col("effective_enddate"), first, last)).alias(
            "_instant"
        ),
    )
    chosen = pick_first(expanded, ["_instant", HR_KEY], version_recency(expanded.columns))
    return chosen.groupBy(
        F.date_sub(F.col("_instant"), 1).alias("month_end"), F.col("supervisory_organization_id")
    ).agg(
        F.count_distinct(HR_KEY).alias("headcount"),
        F.count_distinct(F.when(F.lower(F.trim("active_status")) == F.lit("active"), F.col(HR_KEY))).alias(
            "active_headcount"
        ),
    )


def version_gaps(history: DataFrame) -> DataFrame:
    """Versions whose successor starts more than 24 hours after they end; exact repeats of a row count once.

    The successor is the next version by start, ``datepart``, load time (nulls first) and end, whatever its flag.
    """
    order = [*VERSION_ORDER, "effective_enddate"]
    w = Window.partitionBy(HR_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    # Repeats are found by a hash of the whole row, so that only the narrow columns are shuffled. Hashing skips nulls; the flags place them.
    whole = F.xxhash64(*history.columns, *[F.col(c).isNull() for c in history.columns])
    rows = history.select(HR_KEY, *order, whole.alias("_row")).distinct()
    gap = F.unix_micros("next_startdate") - F.unix_micros("effective_enddate")
    return (
        rows.withColumn("next_startdate", F.lead("effective_startdate").over(w))
        .withColumn("_gap", gap)
        .where(F.col("_gap") > 86_400_000_000)
        .select(HR_KEY, "effective_startdate", "effective_enddate", "next_startdate", F.floor(F.col("_gap") / 1_000_000).alias("gap_seconds"))
    )


def organization_moves(history: DataFrame) -> DataFrame:
    """Moves between supervisory organisations per month: how many, and of how many employees.

    A move is a version whose organisation id differs from that of the employee's version before it. Versions without
    an id are left out, and a new name under the same id is no move.
    """
    org = "supervisory_organization_id"
    order = [*VERSION_ORDER, org]
    w = Window.partitionBy(HR_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    known = history.where(F.col(org).isNotNull()).select(HR_KEY, *order).distinct()
    moves = known.withColumn("from_organization_id", F.lag(org).over(w)).where(F.col("from_organization_id") != F.col(org))
    month = F.trunc("effective_startdate", "month").alias("month")
    return moves.groupBy(month, "from_organization_id", F.col(org).alias("to_organization_id")).agg(
        F.count(F.lit(1)).alias("n_moves"), F.count_distinct(HR_KEY).alias("n_employees")
    )


def changes_between(history: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Versions opened in [t1, t2), each marked as a first appearance or an update."""
    first_start = history.groupBy(HR_KEY).agg(F.min("effective_startdate").alias("_first"))
    opened = history.where((F.col("effective_startdate") >= utc_time(t1)) & (F.col("effective_startdate") < utc_time(t2)))
    return opened.join(first_start, HR_KEY, "inner").select(
        HR_KEY, "effective_startdate", "effective_enddate", "active_ind", "datepart",
        F.when(F.col("effective_startdate") > F.col("_first"), "update").otherwise("new").alias("change_kind"),
    )


def _as_text(value: Column, attribute: str) -> Column:
    if CARRIED_TYPES[attribute] == "timestamp":
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def attribute_changes(history: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """One row per carried attribute that differs between consecutive versions of a key.

    Keys with more than ``most_rows`` versions are spread over several tasks.
    """
    versions = cut_large_keys(history.select(*HISTORY_COLUMNS), HR_KEY, "effective_startdate", most_rows).dropDuplicates()
    w = in_range(HR_KEY, RUN_ORDER)
    entries = []
    for c in CARRIED:
        prev = F.lag(F.col(c)).over(w)
        entries.append(
            F.when(~F.col(c).eqNullSafe(prev), F.struct(F.lit(c).alias("attribute"), _as_text(prev, c).alias("old_value"),
                                                       _as_text(F.col(c), c).alias("new_value")))
        )
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    stacked = with_neighbours(versions, HR_KEY, RUN_ORDER).select(
        HR_KEY, "effective_startdate", "_guest",
        F.when(has_prev, F.filter(F.array(*entries), lambda s: s.isNotNull())).alias("_changes"),
    )
    return stacked.where(~F.col("_guest")).select(HR_KEY, "effective_startdate", F.inline(F.coalesce("_changes", F.array().cast(
        "array<struct<attribute:string,old_value:string,new_value:string>>"))))


def integrity_report(history: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Employees whose versions break the history's invariants.

    ``n_overlaps`` counts pairs of rows i, j with start_i <= start_j < end_i
    without forming pairs: for each row b, the rows a with an earlier start
    still open at b's start are the proper rows (end > start) opened before
    b's start minus those already closed by then; rows sharing a start form
    a pair unless both are empty (end <= start). For keys with more than
    ``most_rows`` events this is counted per hour, and the rows open at the
    beginning of an hour are added for each of its rows.
    """
    rows = history.select(HR_KEY, "effective_startdate", "effective_enddate", "active_ind")
    proper = F.col("effective_enddate") > F.col("effective_startdate")
    per_key = rows.groupBy(HR_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(is_active_flag("active_ind")).alias("n_active"),
        F.count_if(F.col("effective_enddate") < F.col("effective_startdate")).alias("n_end_before_start"),
    )
    # Pairs with equal starts: m rows, d of them empty -> C(m,2) - C(d,2).
    same_start = rows.groupBy(HR_KEY, "effective_startdate").agg(
        F.count(F.lit(1)).alias("m"), F.count_if(~proper).alias("d")
    ).groupBy(HR_KEY).agg(
        F.sum(F.col("m") * (F.col("m") - 1) / 2 - F.col("d") * (F.col("d") - 1) / 2).cast("long").alias("_tied")
    )
    # Sweep events: close (0) before query (1) before open (2) at equal times.
    opens = rows.where(proper).select(HR_KEY, F.col("effective_startdate").alias("_t"), F.lit(2).alias("_k"))
    closes = rows.where(proper).select(HR_KEY, F.col("effective_enddate").alias("_t"), F.lit(0).alias("_k"))
    queries = rows.select(HR_KEY, F.col("effective_startdate").alias("_t"), F.lit(1).alias("_k"))
    events = cut_large_keys(opens.unionByName(closes).unionByName(queries), HR_KEY, "_t", most_rows)
    w = Window.partitionBy(HR_KEY, "_range").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    step, asked = F.when(F.col("_k") == 2, 1).when(F.col("_k") == 0, -1).otherwise(0), F.col("_k") == 1
    swept = events.select(HR_KEY, "_range", step.alias("_step"), asked.alias("_asked"), F.sum(step).over(w).alias("_open_before"))
    ranges = swept.groupBy(HR_KEY, "_range").agg(
        F.sum("_step").alias("_net"), F.count_if("_asked").alias("_n"), F.sum(F.when(F.col("_asked"), F.col("_open_before"))).alias("_within")
    )
    earlier = Window.partitionBy(HR_KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("_net").over(earlier), F.lit(0)) * F.col("_n")
    crossing = ranges.select(HR_KEY, (F.coalesce("_within", F.lit(0)) + carried).alias("_pairs")).groupBy(HR_KEY).agg(F.sum("_pairs").alias("_cross"))
    report = per_key.join(same_start, HR_KEY, "left").join(crossing, HR_KEY, "left").select(
        HR_KEY, "n_versions", "n_active", "n_end_before_start",
        (F.coalesce(F.col("_tied"), F.lit(0)) + F.coalesce(F.col("_cross"), F.lit(0))).alias("n_overlaps"),
    )
    return report.where((F.col("n_active") != 1) | (F.col("n_end_before_start") > 0) | (F.col("n_overlaps") > 0))
