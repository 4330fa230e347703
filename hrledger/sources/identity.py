"""Identity-system snapshots: flat rows under their source field names.

A snapshot is every row whose file name carries the same yyyyMMdd day; a day
may be split over several files. Accounts are keyed by ``ID`` and point at an
HR employee through the text ``USER_ID``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.functions import age_rank_desc, name_day, parse_int32, utc_time
from hrledger.operators.pick import pick_first
from hrledger.schema import IDENTITY_FIELDS


def with_snapshot_day(ids: DataFrame) -> DataFrame:
    """Add ``snapshot_day``, the date named in each row's file name."""
    return ids.withColumn("snapshot_day", name_day("file_name"))


def latest_snapshot(ids: DataFrame) -> DataFrame:
    """Rows of the latest snapshot day, every file of that day included.

    The latest day is a scalar subquery: one small aggregate, then a filter.
    """
    dated = with_snapshot_day(ids)
    last_day = dated.select(F.max("snapshot_day")).scalar()
    return dated.where(F.col("snapshot_day") == last_day)


def account_state_order(columns: list[str] | None = None) -> list[Column | str]:
    """Which copy of an account within one snapshot is its state.

    Greatest Load_Datetime (nulls lowest), then smallest UPN, EMAIL_ADDRESS and
    ADDRESS (nulls first); the remaining fields, or those in ``columns``, only make the choice repeatable.
    """
    head = ("ID", "Load_Datetime", "UPN", "EMAIL_ADDRESS", "ADDRESS")
    rest = [c for c, _, _ in IDENTITY_FIELDS if c not in head and (columns is None or c in columns)]
    return [
        age_rank_desc(F.col("Load_Datetime").cast("timestamp")),
        "UPN",
        "EMAIL_ADDRESS",
        "ADDRESS",
        *rest,
        *(["file_name"] if columns is None else []),
    ]


def account_states(ids: DataFrame, keys: list[str] = ["snapshot_day", "ID"], columns: list[str] | None = None) -> DataFrame:
    """One state row per account and snapshot day (a partial aggregation, so hot keys combine map-side).

    With ``columns``, only these and what the choice of the state needs are read and shuffled.
    """
    dated = with_snapshot_day(ids) if "snapshot_day" not in ids.columns else ids
    if columns is None:
        return pick_first(dated, keys, account_state_order())
    needed = dict.fromkeys(["Load_Datetime", "UPN", "EMAIL_ADDRESS", "ADDRESS", *columns])
    return pick_first(dated.select(*keys, *needed), keys, account_state_order(columns)).select(*keys, *columns)


def with_employee_id(ids: DataFrame, name: str = "employee_id") -> DataFrame:
    """Add the HR employee id that ``USER_ID`` names, or null when it is not an integer."""
    return ids.withColumn(name, parse_int32("USER_ID"))


def type_identity_rows(ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Identity rows renamed and typed to the stored identity layout.

    Nothing is cleaned or dropped: ``id`` becomes a 32-bit integer (null when
    out of range), ``load_datetime`` a timestamp, and every text field keeps
    its value, the text ``NULL`` included. ``datepart`` is the run's day.
    """
    cols = []
    for src, dst, typ in IDENTITY_FIELDS:
        c = F.col(src)
        if typ == "int":
            c = c.try_cast("int")
        elif typ == "timestamp":
            c = c.cast("timestamp")
        cols.append(c.alias(dst))
    cols.append(F.col("file_name"))
    return on_run_day(ids.select(*cols), run_ts)


def on_run_day(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows with the run's day as ``datepart``: a constant, so that Spark doesn't sort them to write them by day."""
    return rows.withColumn("datepart", F.to_date(utc_time(run_ts)))


def latest_account_states(ids: DataFrame) -> DataFrame:
    """One state row per account in the latest snapshot."""
    return account_states(latest_snapshot(ids), ["ID"])
