"""The load-control log: high-water marks by feed, table and stage.

Marks are small: only a mark (a single timestamp) ever reaches the Spark
driver, and the log itself is appended one row per committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrledger.functions import name_day, utc_time
from hrledger.schema import CONTROL_COLUMNS


def typed_control(control: DataFrame) -> DataFrame:
    """The log with its two times as UTC timestamps."""
    return control.select(
        "business_name", "table_name", "stage",
        F.col("raw_load_tm").cast("timestamp").alias("raw_load_tm"),
        F.col("load_txn_tm").cast("timestamp").alias("load_txn_tm"),
    )


def feed_watermarks(control: DataFrame) -> DataFrame:
    """Per feed, table and stage: greatest non-null mark, last commit time and number of commits."""
    return typed_control(control).groupBy("business_name", "table_name", "stage").agg(
        F.max("raw_load_tm").alias("raw_load_tm"),
        F.max("load_txn_tm").alias("load_txn_tm"),
        F.count(F.lit(1)).alias("n_commits"),
    )


def mark_of(control: DataFrame, feed: tuple[str, str, str]) -> DataFrame:
    """A one-row frame holding the greatest non-null mark of ``feed`` (null when it has none)."""
    business, table, stage = feed
    return typed_control(control).where(
        (F.col("business_name") == business) & (F.col("table_name") == table) & (F.col("stage") == stage)
    ).agg(F.max("raw_load_tm").alias("mark"))


def read_mark(control: DataFrame, feed: tuple[str, str, str]) -> dt.datetime | None:
    """The current mark of ``feed`` as a value, or None when no mark was committed."""
    row = mark_of(control, feed).first()
    return None if row is None else row["mark"]


def control_record(batch: DataFrame, feed: tuple[str, str, str], commit_ts: dt.datetime,
                   ts_col: str = "load_datetime") -> DataFrame:
    """The control row a batch commits: its greatest load time; no row for an empty batch."""
    business, table, stage = feed
    return batch.agg(F.max(F.col(ts_col).cast("timestamp")).alias("raw_load_tm"), F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > 0
    ).select(
        F.lit(business).alias("business_name"),
        F.lit(table).alias("table_name"),
        F.lit(stage).alias("stage"),
        "raw_load_tm",
        utc_time(commit_ts).alias("load_txn_tm"),
    )


def control_records_per_file(rows: DataFrame, feed: tuple[str, str, str], ts_col: str = "Load_Datetime") -> DataFrame:
    """One would-be control row per input file: its greatest load time and row count."""
    business, table, stage = feed
    return rows.groupBy("file_name").agg(
        F.max(F.col(ts_col).cast("timestamp")).alias("raw_load_tm"), F.count(F.lit(1)).alias("n_rows")
    ).select(
        "file_name",
        F.lit(business).alias("business_name"),
        F.lit(table).alias("table_name"),
        F.lit(stage).alias("stage"),
        "raw_load_tm",
        "n_rows",
    )


def marks_to_commit(control: DataFrame, candidates: DataFrame, feed: tuple[str, str, str]) -> DataFrame:
    """Candidate marks, in file-day then file-name order, that a sequential commit would append.

    A candidate is skipped when it equals the greatest mark committed so far;
    since a skipped mark equals the running maximum, that maximum is simply
    the greatest of the logged mark and every earlier candidate. The window
    runs over one row per file.
    """
    prior = mark_of(control, feed).select(F.col("mark").alias("_prior"))
    cands = candidates.where(F.col("raw_load_tm").isNotNull()).withColumn("_day", name_day("file_name"))
    w = Window.orderBy(F.col("_day").asc_nulls_first(), F.col("file_name")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = cands.withColumns({"_earlier": F.max("raw_load_tm").over(w), "_prior": prior.scalar()})
    best = F.greatest(F.col("_earlier"), F.col("_prior"))
    return ranked.where(best.isNull() | (F.col("raw_load_tm") != best)).select(
        "business_name", "table_name", "stage", "raw_load_tm", "_day", "file_name"
    )


def append_marks(control: DataFrame, to_commit: DataFrame, commit_ts: dt.datetime) -> DataFrame:
    """The log after appending ``to_commit`` with commit time ``commit_ts``."""
    added = to_commit.select(
        "business_name", "table_name", "stage", "raw_load_tm", utc_time(commit_ts).alias("load_txn_tm")
    )
    return typed_control(control).select(*CONTROL_COLUMNS).unionByName(added)


def mark_or_default(control: DataFrame, feed: tuple[str, str, str], default: dt.datetime) -> DataFrame:
    """A one-row frame with the feed's mark, or ``default`` when there is none."""
    return mark_of(control, feed).select(F.coalesce(F.col("mark"), utc_time(default)).alias("mark"))


def count_records(df: DataFrame, predicate=None) -> DataFrame:
    """One row: the number of rows, and of rows meeting ``predicate`` when given."""
    aggs = [F.count(F.lit(1)).alias("n_records")]
    if predicate is not None:
        aggs.append(F.count_if(predicate).alias("n_matching"))
    return df.agg(*aggs)
