"""The HR and identity feed steps composed from the operators, without side effects.

These are the transformations the jobs in ``jobs`` run between reading the
deliveries and writing tables; reports reuse them directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrledger.operators.clean import after_watermark, clean_hr_rows, drop_empty_records, null_sentinels, type_hr_records
from hrledger.operators.consolidate import folded_batch, join_feeds, join_feeds_by_day
from hrledger.operators.control import read_mark
from hrledger.schema import HR_FEED, HR_PAYLOAD, NULL_TOKENS
from hrledger.sources.hr_documents import hr_records
from hrledger.sources.identity import latest_snapshot, with_snapshot_day

# Run time used when a change has no load time and for identity lineage.
DEFAULT_RUN_TS = dt.datetime(2024, 7, 10, 0, 0, 0)


def text_records(deliveries: DataFrame) -> DataFrame:
    """Delivered documents flattened to one text row per record."""
    return hr_records(deliveries)


def sentinel_free_records(deliveries: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Text records with ``NULL`` tokens in the 35 payload fields turned into nulls."""
    return null_sentinels(text_records(deliveries), HR_PAYLOAD, tokens)


def nonempty_records(deliveries: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Text records that still carry a payload after sentinel removal."""
    return drop_empty_records(sentinel_free_records(deliveries, tokens), HR_PAYLOAD)


def landed_rows(deliveries: DataFrame) -> DataFrame:
    """Every delivered record typed to the HR raw layout with lineage."""
    return type_hr_records(text_records(deliveries))


def hr_batch(raw: DataFrame, mark: dt.datetime | None, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Raw rows newer than the mark, cleaned: the HR stage/increment batch."""
    return clean_hr_rows(after_watermark(raw, mark), tokens)


def hr_batch_from_deliveries(deliveries: DataFrame, control: DataFrame) -> DataFrame:
    """The HR batch for deliveries landed now, against the HR mark in ``control``."""
    return hr_batch(landed_rows(deliveries), read_mark(control, HR_FEED))


def all_clean_hr_rows(deliveries: DataFrame) -> DataFrame:
    """Every delivery typed and cleaned, with no mark."""
    return hr_batch(landed_rows(deliveries), None)


def hr_changes(deliveries: DataFrame, control: DataFrame, identity: DataFrame) -> DataFrame:
    """Cleaned HR rows after the mark joined to the latest identity snapshot (duplicates multiply)."""
    return join_feeds(hr_batch_from_deliveries(deliveries, control), latest_snapshot(identity))


def folded_changes(deliveries: DataFrame, control: DataFrame, identity: DataFrame) -> DataFrame:
    """One change per employee: the batch folded to latest values, joined to one account."""
    return folded_batch(hr_batch_from_deliveries(deliveries, control), latest_snapshot(identity))



def changes_with_snapshot_of_day(hr_rows: DataFrame, identity: DataFrame) -> DataFrame:
    """Cleaned HR rows joined to the latest identity snapshot dated on or before their load day.

    The day-to-snapshot mapping is a running ``last`` over the distinct days
    of both feeds (one row per calendar day); rows of days with no earlier
    snapshot are dropped.
    """
    dated = with_snapshot_day(identity)
    hr_days = hr_rows.select(F.to_date("load_datetime").alias("_day")).distinct().withColumn("_snap_row", F.lit(0))
    snap_days = (
        dated.select(F.col("snapshot_day").alias("_day")).where(F.col("_day").isNotNull()).distinct()
        .withColumn("_snap_row", F.lit(1))
    )
    w = Window.orderBy(F.col("_day"), F.col("_snap_row").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mapping = hr_days.unionByName(snap_days).withColumn(
        "_snapshot_day", F.last(F.when(F.col("_snap_row") == 1, F.col("_day")), ignorenulls=True).over(w)
    ).where((F.col("_snap_row") == 0) & F.col("_snapshot_day").isNotNull()).select("_day", "_snapshot_day")
    keyed = hr_rows.withColumn("_day", F.to_date("load_datetime")).join(mapping, "_day", "inner")
    return join_feeds_by_day(keyed, dated)
