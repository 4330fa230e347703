"""Typing and cleaning of HR records: the steps between landing and stage.

* ``type_hr_records``: text records to the stored HR types, plus lineage.
* ``null_sentinels``: the text ``NULL`` in any case becomes a real null.
* ``drop_empty_records``: an update whose payload is all null carries nothing.
* ``after_watermark``: keep rows strictly newer than the high-water mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrledger.functions import null_tokens_to_null, parse_feed_timestamp, parse_int32
from hrledger.schema import HR_COLUMNS, HR_PAYLOAD, HR_STRING_PAYLOAD, HR_TYPES, NULL_TOKENS


def type_hr_records(records: DataFrame, keep: list[str] = []) -> DataFrame:
    """Text HR records typed to the raw table layout with lineage.

    Integers must be a sign and digits in 32-bit range, timestamps a date or
    an ISO date-time; anything else becomes null. Strings stay exactly as sent.
    ``load_datetime`` is the landing time and ``datepart`` its day. ``keep`` names further columns to carry.
    """
    cols = []
    for c in HR_COLUMNS:
        t = HR_TYPES[c]
        if t == "int":
            cols.append(parse_int32(c).alias(c))
        elif t == "timestamp":
            cols.append(parse_feed_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    load_ts = F.col("delivered_at").cast("timestamp")
    return records.select(
        *cols,
        load_ts.alias("load_datetime"),
        "file_name",
        "record_no",
        F.to_date(load_ts).alias("datepart"),
        *keep,
    )


def null_sentinels(df: DataFrame, columns: list[str], tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Turn null tokens into nulls in ``columns``; every other column passes through."""
    targets = set(columns)
    return df.select(*[null_tokens_to_null(c, tokens).alias(c) if c in targets else F.col(c) for c in df.columns])


def drop_empty_records(df: DataFrame, payload: list[str]) -> DataFrame:
    """Keep rows where at least one payload column is not null ('' and ' ' are values)."""
    cond = F.lit(False)
    for c in payload:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def after_watermark(df: DataFrame, mark: dt.datetime | None, ts_col: str = "load_datetime",
                    day_col: str | None = "datepart") -> DataFrame:
    """Rows strictly newer than ``mark``; every row when there is no mark.

    The mark is a literal, so the filter reaches the scan, and on a table
    partitioned by the day of ``ts_col`` the implied day bound prunes partitions.
    """
    if mark is None:
        return df
    out = df.where(F.col(ts_col) > F.lit(mark))
    if day_col is not None and day_col in df.columns:
        out = out.where(F.col(day_col) >= F.to_date(F.lit(mark)))
    return out


def clean_hr_rows(raw: DataFrame, tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Sentinel removal on the text payload, then empty updates dropped."""
    return drop_empty_records(null_sentinels(raw, HR_STRING_PAYLOAD, tokens), HR_PAYLOAD)
