"""Fold sparse HR updates into one latest record per employee.

Each payload column takes its value from the last record where it is not
null, ordered by load time, file name and record position. The fold is a
``max_by`` per column whose ordering is null wherever the value is null, so
it is one partial aggregation: splitting the deliveries into runs and folding
a run onto the result of the earlier ones gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrledger.schema import HR_KEY, HR_PAYLOAD

UPDATE_ORDER = ["load_datetime", "file_name", "record_no"]


def latest_values(rows: DataFrame, key: str = HR_KEY, payload: list[str] = HR_PAYLOAD,
                  order: list[str] = UPDATE_ORDER) -> DataFrame:
    """One row per non-null key: the last non-null value of each payload column and the greatest load time."""
    seq = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq)).alias(c) for c in payload]
    return (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*aggs, F.max("load_datetime").alias("last_load_datetime"))
    )
