"""Choose one row per key by an ordering, as an aggregation rather than a window.

``min`` over a struct that starts with the ordering columns is a declarative aggregate,
so Spark combines each key map-side before the shuffle: a key holding a large
share of the rows is reduced in every task instead of being sorted in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.operators.row_changes import KEYS, row_keys


def pick_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (ascending, nulls first), then by the other columns.

    Each row is its own sort key. Columns that ``order`` gives by name stand in it once, so they are not shuffled twice.
    """
    named = [c for c in order if isinstance(c, str)]
    rest = [c for c in df.columns if c not in keys and c not in named]
    sorting = [F.col(c) if isinstance(c, str) else c.alias(f"_order_{k}") for k, c in enumerate(order)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*sorting, *rest)).alias("_row"))
    return picked.select(*keys, *[f"_row.{c}" for c in df.columns if c not in keys])


def count_rows_and_distinct(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per ``keys``: ``n_rows`` and ``n_distinct``, the number of distinct value combinations of ``columns``.

    Two grouping steps (distinct combinations, then their count); nulls compare equal, as in grouping. Combinations are told apart by two 64-bit
    hashes, so that no values are shuffled.
    """
    combos = df.select(*keys, *row_keys(columns)).groupBy(*keys, *KEYS).agg(F.count(F.lit(1)).alias("_n"))
    return combos.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
