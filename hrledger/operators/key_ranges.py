"""Comparing each row of a key with its neighbours when one key may hold a large share of all rows.

A window per key needs one task for all rows of the key. Here, keys with many rows are cut into ranges of one hour each, and every range
also gets the row before its first and the row after its last one as guests. A window per key and range then finds the same neighbours as
a window per key. Other keys stay whole, in the range null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_ROWS = 100_000  # keys with more rows are cut
HOUR = 3_600_000_000
BEFORE_ALL = -(1 << 62)


def hour_of(time: str) -> Column:
    """The hour of a timestamp column as a number; null comes before all others."""
    return F.coalesce(F.floor(F.unix_micros(F.col(time).cast("timestamp")) / F.lit(HOUR)), F.lit(BEFORE_ALL))


def cut_large_keys(rows: DataFrame, key: str, time: str, most_rows: int = MOST_ROWS) -> DataFrame:
    """``rows`` with ``_range``: null for keys with at most ``most_rows`` rows, else the hour of ``time``."""
    large = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > most_rows)
    marked = rows.join(F.broadcast(large.select(key, F.lit(True).alias("_large"))), key, "left")  # one key per most_rows rows at most
    return marked.withColumn("_range", F.when(F.col("_large"), hour_of(time))).drop("_large")


def with_neighbours(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows with a ``_range``, and with ``_guest`` set those that a range gets from the ranges beside it.

    ``order`` (ascending, nulls first) must begin with the time that the ranges were cut by. Rows equal in all of it are taken as interchangeable.
    """
    whole, place = F.struct(*rows.columns), F.struct(*order)
    edges = rows.where(F.col("_range").isNotNull()).groupBy(key, "_range").agg(F.min_by(whole, place).alias("first"), F.max_by(whole, place).alias("last"))
    ranges = Window.partitionBy(key).orderBy("_range")
    sent = edges.select(
        F.struct(F.lead("_range").over(ranges).alias("to"), F.col("last").alias("row")).alias("down"),
        F.struct(F.lag("_range").over(ranges).alias("to"), F.col("first").alias("row")).alias("up"),
    ).select(F.inline(F.array("down", "up"))).where(F.col("to").isNotNull())
    guests = sent.select("row.*", "to").drop("_range").withColumnRenamed("to", "_range")
    return rows.withColumn("_guest", F.lit(False)).unionByName(guests.withColumn("_guest", F.lit(True)))


def in_range(key: str, order: list[str]) -> Window:
    """The window in which ``lag`` and ``lead`` give a row's neighbours."""
    return Window.partitionBy(key, "_range").orderBy(*(F.col(c).asc_nulls_first() for c in order))
