"""Histories in which one employee has many versions: cut into ranges, they give the same reports. Rows are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from hrledger.operators.history import collapse_footprint, collapse_unchanged
from hrledger.operators.history_reports import attribute_changes, integrity_report
from hrledger.operators.key_ranges import cut_large_keys, in_range, with_neighbours
from hrledger.plans.inputs import Inputs
from tests.helpers import rows_of


def test_neighbours_over_ranges_equal_those_of_a_sorted_list(spark):
    pick = random.Random(5)
    rows = [(pick.choice([1, 1, 1, 2, 3]), pick.choice([None, *range(0, 40_000, 1_700)]), n) for n in range(300)]
    table = spark.createDataFrame(rows, "k int, seconds long, n long").select("k", F.timestamp_seconds("seconds").alias("t"), "seconds", "n")
    order = ["t", "n"]
    cut = cut_large_keys(table, "k", "t", most_rows=70)
    assert cut.where("k = 1").select("_range").distinct().count() > 5 and cut.where("k != 1 and _range is not null").isEmpty()
    w = in_range("k", order)
    found = with_neighbours(cut, "k", order).select("k", "n", "_guest", F.lag("n").over(w).alias("before"), F.lead("n").over(w).alias("after"))
    expected = []
    for k in (1, 2, 3):
        line = [n for _, _, n in sorted((s is not None, s or 0, n) for key, s, n in rows if key == k)]
        expected += zip([k] * len(line), line, [None, *line], [*line[1:], None])
    assert rows_of(found.where("not _guest").drop("_guest")) == sorted(expected, key=repr)


@pytest.mark.parametrize("report", [attribute_changes, integrity_report, collapse_unchanged, collapse_footprint])
def test_reports_do_not_depend_on_how_keys_are_cut(spark, odd, report):
    """A third of all versions belong to one employee, and many of them repeat the one before."""
    history = Inputs(spark, odd).employee_history
    hot = history.withColumn("employee_id", F.when(F.col("employee_id") % 3 == 0, 0).otherwise(F.col("employee_id")))
    again = hot.withColumn("effective_startdate", F.col("effective_startdate") + F.expr("interval 1 hour"))
    rows = hot.union(again).union(hot.where("employee_id % 4 = 0"))
    whole = rows_of(report(rows))
    assert whole and rows_of(report(rows, most_rows=1)) == whole and rows_of(report(rows, most_rows=20)) == whole
