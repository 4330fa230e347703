"""History versions written as changes against whole merges. The changes are made up from the history's own rows."""

import datetime as dt

from pyspark.sql import functions as F

from hrledger.operators.history import apply_changes, merge_parts
from hrledger.plans import jobs
from tests.helpers import rows_of

RUN_TS = dt.datetime(2024, 7, 10)


def test_few_changes_a_key_open_the_same_versions_as_many(spark, sf0001):
    """Every third change is unusable text; some keys are new, and some have only closed versions."""
    start = spark.read.parquet(f"{sf0001}/employee_history.parquet").select(*[F.col(f.name).cast(f.dataType) for f in jobs.HISTORY_SCHEMA])
    rows = start.withColumns({"load_datetime": F.coalesce("load_datetime", "effective_startdate"), "file_name": F.lit("f"), "record_no": F.monotonically_increasing_id().cast("int"),
                              "first_name": F.when(F.col("employee_id") % 3 == 0, "null").otherwise(F.col("last_name"))})
    changes = lake_copy(spark, rows)
    known = start.where(F.col("employee_id") % 4 != 0)
    active = known.where((F.col("active_ind") != "N") & (F.col("employee_id") % 5 != 0))
    few, many = [[rows_of(part) for part in merge_parts(active, known.select("employee_id"), changes, RUN_TS, most)] for most in (1024, 1)]
    assert few == many and all(few)


def lake_copy(spark, rows):
    return spark.read.parquet(jobs.new_lake(spark, "test-copy").stage(rows))
