"""The feed jobs: HR load, identity load, consolidation and publication.

Each job reads its inputs, writes its outputs to the tables of a ``Lake`` and
to a warehouse, and commits its high-water mark last, so a job stopped part
way re-reads the same mark when it is run again. Every batch is written once
to a staging folder and the outputs are written from that copy, which cuts
lineage and keeps all outputs of one run identical.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.operators import gates
from hrledger.operators.clean import type_hr_records
from hrledger.operators.consolidate import IDENTITY_PARTS, identity_keys, join_feeds
from hrledger.operators.control import control_record, read_mark, typed_control
from hrledger.operators.history import apply_changes, collapse_footprint, collapse_unchanged, merge_footprint
from hrledger.operators.history_reports import integrity_report
from hrledger.operators.row_changes import row_changes, with_changes
from hrledger.plans.feeds import hr_batch
from hrledger.schema import (
    BATCH_COLUMNS,
    BATCH_TYPES,
    CONTROL_COLUMNS,
    CONTROL_TYPES,
    HISTORY_COLUMNS,
    HISTORY_TYPES,
    HR_COLUMNS,
    HR_FEED,
    HR_KEY,
    HR_STORED,
    HR_STORED_TYPES,
    IDENTITY_FEED,
    IDENTITY_FIELDS,
    IDENTITY_STORED,
    IDENTITY_STORED_TYPES,
    struct_schema,
)
from hrledger.sources.catalog import CatalogLake
from hrledger.sources.files import read_avro, read_landed_hr_files
from hrledger.sources.hr_documents import flatten_records, over_all_tasks, parse_documents
from hrledger.sources.identity import latest_snapshot, on_run_day, type_identity_rows, with_snapshot_day
from hrledger.sources.tables import Lake, over_all_cores

logger = logging.getLogger(__name__)

HR_SCHEMA = struct_schema(HR_STORED, HR_STORED_TYPES)
RUN_DAY_SCHEMA = T.StructType([*HR_SCHEMA.fields, T.StructField("run_day", T.DateType())])
IDENTITY_SCHEMA = struct_schema(IDENTITY_STORED, IDENTITY_STORED_TYPES)
BATCH_SCHEMA = struct_schema(BATCH_COLUMNS, BATCH_TYPES)
HISTORY_SCHEMA = struct_schema(HISTORY_COLUMNS, HISTORY_TYPES)
CONTROL_SCHEMA = struct_schema(CONTROL_COLUMNS, CONTROL_TYPES)

# Table names within a lake.
HR_RAW, HR_STAGE, HR_INCREMENT, HR_REJECTED = "hr_raw", "hr_stage", "hr_increment", "hr_rejected_files"
ID_RAW, ID_STAGE, ID_INCREMENT = "identity_raw", "identity_stage", "identity_increment"
CONS_STAGE, CONS_INCREMENT = "consolidated_stage", "consolidated_increment"
HISTORY, CONTROL = "employee_history_curated", "load_control"
HR_QUARANTINE, HR_GATE_DECISIONS, HISTORY_FINDINGS = "hr_quarantine", "hr_gate_decisions", "history_findings"
HR_OFFERED = "hr_changes_offered"
# The tables of the feeds, with their columns. All but the control log are partitioned by day.
FEED_TABLES = {
    HR_RAW: HR_SCHEMA, HR_STAGE: HR_SCHEMA, HR_INCREMENT: HR_SCHEMA,
    ID_RAW: IDENTITY_SCHEMA, ID_STAGE: IDENTITY_SCHEMA, ID_INCREMENT: IDENTITY_SCHEMA,
    CONS_STAGE: BATCH_SCHEMA, CONS_INCREMENT: BATCH_SCHEMA,
    HISTORY: HISTORY_SCHEMA, CONTROL: CONTROL_SCHEMA,
}
# Warehouse tables.
WH_HR_BATCH, WH_IDENTITY = "hr_worker_batch", "identity_accounts"
WH_CONSOLIDATED, WH_CONSOLIDATED_WIDE, WH_HISTORY = "consolidated_batch", "consolidated_batch_text", "employee_history"
WH_HISTORY_CHANGES = "employee_history_changes"
WAREHOUSE_TEXT_WIDTH = 1024


def read_table(lake: Lake, name: str, schema) -> DataFrame:
    """A lake table with its declared column types."""
    return lake.typed(name, schema)


def seed(lake: Lake, control: DataFrame | None = None, history: DataFrame | None = None) -> None:
    """Start a lake from an existing control log and curated history."""
    if control is not None:
        lake.write(typed_control(control).select(*CONTROL_COLUMNS), CONTROL)
    if history is not None:
        lake.write(history.select(*HISTORY_COLUMNS), HISTORY, ["datepart"])


def commit_mark(lake: Lake, batch: DataFrame, feed: tuple[str, str, str], commit_ts: dt.datetime) -> bool:
    """Append the batch's control row unless the batch is empty or its mark is already the latest."""
    row = control_record(batch, feed, commit_ts).first()
    if row is None or row["raw_load_tm"] is None:
        return False
    if read_mark(read_table(lake, CONTROL, CONTROL_SCHEMA), feed) == row["raw_load_tm"]:
        return False
    lake.append(lake.spark.createDataFrame([row], CONTROL_SCHEMA), CONTROL)
    return True


def warehouse_hr_rows(batch: DataFrame) -> DataFrame:
    """HR batch rows in the warehouse layout: stored order, ``sourcefile`` for the file name."""
    return batch.select(*HR_COLUMNS, "load_datetime", F.col("file_name").alias("sourcefile"))


def land_hr(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Append every delivered record to HR raw and report documents that are not valid JSON."""
    parsed = parse_documents(over_all_tasks(deliveries.select("file_name", "delivered_at", "document")))
    staged = lake.stage(parsed.select("file_name", "delivered_at", "records", "valid_json"))
    parsed = lake.spark.read.parquet(staged)
    lake.append(
        parsed.where(~F.col("valid_json")).select("file_name", F.col("delivered_at").cast("timestamp")), HR_REJECTED
    )
    lake.append(type_hr_records(flatten_records(parsed)), HR_RAW, ["datepart"])
    lake.drop_staged(staged)
    return read_table(lake, HR_RAW, HR_SCHEMA)


def load_hr(lake: Lake, deliveries: DataFrame, commit_ts: dt.datetime, warehouse=None) -> DataFrame:
    """Land the deliveries, then clean everything in raw past the HR mark into stage and increment.

    Raw is read whole, so records landed by an earlier run that never
    committed are picked up again. The mark, committed last, is the greatest
    load time of the rows kept.
    """
    land_hr(lake, deliveries)
    mark = read_mark(read_table(lake, CONTROL, CONTROL_SCHEMA), HR_FEED)
    return load_hr_since(lake, mark, commit_ts, warehouse)


def load_hr_since(lake: Lake, mark: dt.datetime | None, commit_ts: dt.datetime, warehouse=None) -> DataFrame:
    """Clean HR raw rows newer than ``mark`` into stage, increment and warehouse; commit the mark."""
    spark = lake.spark
    staged = lake.stage(hr_batch(read_table(lake, HR_RAW, HR_SCHEMA), mark))
    batch = spark.read.schema(HR_SCHEMA).parquet(staged).select(*HR_STORED)
    lake.append(batch, HR_STAGE, ["datepart"])
    lake.replace_unless_empty(batch, HR_INCREMENT, ["datepart"], reads_target=False)
    if warehouse is not None:
        warehouse.append(warehouse_hr_rows(batch), WH_HR_BATCH, WAREHOUSE_TEXT_WIDTH)
    commit_mark(lake, batch, HR_FEED, commit_ts)
    lake.drop_staged(staged)
    return batch_rows(lake, HR_STAGE, HR_SCHEMA, mark)


def batch_rows(lake: Lake, name: str, schema, mark: dt.datetime | None) -> DataFrame:
    """Rows of an append-only HR table newer than ``mark``."""
    rows = read_table(lake, name, schema)
    return rows if mark is None else rows.where(F.col("load_datetime") > F.lit(mark))


def identity_source_view(rows: DataFrame) -> DataFrame:
    """Stored identity rows under their source field names."""
    return rows.select(*[F.col(dst).alias(src) for src, dst, _ in IDENTITY_FIELDS], "file_name")


def load_identity(lake: Lake, ids: DataFrame, run_ts: dt.datetime, commit_ts: dt.datetime, warehouse=None) -> DataFrame:
    """Copy identity rows, renamed and typed, to raw, stage and increment; export; commit the mark.

    The mark is read but never filters: every delivered row is loaded. The
    rows are typed once, into a staged copy that all outputs are written from.
    They all belong to the day of the run, so no output needs a shuffle or a sort.
    """
    staged = lake.stage(over_all_cores(type_identity_rows(ids, run_ts).select(*IDENTITY_STORED)))
    rows = on_run_day(lake.spark.read.schema(IDENTITY_SCHEMA).parquet(staged).select(*IDENTITY_STORED), run_ts)
    lake.append(rows, ID_RAW, ["datepart"], grouped=True)
    lake.append(rows, ID_STAGE, ["datepart"], grouped=True)
    read_mark(read_table(lake, CONTROL, CONTROL_SCHEMA), IDENTITY_FEED)
    lake.replace_unless_empty(rows, ID_INCREMENT, ["datepart"], reads_target=False, grouped=True)
    if warehouse is not None:
        warehouse.append(identity_source_view(rows), WH_IDENTITY)
    commit_mark(lake, rows, IDENTITY_FEED, commit_ts)
    lake.drop_staged(staged)
    return read_table(lake, ID_INCREMENT, IDENTITY_SCHEMA)


def consolidate(lake: Lake, run_ts: dt.datetime, warehouse=None, identity: DataFrame | None = None,
                hr: DataFrame | None = None) -> DataFrame:
    """Join the HR and identity increments, stage the batch, merge it into history and publish.

    ``identity`` (source field names) replaces the identity increment's
    latest snapshot, and ``hr`` the HR increment, when given. The next history is computed from the
    current one and written through a staged copy, replacing only the day
    partitions that gain or change rows.
    """
    spark = lake.spark
    if hr is None:
        hr = read_table(lake, HR_INCREMENT, HR_SCHEMA)
    if identity is None:
        identity = latest_snapshot(identity_source_view(read_table(lake, ID_INCREMENT, IDENTITY_SCHEMA)))
    staged = stage_changes(lake, hr, identity, warehouse)
    changes = spark.read.parquet(staged)
    history = read_table(lake, HISTORY, HISTORY_SCHEMA)
    write_history(lake, history, apply_changes(history, changes, run_ts), changes)
    lake.drop_staged(staged)
    merged = read_table(lake, HISTORY, HISTORY_SCHEMA)
    if warehouse is not None:
        publish_history(merged, warehouse)
    return merged


def stage_changes(lake: Lake, hr: DataFrame, identity: DataFrame, warehouse=None) -> str:
    """Join HR rows to accounts and write the consolidated batch; returns the staging folder that holds its changes."""
    staged = lake.stage(join_feeds(hr, identity))
    batch = lake.spark.read.parquet(staged).select(*BATCH_COLUMNS)
    lake.append(batch, CONS_STAGE, ["datepart"])
    lake.write(batch, CONS_INCREMENT, ["datepart"])
    if warehouse is not None:
        warehouse.append(batch, WH_CONSOLIDATED)
        warehouse.append(batch, WH_CONSOLIDATED_WIDE, WAREHOUSE_TEXT_WIDTH)
    return staged


def write_history(lake: Lake, history: DataFrame, merged: DataFrame, changes: DataFrame) -> None:
    """Write a merged history back, replacing only the partitions the merge touched.

    A merge touches the partitions of the active versions it closes and of
    the versions it opens; every other partition keeps its files. A first
    write (no table yet) writes everything. The touched days reach the Spark
    driver, so that other partitions are pruned from the scan of closed versions.
    """
    if not lake.exists(HISTORY):
        lake.replace(merged, HISTORY, ["datepart"])
        return
    days = [r["datepart"] for r in merge_footprint(history, changes).collect()]
    if days:
        lake.overwrite_partitions(merged.where(F.col("datepart").isin(days)), HISTORY, ["datepart"])


def rebuild_history(lake: Lake, changes: DataFrame, run_ts: dt.datetime) -> None:
    """Write the history that ``changes`` make from nothing. They are staged first, since the merge reads them several times."""
    staged = lake.stage(changes)
    empty = lake.spark.createDataFrame([], HISTORY_SCHEMA)
    lake.write(apply_changes(empty, lake.spark.read.schema(changes.schema).parquet(staged), run_ts), HISTORY, ["datepart"])
    lake.drop_staged(staged)


def published(history: DataFrame) -> DataFrame:
    """History rows in the warehouse layout: every version, without ``datepart``."""
    return history.select(*[c for c in HISTORY_COLUMNS if c != "datepart"])


def publish_history(history: DataFrame, warehouse) -> DataFrame:
    """Replace the warehouse history with every version, closed ones included, without ``datepart``.

    Changes published one by one since the last whole copy are dropped first: a run stopped in between leaves an older copy, never a mixed one.
    """
    rows = published(history)
    schema = T.StructType([T.StructField("change_type", T.StringType()), *rows.schema.fields])
    warehouse.overwrite(history.sparkSession.createDataFrame([], schema), WH_HISTORY_CHANGES)
    warehouse.overwrite(rows, WH_HISTORY)
    return warehouse.read(WH_HISTORY)


def publish_history_changes(lake: Lake, history: DataFrame, warehouse) -> DataFrame:
    """Bring the warehouse history up to date by appending only the rows to delete and to insert.

    The warehouse keeps the copy that was last published whole and, beside it, all changes since; ``warehouse_history`` puts them together, and
    publishing the whole history again starts anew. A closed version is a delete of its open form and an insert of its closed one. Returns the changes.
    """
    staged = lake.stage(row_changes(warehouse_history(warehouse), published(history)))
    changes = lake.spark.read.parquet(staged)
    if not changes.isEmpty():
        warehouse.append(changes, WH_HISTORY_CHANGES)
    return changes


def warehouse_history(warehouse) -> DataFrame:
    """The warehouse history with all changes appended since it was last published whole."""
    return with_changes(warehouse.read(WH_HISTORY), warehouse.read(WH_HISTORY_CHANGES))


def new_lake(spark: SparkSession, kind: str) -> Lake:
    from hrledger.session import new_run_dir

    return Lake(spark, new_run_dir(spark, kind))


def new_catalog_lake(spark: SparkSession, kind: str) -> CatalogLake:
    """A fresh lake whose feed tables are declared in a catalog database of its own."""
    from hrledger.session import new_run_dir

    root = new_run_dir(spark, kind)
    database = "hrledger_" + root.rsplit("/", 1)[-1].replace("-", "_")
    lake = CatalogLake(spark, root, database, FEED_TABLES)
    lake.declare()
    return lake


def table_sizes(lake: CatalogLake) -> DataFrame:
    """Rows and days of every declared table; a table without partitions has null days."""
    sizes = []
    for name in lake.tables:
        days = F.count_distinct("datepart") if lake.partitions(name) else F.lit(None).cast("long")
        sizes.append(lake.spark.table(lake.table_name(name)).agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), days.alias("n_days")))
    return reduce(DataFrame.union, sizes)


def collapse_history(lake: Lake) -> None:
    """Collapse runs of unchanged versions, rewriting only the partitions that change.

    Partitions that lose all their rows are emptied last: a run stopped before
    that finds the same versions again and collapses them to the same result.
    """
    history = read_table(lake, HISTORY, HISTORY_SCHEMA)
    keeps_rows = {r["datepart"]: r["keeps_rows"] for r in collapse_footprint(history).collect()}
    if not keeps_rows:
        return
    lake.overwrite_partitions(collapse_unchanged(history).where(F.col("datepart").isin(list(keeps_rows))), HISTORY, ["datepart"])
    for day in sorted(d for d, kept in keeps_rows.items() if not kept):
        lake.empty_partition(HISTORY, HISTORY_SCHEMA, "datepart", day)


class UnsoundHistory(RuntimeError):
    """The history breaks its invariants."""


def check_history(lake: Lake, history: DataFrame, fail: bool = False) -> DataFrame:
    """Write the integrity report of ``history``; when it has rows, log a warning or, with ``fail``, raise ``UnsoundHistory``."""
    lake.write(integrity_report(history), HISTORY_FINDINGS)
    report = lake.read(HISTORY_FINDINGS)
    n = report.count()
    if n:
        message = f"{n} employees have versions that break the history's invariants, see {lake.path(HISTORY_FINDINGS)}"
        if fail:
            raise UnsoundHistory(message)
        logger.warning(message)
    return report


def run_from_files(lake: Lake, hr_path: str, identity_path: str, run_ts: dt.datetime, warehouse=None) -> DataFrame:
    """One run from delivered files: HR JSON through both gates, identity Avro, then consolidation. Returns the history.

    Every HR file's gate decisions are recorded. Files that a gate stops, or that are not valid JSON, are not loaded, and the run goes on.
    """
    deliveries = read_landed_hr_files(lake.spark, hr_path)
    lake.append(gates.gate_decisions(deliveries), HR_GATE_DECISIONS)
    batch = load_hr(lake, gates.passing_deliveries(deliveries), _commit_time(), warehouse)
    load_identity(lake, read_avro(lake.spark, identity_path), run_ts, _commit_time(), warehouse)
    return consolidate(lake, run_ts, warehouse, hr=batch)


def offer_changes(lake: Lake, batch: DataFrame, accounts: DataFrame, day: str, day_before: str | None) -> DataFrame:
    """Offer a day's HR changes, and those held so far, to the day's accounts; return those that have one.

    What was offered on a day is kept under that day, with whether it found an account. The changes held for the next day are those that didn't, so
    a change that was merged is no longer offered, and a day that is run again offers the same. Changes without employee id are never held.
    """
    offered = batch.where(F.col(HR_KEY).isNotNull())
    if day_before is not None:
        offered = offered.unionByName(held_changes(lake, day_before))
    known = identity_keys(accounts).select(F.col("_id_employee").alias(HR_KEY), F.lit(True).alias("_known")).distinct()
    found = offered.join(known, HR_KEY, "left").select(*HR_STORED, F.coalesce("_known", F.lit(False)).alias("has_account"))
    lake.write(found, f"{HR_OFFERED}/{day}")
    return _offered(lake, day).where("has_account").drop("has_account")


def load_hr_by_day(lake: Lake, deliveries: DataFrame, days: list[dt.date], warehouse=None) -> Iterator[tuple[dt.date, DataFrame]]:
    """The HR loads of several delivery days, one at a time: each day with its cleaned batch, once that is written and its mark committed.

    Gives what ``load_hr`` gives for every day in turn, but parses and cleans the documents of all days together, so that a day costs only its writes.
    The marks of the days, a row each, reach the Spark driver. Raw rows that an earlier run left past the mark belong to the first day.
    """
    if not days:
        return
    spark = lake.spark
    mark = read_mark(read_table(lake, CONTROL, CONTROL_SCHEMA), HR_FEED)
    parsed_path = lake.stage(parse_documents(over_all_tasks(deliveries.select("file_name", "delivered_at", "document"))).select("file_name", "delivered_at", "records", "valid_json"))
    parsed = spark.read.parquet(parsed_path)
    rejected = parsed.where(~F.col("valid_json")).select("file_name", F.col("delivered_at").cast("timestamp"))
    lake.append(rejected, HR_REJECTED)
    raw_path = lake.stage(type_hr_records(flatten_records(parsed)).withColumn("run_day", F.col("datepart")), ["run_day"])
    raw = spark.read.schema(RUN_DAY_SCHEMA).parquet(raw_path)
    left_over = hr_batch(read_table(lake, HR_RAW, HR_SCHEMA), mark).withColumn("run_day", F.lit(days[0]))
    batch_path = lake.stage(hr_batch(raw, mark).select(*HR_STORED, "run_day").unionByName(left_over.select(*HR_STORED, "run_day")), ["run_day"])
    batches = spark.read.schema(RUN_DAY_SCHEMA).parquet(batch_path)
    marks = {r["run_day"]: r["mark"] for r in batches.groupBy("run_day").agg(F.max("load_datetime").alias("mark")).collect()}
    for day in days:
        lake.append(raw.where(F.col("run_day") == F.lit(day)).select(*HR_STORED), HR_RAW, ["datepart"], grouped=True)
        batch = batches.where(F.col("run_day") == F.lit(day)).select(*HR_STORED)
        if day in marks:
            lake.append(batch, HR_STAGE, ["datepart"], grouped=True)
            lake.write(batch, HR_INCREMENT, ["datepart"], grouped=True)
            if warehouse is not None:
                warehouse.append(warehouse_hr_rows(batch), WH_HR_BATCH, WAREHOUSE_TEXT_WIDTH)
            if marks[day] is not None and marks[day] != mark:
                mark = marks[day]
                row = spark.range(1).select(F.lit(mark).alias("load_datetime"))
                lake.append(control_record(row, HR_FEED, _commit_time()).coalesce(1), CONTROL)
        yield day, batch
    for path in (parsed_path, raw_path, batch_path):
        lake.drop_staged(path)


def _offered(lake: Lake, day: str) -> DataFrame:
    return lake.read(f"{HR_OFFERED}/{day}")


def held_changes(lake: Lake, day: str) -> DataFrame:
    """The HR changes that still wait for an account after ``day``."""
    return _offered(lake, day).where(~F.col("has_account")).drop("has_account")


def run_daily(lake: Lake, deliveries: DataFrame, identity: DataFrame | None, run_ts: dt.datetime,
              consolidate_history: bool = True, warehouse=None, hold: bool = False) -> list[dt.date]:
    """Replay the schedule one delivery day at a time: the day's HR load, then its consolidation.

    A day's HR batch is the cleaned records landed that day past the mark;
    the mark advances after every non-empty day. The day's changes join the
    latest identity snapshot dated on or before it; with no such snapshot,
    or an empty batch, the history is left as it is. Each day's history is
    written before the next day starts, as a version that holds only what the
    day changes; the last one becomes the curated history. Only the lists of
    days and versions reach the Spark driver. Returns the days processed.

    With ``hold``, changes of employees without an account are not lost: they
    are held and offered again on every later day, and after the last one to
    the latest snapshot of all.
    """
    from hrledger.plans.versions import DailyHistory

    day = F.to_date(F.col("delivered_at").cast("timestamp"))
    days = [r[0] for r in deliveries.select(day.alias("d")).where("d is not null").distinct().orderBy("d").collect()]
    loads = load_hr_by_day(lake, deliveries.where(day.isNotNull()), days, warehouse)
    if not consolidate_history or identity is None:
        for _ in loads:
            pass
        return days
    dated = with_snapshot_day(identity).where("snapshot_day is not null").select("USER_ID", *IDENTITY_PARTS, "snapshot_day")
    ids_path = lake.stage(dated, ["snapshot_day"])
    dated_ids = lake.spark.read.schema(dated.schema).parquet(ids_path)
    snapshots: list[dt.date] = sorted(r[0] for r in dated_ids.select("snapshot_day").distinct().collect())
    history = DailyHistory(lake)

    def accounts(last: dt.date | None) -> DataFrame:
        """The latest snapshot dated on or before a day, or the latest of all; none if there is no such snapshot."""
        usable_days = [s for s in snapshots if last is None or s <= last]
        return dated_ids.where(F.col("snapshot_day") == F.lit(usable_days[-1] if usable_days else None)).drop("snapshot_day")

    def merge(batch: DataFrame, ids: DataFrame) -> None:
        staged = stage_changes(lake, batch, ids, warehouse)
        history.merge(lake.spark.read.parquet(staged), run_ts)
        lake.drop_staged(staged)
        if warehouse is not None:
            publish_history(history.read(), warehouse)

    before = None
    for d, batch in loads:
        if hold:
            batch, before = offer_changes(lake, batch, accounts(d), str(d), before), str(d)
        if (hold or any(s <= d for s in snapshots)) and not batch.isEmpty():
            merge(batch, accounts(d))
    if before is not None:
        late = offer_changes(lake, held_changes(lake, before).limit(0), accounts(None), "last", before)
        if not late.isEmpty():
            merge(late, accounts(None))
    history.finish()
    lake.drop_staged(ids_path)
    return days


def _commit_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
