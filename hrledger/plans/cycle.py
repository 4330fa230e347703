"""A restartable daily cycle: HR load, identity load, then consolidation.

Every write of a run goes to a place named by the run id and is made with
overwrite, so repeating a step after a stop rewrites the same output rather
than adding to it:

* raw and stage rows are partitions ``load_run=<run id>`` of their tables;
* the HR mark a run loads from is recorded before it is used, so a rerun
  selects the same rows even after the new mark was committed;
* the history is versioned: a run reads the version current before it and
  writes what it changes as its own version, which becomes current when the
  run's consolidation is logged;
* a control row is only appended when its mark differs from the latest one.

A step is logged as done after all its writes, and done steps are skipped,
so a stop at any point loses nothing and applies nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.operators.consolidate import join_feeds
from hrledger.operators.control import read_mark
from hrledger.plans import jobs
from hrledger.plans.feeds import hr_batch, landed_rows
from hrledger.plans.versions import HistoryVersions
from hrledger.schema import HR_FEED, HR_STORED, IDENTITY_FEED, IDENTITY_STORED
from hrledger.sources.identity import latest_snapshot, on_run_day, type_identity_rows
from hrledger.sources.tables import Lake, over_all_cores

STEPS = ["hr_load", "identity_load", "consolidate"]
RUN_LOG = "cycle_log"
RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()),
    T.StructField("mark", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
])


class StoppedRun(RuntimeError):
    """Raised to stop a cycle at a given point, as a failure would."""


class DailyCycle:
    """One run of the cycle, identified by ``run_id``; run it again with the same id to resume."""

    def __init__(self, lake: Lake, run_id: str, run_ts: dt.datetime):
        self.lake = lake
        self.spark = lake.spark
        self.run_id = run_id
        self.run_ts = run_ts

    # -- run log ------------------------------------------------------------------------------
    def _log(self) -> DataFrame:
        return jobs.read_table(self.lake, RUN_LOG, RUN_LOG_SCHEMA)

    def logged(self, step: str) -> bool:
        return not self._log().where((F.col("run_id") == self.run_id) & (F.col("step") == step)).isEmpty()

    def _record(self, step: str, mark: dt.datetime | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        self.lake.append(self.spark.createDataFrame([(self.run_id, step, mark, now)], RUN_LOG_SCHEMA), RUN_LOG)

    def _recorded_mark(self, step: str) -> tuple[bool, dt.datetime | None]:
        rows = self._log().where((F.col("run_id") == self.run_id) & (F.col("step") == step)).collect()
        return (True, rows[0]["mark"]) if rows else (False, None)

    # -- run-scoped tables ---------------------------------------------------------------------
    def _run_part(self, table: str) -> str:
        return self.lake.path(f"{table}/load_run={self.run_id}")

    def _write_run(self, df: DataFrame, table: str, grouped: bool = False) -> None:
        (df if grouped else df.hint("rebalance", "datepart")).write.mode("overwrite").partitionBy("datepart").parquet(self._run_part(table))

    def _read_runs(self, table: str, schema: T.StructType) -> DataFrame:
        if not self.lake.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.lake.path(table)).select(*schema.fieldNames())

    def _read_run(self, table: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._run_part(table)).select(*schema.fieldNames())

    def history(self) -> DataFrame:
        """The current history: the version of the last logged consolidation, else the seeded one."""
        return HistoryVersions(self.lake).read(self._last_run())

    def _last_run(self) -> str | None:
        done = self._log().where(F.col("step") == "consolidate").orderBy(F.col("logged_at").desc()).limit(1).collect()
        return done[0]["run_id"] if done else None

    # -- steps ---------------------------------------------------------------------------------
    def hr_load(self, deliveries: DataFrame, stop_at: str | None = None) -> None:
        self._write_run(landed_rows(deliveries), jobs.HR_RAW)
        _stop(stop_at, "hr_landed")
        known, mark = self._recorded_mark("hr_mark")
        if not known:
            mark = read_mark(jobs.read_table(self.lake, jobs.CONTROL, jobs.CONTROL_SCHEMA), HR_FEED)
            self._record("hr_mark", mark)
        raw = self._read_runs(jobs.HR_RAW, jobs.HR_SCHEMA)
        self._write_run(hr_batch(raw, mark).select(*HR_STORED), jobs.HR_STAGE)
        _stop(stop_at, "hr_staged")
        batch = self._read_run(jobs.HR_STAGE, jobs.HR_SCHEMA)
        self.lake.replace_unless_empty(batch, jobs.HR_INCREMENT, ["datepart"])
        _stop(stop_at, "hr_increment")
        jobs.commit_mark(self.lake, batch, HR_FEED, self.run_ts)

    def identity_load(self, ids: DataFrame, stop_at: str | None = None) -> None:
        self._write_run(over_all_cores(type_identity_rows(ids, self.run_ts).select(*IDENTITY_STORED)), jobs.ID_STAGE, grouped=True)
        _stop(stop_at, "identity_staged")
        rows = on_run_day(self._read_run(jobs.ID_STAGE, jobs.IDENTITY_SCHEMA), self.run_ts)
        self.lake.replace_unless_empty(rows, jobs.ID_INCREMENT, ["datepart"], reads_target=False, grouped=True)
        _stop(stop_at, "identity_increment")
        jobs.commit_mark(self.lake, rows, IDENTITY_FEED, self.run_ts)

    def consolidate(self, stop_at: str | None = None) -> None:
        # This run's own rows: after a day without changes, the increment still holds those of an earlier run.
        hr = self._read_run(jobs.HR_STAGE, jobs.HR_SCHEMA)
        ids = latest_snapshot(jobs.identity_source_view(jobs.read_table(self.lake, jobs.ID_INCREMENT, jobs.IDENTITY_SCHEMA)))
        changes_path = self.lake.path(f"_cycle_changes/load_run={self.run_id}")
        joined = join_feeds(hr, ids)
        joined.write.mode("overwrite").parquet(changes_path)
        changes = self.spark.read.schema(joined.schema).parquet(changes_path)
        self._write_run(changes.select(*jobs.BATCH_COLUMNS), jobs.CONS_STAGE)
        _stop(stop_at, "consolidated_staged")
        HistoryVersions(self.lake).merge(changes, self.run_id, self._last_run(), self.run_ts)
        _stop(stop_at, "history_written")

    def run(self, deliveries: DataFrame, ids: DataFrame, stop_at: str | None = None) -> DataFrame:
        """Run (or resume) the cycle; ``stop_at`` names a point to stop at, for drills."""
        if not self.logged("hr_load"):
            self.hr_load(deliveries, stop_at)
            self._record("hr_load")
        _stop(stop_at, "hr_load")
        if not self.logged("identity_load"):
            self.identity_load(ids, stop_at)
            self._record("identity_load")
        _stop(stop_at, "identity_load")
        if not self.logged("consolidate"):
            self.consolidate(stop_at)
            self._record("consolidate")
        return self.history()


STOP_POINTS = [
    "hr_landed", "hr_staged", "hr_increment", "hr_load",
    "identity_staged", "identity_increment", "identity_load",
    "consolidated_staged", "history_written",
]


def _stop(stop_at: str | None, point: str) -> None:
    if stop_at == point:
        raise StoppedRun(point)
