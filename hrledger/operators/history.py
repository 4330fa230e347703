"""Sparse-update type-2 history of employees.

A change names only what changed: a null or ``NULL`` value means "unchanged".
Each applied change closes the employee's active versions and opens a new
version whose every carried attribute is the change's value when it is
usable, otherwise the value of the version it replaces. The rules:

* no change for a key: its versions stay as they are (absence never deletes);
* no history for a key: the first change opens as received;
* an active version: all active versions close (flag ``N``, end at midnight
  before the change's load day) and a filled version opens;
* only closed versions: the change is lost and the history is unchanged.

Only active versions take part in the joins; closed versions, most of a long
history, pass through without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrledger.functions import age_rank_desc, is_active_flag, previous_midnight, usable, utc_time
from hrledger.operators.key_ranges import MOST_ROWS, cut_large_keys, in_range, with_neighbours
from hrledger.operators.pick import pick_first
from hrledger.schema import (
    ACTIVE_FLAG,
    CARRIED,
    CARRIED_TYPES,
    CLOSED_FLAG,
    HISTORY_COLUMNS,
    HR_KEY,
    NULL_TOKENS,
    OPEN_END,
)

# Order in which changes to one key are applied; nulls sort first.
CHANGE_ORDER = ["load_datetime", "file_name", "record_no", "rsa_unique_personel_id", "email_work", "office_address"]


def active_versions(history: DataFrame) -> DataFrame:
    """Versions whose flag is set and not ``N``; a null flag is not active."""
    return history.where(is_active_flag("active_ind"))


def version_recency(columns: list[str] | None = None) -> list[Column | str]:
    """Newest version first: latest start, then greatest datepart, then load time (nulls first),
    then smallest position_title (nulls first); other columns only make the pick repeatable."""
    head = ["effective_startdate", "datepart", "load_datetime", "position_title", HR_KEY]
    rest = [c for c in (columns or HISTORY_COLUMNS) if c not in head]
    return [
        age_rank_desc("effective_startdate"),
        age_rank_desc("datepart", kind="date"),
        age_rank_desc("load_datetime", nulls_first=True),
        "position_title",
        *rest,
    ]


def base_versions(history: DataFrame) -> DataFrame:
    """Per key, the active version a change is filled from: the newest one."""
    return pick_first(active_versions(history), [HR_KEY], version_recency(history.columns))


def _effective(ts: Column, run_ts: dt.datetime) -> Column:
    return F.coalesce(ts, utc_time(run_ts))


def _open_row(values: dict[str, Column], load_ts: Column, datepart: Column, run_ts: dt.datetime,
              end: Column | None = None, flag: Column | None = None) -> list[Column]:
    start = _effective(load_ts, run_ts)
    return [
        values[HR_KEY].alias(HR_KEY),
        *[values[c].alias(c) for c in CARRIED],
        (flag if flag is not None else F.lit(ACTIVE_FLAG)).alias("active_ind"),
        start.alias("effective_startdate"),
        (end if end is not None else utc_time(OPEN_END)).alias("effective_enddate"),
        load_ts.alias("load_datetime"),
        F.coalesce(datepart, F.to_date(start)).alias("datepart"),
    ]


def fill_value(new: Column, old: Column, dtype: str, tokens: list[str] = NULL_TOKENS) -> Column:
    """The change's value when usable, else the old version's value ('' and ' ' are values)."""
    return F.when(usable(new, dtype, tokens), new).otherwise(old)


def carry_forward(batch: DataFrame, history: DataFrame, run_ts: dt.datetime,
                  tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Filled versions for keys of ``batch`` (one row per key) that have an active version."""
    base = base_versions(history).alias("o")
    b = batch.alias("b")
    joined = b.join(base, F.col(f"b.{HR_KEY}") == F.col(f"o.{HR_KEY}"), "inner")
    values = {HR_KEY: F.col(f"b.{HR_KEY}")}
    for c in CARRIED:
        values[c] = fill_value(F.col(f"b.{c}"), F.col(f"o.{c}"), CARRIED_TYPES[c], tokens)
    return joined.select(*_open_row(values, F.col("b.load_datetime"), F.col("b.datepart"), run_ts))


def _change_marks(batch: DataFrame) -> DataFrame:
    """Keys of a one-row-per-key batch with the load time that closes their versions."""
    return batch.select(HR_KEY, F.col("load_datetime").alias("_change_ts"), F.lit(True).alias("_changed"))


def _close(rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows joined with ``_changed``/``_change_ts``: changed ones close, the rest stay."""
    hit = F.coalesce(F.col("_changed"), F.lit(False))
    out = []
    for c in HISTORY_COLUMNS:
        if c == "active_ind":
            out.append(F.when(hit, F.lit(CLOSED_FLAG)).otherwise(F.col(c)).alias(c))
        elif c == "effective_enddate":
            out.append(
                F.when(hit, previous_midnight(_effective(F.col("_change_ts"), run_ts))).otherwise(F.col(c)).alias(c)
            )
        else:
            out.append(F.col(c))
    return rows.select(*out)


def close_versions(history: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Active versions of keys in ``batch``, closed at midnight before the change's load day."""
    marks = _change_marks(batch)
    return _close(active_versions(history).join(marks, HR_KEY, "inner"), run_ts)


def new_key_versions(history: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Batch rows of keys with no history at all, opened as received."""
    fresh = batch.join(history.select(HR_KEY), HR_KEY, "left_anti")
    values = {c: F.col(c) for c in [HR_KEY] + CARRIED}
    return fresh.select(*_open_row(values, F.col("load_datetime"), F.col("datepart"), run_ts))


def open_versions(history: DataFrame, batch: DataFrame, run_ts: dt.datetime,
                  tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """New versions: filled for keys with an active version, as received for new keys."""
    return carry_forward(batch, history, run_ts, tokens).unionByName(new_key_versions(history, batch, run_ts))


def unchanged_keys(history: DataFrame, batch: DataFrame, run_ts: dt.datetime,
                   tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """Keys whose filled version equals their base in every carried attribute (nulls equal)."""
    base = base_versions(history).alias("o")
    filled = carry_forward(batch, history, run_ts, tokens).alias("n")
    same = F.lit(True)
    for c in CARRIED:
        same = same & F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    return filled.join(base, HR_KEY, "inner").where(same).select(HR_KEY)


def merge_batch(history: DataFrame, batch: DataFrame, run_ts: dt.datetime, skip_unchanged: bool = False,
                tokens: list[str] = NULL_TOKENS) -> DataFrame:
    """The next history after applying one batch with at most one change per key.

    ``skip_unchanged`` ignores changes that would reopen an identical version,
    so replaying a batch is a no-op.
    """
    if skip_unchanged:
        batch = batch.join(unchanged_keys(history, batch, run_ts, tokens), HR_KEY, "left_anti")
    history = history.select(*HISTORY_COLUMNS)
    marks = _change_marks(batch)
    is_act = is_active_flag("active_ind")
    closed_part = history.where(~is_act)
    active_part = _close(history.where(is_act).join(marks, HR_KEY, "left"), run_ts)
    opened = open_versions(history, batch, run_ts, tokens)
    return closed_part.unionByName(active_part).unionByName(opened)


def lost_changes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys of ``batch`` whose history has rows but none active: the merge drops their change."""
    per_key = history.groupBy(HR_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(is_active_flag("active_ind")).alias("_n_active"),
        F.max("effective_enddate").alias("last_enddate"),
    )
    return (
        batch.select(HR_KEY, F.col("load_datetime").alias("change_load_datetime"))
        .join(per_key.where(F.col("_n_active") == 0), HR_KEY, "inner")
        .select(HR_KEY, "n_versions", "last_enddate", "change_load_datetime")
    )


# Changes of one key are scanned in chunks of consecutive rows: one load time,
# one file and a block of this many record positions.
CHUNK_RECORDS = 1024


def apply_changes(history: DataFrame, changes: DataFrame, run_ts: dt.datetime,
                  order: list[str] = CHANGE_ORDER, tokens: list[str] = NULL_TOKENS,
                  chunk_records: int = CHUNK_RECORDS) -> DataFrame:
    """Apply any number of changes per key, in ``order``, as consecutive merges would.

    Change k of a key is filled from the version opened by change k-1, so its
    value is the last usable value among changes 1..k, else the fallback: the
    base (newest active version) or, for a new key, the first change as
    received. Every version opened and closed within the batch ends at
    midnight before the next change's load day.

    The running "last usable value" is a prefix scan, done in two levels so
    that no key, however many changes it has, is scanned by a single task:
    changes are cut into chunks of consecutive rows (same load time and file,
    ``chunk_records`` record positions); each chunk is reduced by a partial
    aggregation; a window per key runs over the chunk summaries only; and a
    window per chunk finishes the scan row by row.
    """
    history = history.select(*HISTORY_COLUMNS)
    is_act = is_active_flag("active_ind")
    active = history.where(is_act)
    first = _first_changes(changes, order)
    closed_now = _close(active.join(first, HR_KEY, "left"), run_ts)
    opened = _open_in_order(active, history, changes, first, run_ts, order, tokens, chunk_records)
    return history.where(~is_act).unionByName(closed_now).unionByName(opened)


def merge_parts(active: DataFrame, known: DataFrame, changes: DataFrame, run_ts: dt.datetime,
                chunk_records: int = CHUNK_RECORDS) -> tuple[DataFrame, DataFrame]:
    """What ``apply_changes`` closes and what it opens, without the versions that stay as they are.

    ``active`` holds the active versions, and ``known`` the keys of all versions. ``changes`` should be stored rows, since the number of changes
    that the busiest key has is looked up first: up to ``chunk_records``, one window per key opens the versions.
    """
    first = _first_changes(changes, CHANGE_ORDER)
    most = changes.groupBy(HR_KEY).count().agg(F.max("count")).first()[0]
    if most is None or most <= chunk_records:
        opened = _open_few(active.join(first.select(HR_KEY), HR_KEY, "left_semi"), known, changes, run_ts)
    else:
        opened = _open_in_order(active, known, changes, first, run_ts, CHANGE_ORDER, NULL_TOKENS, chunk_records)
    return _close(active.join(first, HR_KEY), run_ts), opened


def _open_few(replaced: DataFrame, known: DataFrame, changes: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The versions that the changes open, for keys with few changes each; ``replaced`` holds the active versions of these keys."""
    base = pick_first(replaced, [HR_KEY], version_recency()).select(HR_KEY, F.struct(*CARRIED).alias("_base"))
    closed_only = known.join(changes.select(HR_KEY), HR_KEY, "left_semi").join(base.select(HR_KEY), HR_KEY, "left_anti")
    over = f"OVER (PARTITION BY {HR_KEY} ORDER BY {', '.join(CHANGE_ORDER)}"  # ascending, nulls first
    upto = f"{over} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    sent = {c: f"if(upper({c}) IN ({tokens}), NULL, {c})" if CARRIED_TYPES[c] == "string" else c for c in CARRIED}
    scanned = changes.join(closed_only.select(HR_KEY), HR_KEY, "left_anti").join(base, HR_KEY, "left").withColumn("_start", _effective(F.col("load_datetime"), run_ts)).selectExpr(
        HR_KEY, "load_datetime", "datepart", f"lead(_start) {over}) AS _next", f"coalesce(_base, first(struct({', '.join(CARRIED)})) {upto}) AS _fallback",
        *[f"last({sent[c]}, true) {upto} AS {c}" for c in CARRIED],
    )
    filled = scanned.selectExpr(HR_KEY, "load_datetime", "datepart", "_next", *[f"coalesce({c}, _fallback.{c}) AS {c}" for c in CARRIED])
    return filled.select(*_open_row({c: F.col(c) for c in [HR_KEY, *CARRIED]}, F.col("load_datetime"), F.col("datepart"), run_ts, **_until(F.col("_next"))))


def _until(next_ts: Column) -> dict[str, Column]:
    """End and flag of an opened version that the key's next change, if any, closes."""
    return {
        "end": F.when(next_ts.isNull(), utc_time(OPEN_END)).otherwise(previous_midnight(next_ts)),
        "flag": F.when(next_ts.isNull(), F.lit(ACTIVE_FLAG)).otherwise(F.lit(CLOSED_FLAG)),
    }


def _first_changes(changes: DataFrame, order: list[str]) -> DataFrame:
    """Keys in the batch with the load time of their first change; their active versions close."""
    return changes.groupBy(HR_KEY).agg(
        F.min_by(F.col("load_datetime"), F.struct(*order)).alias("_change_ts"), F.lit(True).alias("_changed"),
    )


def _open_in_order(active: DataFrame, known: DataFrame, changes: DataFrame, first: DataFrame, run_ts: dt.datetime,
                   order: list[str], tokens: list[str], chunk_records: int) -> DataFrame:
    """The versions that the changes open, see ``apply_changes``."""
    seq = F.struct(*[F.col(c) for c in order])
    start_ts = _effective(F.col("load_datetime"), run_ts)

    # Changes of keys with an active version or with no history; keys with only closed versions lose them.
    base = pick_first(active.join(first.select(HR_KEY), HR_KEY, "left_semi"), [HR_KEY], version_recency())
    applicable = changes.join(base.select(HR_KEY), HR_KEY, "left_semi").unionByName(
        changes.join(known.select(HR_KEY), HR_KEY, "left_anti")
    )

    # Fallback per key: the base's values, or the first change as received for a new key.
    first_received = applicable.groupBy(HR_KEY).agg(F.min_by(F.struct(*CARRIED), seq).alias("_r"))
    fallback = first_received.join(base.select(HR_KEY, F.struct(*CARRIED).alias("_b")), HR_KEY, "left").select(
        HR_KEY, F.coalesce(F.col("_b"), F.col("_r")).alias("_fb")
    )

    chunk_cols = ["load_datetime", "file_name", "_block"]
    rows = applicable.withColumn("_block", F.floor(F.col("record_no") / F.lit(chunk_records)))
    sent = {c: F.when(usable(c, CARRIED_TYPES[c], tokens), F.col(c)) for c in CARRIED}

    # Level 1: per chunk, the last usable value of every attribute and the chunk's first start.
    chunks = rows.groupBy(HR_KEY, *chunk_cols).agg(
        *[F.max_by(F.col(c), F.when(sent[c].isNotNull(), seq)).alias(f"_l_{c}") for c in CARRIED],
        F.min_by(start_ts, seq).alias("_first_start"),
    )
    # Level 2: per key, over chunk summaries: values carried in from earlier chunks, next chunk's start.
    w_chunks = Window.partitionBy(HR_KEY).orderBy(*[F.col(c).asc_nulls_first() for c in chunk_cols])
    before = w_chunks.rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        HR_KEY, *chunk_cols,
        *[F.last(F.col(f"_l_{c}"), ignorenulls=True).over(before).alias(f"_in_{c}") for c in CARRIED],
        F.lead("_first_start").over(w_chunks).alias("_next_chunk_start"),
    ).join(fallback, HR_KEY, "left")
    # Level 3: within each chunk, row by row.
    w_rows = Window.partitionBy(HR_KEY, *chunk_cols).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    upto = w_rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = rows.select(
        HR_KEY, *chunk_cols, "datepart",
        *[F.last(sent[c], ignorenulls=True).over(upto).alias(f"_w_{c}") for c in CARRIED],
        F.lead(start_ts).over(w_rows).alias("_next_in_chunk"),
    )
    # Chunk keys may be null (e.g. no file name); match them null-safely.
    on = [scanned[HR_KEY] == carried[HR_KEY]] + [scanned[c].eqNullSafe(carried[c]) for c in chunk_cols]
    joined = scanned.join(carried, on, "inner")
    values = {HR_KEY: scanned[HR_KEY]}
    for c in CARRIED:
        values[c] = F.coalesce(F.col(f"_w_{c}"), F.col(f"_in_{c}"), F.col(f"_fb.{c}"))
    next_ts = F.coalesce(F.col("_next_in_chunk"), F.col("_next_chunk_start"))
    return joined.select(
        *_open_row(
            values,
            scanned["load_datetime"],
            scanned["datepart"],
            run_ts,
            **_until(next_ts),
        )
    )


def merge_footprint(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct ``datepart`` values that a merge of ``changes`` alters: those of the active versions it
    closes and of the versions it opens. Changes to keys with only closed versions open nothing."""
    keys = changes.select(HR_KEY).distinct()
    closing = active_versions(history).join(keys, HR_KEY, "left_semi").select("datepart")
    only_closed = history.groupBy(HR_KEY).agg(F.bool_or(is_active_flag("active_ind")).alias("_active")).where(~F.col("_active"))
    opening = changes.join(only_closed, HR_KEY, "left_anti").select(F.coalesce(F.col("datepart"), F.to_date("load_datetime")).alias("datepart"))
    return closing.unionByName(opening).where(F.col("datepart").isNotNull()).distinct()


# Versions of a key in order, nulls first; versions equal in all of these are equal throughout.
RUN_ORDER = ["effective_startdate", "datepart", "load_datetime", *CARRIED, "active_ind", "effective_enddate"]


def _version_runs(history: DataFrame, most_rows: int) -> DataFrame:
    """History rows with ``_first`` and ``_last``: whether they begin or end a run of consecutive versions equal in every carried attribute."""
    rows = with_neighbours(cut_large_keys(history.select(*HISTORY_COLUMNS), HR_KEY, "effective_startdate", most_rows), HR_KEY, RUN_ORDER)
    w = in_range(HR_KEY, RUN_ORDER)
    values = F.struct(*CARRIED)
    marked = rows.select(
        "*",
        (~values.eqNullSafe(F.lag(values).over(w))).alias("_first"),
        (~values.eqNullSafe(F.lead(values).over(w))).alias("_last"),
    )
    return marked.where(~F.col("_guest")).drop("_guest")


def collapse_unchanged(history: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """Merge runs of consecutive versions equal in every carried attribute into one version.

    The run keeps its first version's values, start, load time and datepart,
    and takes its last version's end and flag. Versions of a key are ordered
    by start, datepart and load time, nulls first. Keys with more than
    ``most_rows`` versions are spread over several tasks.
    """
    # With only the ends of each run left, the row after a run's first version is its last one.
    ends = _version_runs(history, most_rows).where(F.col("_first") | F.col("_last"))
    order = [*RUN_ORDER, "_last"]
    w = in_range(HR_KEY, order)
    paired = with_neighbours(ends, HR_KEY, order).withColumns({
        "_end": F.when(F.col("_last"), F.col("effective_enddate")).otherwise(F.lead("effective_enddate").over(w)),
        "_flag": F.when(F.col("_last"), F.col("active_ind")).otherwise(F.lead("active_ind").over(w)),
    })
    return (
        paired.where(F.col("_first") & ~F.col("_guest"))
        .withColumns({"effective_enddate": F.col("_end"), "active_ind": F.col("_flag")})
        .select(*HISTORY_COLUMNS)
    )


def collapse_footprint(history: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``(datepart, keeps_rows)`` for each day holding a version that collapsing changes or removes."""
    return _version_runs(history, most_rows).groupBy("datepart").agg(
        F.bool_or(~(F.col("_first") & F.col("_last"))).alias("_altered"), F.bool_or("_first").alias("keeps_rows")
    ).where("_altered").drop("_altered")
