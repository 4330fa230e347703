"""Join cleaned HR changes to identity accounts and shape them into the consolidated layout.

The identity side contributes only the office address, the e-mail address
and the principal name; every other attribute comes from HR, under the
consolidated names, and the placeholder attributes are a single space.
``USER_ID`` is read as an integer before the join, so text such as ``N/A``
(the identity feed's hottest value) never reaches the shuffle: Spark infers
an is-not-null filter for the inner equi-join and drops those rows map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.functions import parse_int32
from hrledger.operators.fold import latest_values
from hrledger.operators.pick import pick_first
from hrledger.schema import (
    ACTIVE_FLAG,
    BATCH_COLUMNS,
    CARRIED,
    HR_COLUMNS,
    HR_KEY,
    HR_TO_CONSOLIDATED,
    IDENTITY_TO_CONSOLIDATED,
    PLACEHOLDER_VALUE,
    PLACEHOLDERS,
)
from hrledger.sources.identity import account_states

_FROM_HR = {dst: src for src, dst in HR_TO_CONSOLIDATED.items()}
IDENTITY_PARTS = sorted(set(IDENTITY_TO_CONSOLIDATED.values()))


def _attribute(name: str) -> Column:
    if name in PLACEHOLDERS:
        return F.lit(PLACEHOLDER_VALUE)
    if name in IDENTITY_TO_CONSOLIDATED:
        return F.col(f"_id_{IDENTITY_TO_CONSOLIDATED[name]}")
    if name == "job_title":
        return F.col("position_title")
    return F.col(_FROM_HR.get(name, name))


def identity_keys(ids: DataFrame) -> DataFrame:
    """The identity columns a change needs, keyed by the HR employee id they name."""
    return ids.select(
        parse_int32("USER_ID").alias("_id_employee"),
        *[F.col(c).alias(f"_id_{c}") for c in IDENTITY_PARTS],
    ).where(F.col("_id_employee").isNotNull())


def join_feeds(hr: DataFrame, ids: DataFrame, extra: list[str] = ["file_name", "record_no"]) -> DataFrame:
    """Inner join of HR rows to identity rows on employee id; duplicate accounts multiply.

    Returns the consolidated layout plus ``extra`` HR columns (used to order changes).
    """
    joined = hr.where(F.col(HR_KEY).isNotNull()).join(
        identity_keys(ids), F.col(HR_KEY) == F.col("_id_employee"), "inner"
    )
    keep = [c for c in extra if c in hr.columns]
    return joined.select(
        F.col(HR_KEY),
        *[_attribute(c).alias(c) for c in CARRIED],
        F.lit(ACTIVE_FLAG).alias("active_ind"),
        F.col("load_datetime"),
        F.col("datepart"),
        *keep,
    )


def join_feeds_by_day(hr: DataFrame, ids: DataFrame, extra: list[str] = ["file_name", "record_no"]) -> DataFrame:
    """Like ``join_feeds``, but each HR row joins the identity snapshot its ``_snapshot_day`` names.

    ``ids`` carries ``snapshot_day``; the join is on (snapshot day, employee id).
    """
    keyed = ids.select(
        F.col("snapshot_day").alias("_id_snapshot_day"),
        parse_int32("USER_ID").alias("_id_employee"),
        *[F.col(c).alias(f"_id_{c}") for c in IDENTITY_PARTS],
    ).where(F.col("_id_employee").isNotNull())
    joined = hr.where(F.col(HR_KEY).isNotNull()).join(
        keyed,
        (F.col("_snapshot_day") == F.col("_id_snapshot_day")) & (F.col(HR_KEY) == F.col("_id_employee")),
        "inner",
    )
    keep = [c for c in extra if c in hr.columns]
    return joined.select(
        F.col(HR_KEY),
        *[_attribute(c).alias(c) for c in CARRIED],
        F.lit(ACTIVE_FLAG).alias("active_ind"),
        F.col("load_datetime"),
        F.col("datepart"),
        *keep,
    )


def consolidated_batch(hr: DataFrame, latest_ids: DataFrame) -> DataFrame:
    """The 53-column consolidated stage rows for cleaned HR rows and the latest identity snapshot."""
    return join_feeds(hr, latest_ids, extra=[]).select(*BATCH_COLUMNS)


def one_account_per_employee(latest_ids: DataFrame) -> DataFrame:
    """Per employee id, the state of its account with the smallest ID in the snapshot."""
    states = account_states(latest_ids, ["ID"])
    keyed = states.withColumn("_emp", parse_int32("USER_ID")).where(F.col("_emp").isNotNull())
    return pick_first(keyed, ["_emp"], [F.col("ID")]).drop("_emp")


def folded_batch(hr: DataFrame, latest_ids: DataFrame) -> DataFrame:
    """One change per employee: HR rows folded to their latest values, joined to one account.

    ``load_datetime`` is the greatest load time of the employee's rows and
    ``datepart`` its day.
    """
    folded = latest_values(hr).withColumnRenamed("last_load_datetime", "load_datetime")
    folded = folded.withColumn("datepart", F.to_date("load_datetime"))
    for c in HR_COLUMNS:
        if c not in folded.columns:
            folded = folded.withColumn(c, F.lit(None))
    return consolidated_batch(folded, one_account_per_employee(latest_ids))
