"""Profiles and checks over the delivered HR files.

Per-file measures are computed inside each delivery row from its parsed
records, so a file landed twice yields two equal results without any
shuffle. Measures that group records across a file use a landing key (file
name, landing time and a SHA-256 of the document) and repeat their result
for each identical landing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.functions import is_null_token, name_day, parse_feed_timestamp, parse_int32
from hrledger.operators.pick import count_rows_and_distinct
from hrledger.schema import HR_FIELDS, HR_INT_COLUMNS, HR_KEY, HR_PAYLOAD, HR_TS_COLUMNS
from hrledger.sources.hr_documents import field_of, parse_documents


def landing_key(deliveries: DataFrame) -> DataFrame:
    """Distinct landings with how many identical copies were delivered."""
    return deliveries.groupBy(
        "file_name", "delivered_at", F.sha2(F.col("document"), 256).alias("doc_sha")
    ).agg(F.count(F.lit(1)).alias("_copies"), F.first("document").alias("document"))


def repeat_per_copy(df: DataFrame) -> DataFrame:
    """Repeat each row ``_copies`` times, restoring per-landing results."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).drop(
        "_copy", "_copies"
    )


def field_fill_rates(deliveries: DataFrame) -> DataFrame:
    """Per valid delivery and stored field: absent or null, sentinel, blank and usable counts."""
    parsed = parse_documents(deliveries.select("file_name", "delivered_at", "document")).where(F.col("valid_json"))
    recs = F.coalesce(F.col("records"), F.array())
    per_field = []
    for src, dst, _ in HR_FIELDS:
        def value(r, s=src):
            return field_of(r, s)

        n_null = F.size(F.filter(recs, lambda r: value(r).isNull()))
        n_sentinel = F.size(F.filter(recs, lambda r: F.coalesce(is_null_token(value(r)), F.lit(False))))
        n_blank = F.size(F.filter(recs, lambda r: F.coalesce(F.trim(value(r)) == F.lit(""), F.lit(False))))
        per_field.append(
            F.struct(
                F.lit(dst).alias("field"),
                n_null.cast("long").alias("n_absent_or_null"),
                n_sentinel.cast("long").alias("n_sentinel"),
                n_blank.cast("long").alias("n_blank"),
            )
        )
    n_records = F.size(recs).cast("long")
    out = parsed.select(
        "file_name",
        F.col("delivered_at").cast("timestamp").alias("delivered_at"),
        n_records.alias("n_records"),
        F.inline(F.array(*per_field)),
    )
    return out.select(
        "file_name", "delivered_at", "field", "n_records", "n_absent_or_null", "n_sentinel", "n_blank",
        (F.col("n_records") - F.col("n_absent_or_null") - F.col("n_sentinel") - F.col("n_blank")).alias("n_usable"),
    )


def bad_values(sentinel_free: DataFrame) -> DataFrame:
    """Every non-null integer or timestamp field value that does not convert to its stored type."""
    checks: list[Column] = []
    for c in HR_INT_COLUMNS + HR_TS_COLUMNS:
        typed = parse_int32(c) if c in HR_INT_COLUMNS else parse_feed_timestamp(c)
        checks.append(
            F.when(F.col(c).isNotNull() & typed.isNull(), F.struct(F.lit(c).alias("field"), F.col(c).alias("bad_value")))
        )
    flagged = sentinel_free.select(
        "file_name", "delivered_at", "record_no", F.col(HR_KEY).alias("employee_id_text"),
        F.explode(F.filter(F.array(*checks), lambda s: s.isNotNull())).alias("_bad"),
    )
    return flagged.select(
        "file_name", "delivered_at", "record_no", "employee_id_text", F.col("_bad.field").alias("field"),
        F.col("_bad.bad_value").alias("bad_value"),
    )


def duplicate_keys_per_file(deliveries: DataFrame, records_of) -> DataFrame:
    """Employees with two or more records in one landing, and how many distinct payloads they sent.

    ``records_of`` turns deliveries into the non-empty text records to check.
    """
    landings = landing_key(deliveries)
    recs = records_of(landings.select("file_name", "delivered_at", "document", "doc_sha", "_copies"))
    keyed = recs.withColumn("_emp", parse_int32(HR_KEY)).where(F.col("_emp").isNotNull())
    grouped = count_rows_and_distinct(keyed, ["file_name", "delivered_at", "doc_sha", "_copies", "_emp"], HR_PAYLOAD)
    grouped = grouped.withColumnRenamed("n_rows", "n_records").where(F.col("n_records") >= 2)
    return repeat_per_copy(grouped).select(
        "file_name", "delivered_at", F.col("_emp").alias("employee_id"), "n_records", "n_distinct"
    )


def resent_files(deliveries: DataFrame) -> DataFrame:
    """Groups of deliveries with byte-identical documents (keyed by SHA-256 and length)."""
    keyed = deliveries.select(
        "file_name", F.col("delivered_at").cast("timestamp").alias("delivered_at"),
        F.sha2(F.col("document"), 256).alias("_sha"), F.length("document").alias("_len"),
    )
    return keyed.groupBy("_sha", "_len").agg(
        F.min_by(F.struct("file_name", "delivered_at"), F.struct("delivered_at", "file_name")).alias("_first"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count(F.lit(1)).alias("n_copies"),
        F.count_distinct("file_name").alias("n_names"),
    ).where(F.col("n_copies") >= 2).select(
        F.col("_first.file_name").alias("first_file"),
        F.col("_first.delivered_at").alias("first_delivered_at"),
        "last_delivered_at", "n_copies", "n_names",
    )


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries that landed on a later day than the one named in their file name."""
    dated = deliveries.select(
        "file_name", name_day("file_name").alias("file_day"),
        F.col("delivered_at").cast("timestamp").alias("delivered_at"),
    )
    return dated.where(F.to_date("delivered_at") > F.col("file_day")).select(
        "file_name", "file_day", "delivered_at",
        F.datediff(F.to_date("delivered_at"), F.col("file_day")).cast("int").alias("days_late"),
    )


def hires_by_month(latest: DataFrame) -> DataFrame:
    """Employees per month of their latest hire date and per location, with contingent workers counted."""
    return latest.where(F.col("hire_date").isNotNull()).groupBy(
        F.trunc(F.col("hire_date"), "month").alias("hire_month"), F.col("location")
    ).agg(
        F.count(F.lit(1)).alias("n_hires"),
        F.count_if(F.lower(F.trim(F.col("worker_type"))) == F.lit("contingent worker")).alias("n_contingent"),
    )
