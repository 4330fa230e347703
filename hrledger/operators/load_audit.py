"""What became of the delivered HR records: marks day by day, where records were skipped, and values that older files overwrote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrledger.functions import is_active_flag, name_day, parse_int32
from hrledger.operators.clean import null_sentinels, type_hr_records
from hrledger.operators.hr_reports import landing_key, repeat_per_copy
from hrledger.schema import HR_KEY, HR_PAYLOAD, HR_STRING_PAYLOAD, HR_TYPES
from hrledger.sources.hr_documents import hr_records, parse_documents


def mark_history(deliveries: DataFrame, clean_rows: DataFrame, first_mark: Column) -> DataFrame:
    """The HR mark before and after each delivery day, with the day's files that it missed, and those that came late or again.

    The load keeps the greatest load time that it has seen, so the mark is a running maximum over the days' cleaned rows and the load needn't
    be run day by day. The window holds a row per day.
    """
    day = F.to_date("delivered_at").alias("delivery_day")
    files = deliveries.select(F.col("delivered_at").cast("timestamp").alias("delivered_at"), "file_name", F.sha2("document", 256).alias("text"))
    earliest = files.groupBy("text").agg(F.min("delivered_at").alias("earliest"))
    files = files.join(earliest, "text").select(
        day, "delivered_at", (F.to_date("delivered_at") > name_day("file_name")).alias("late"), (F.col("delivered_at") > F.col("earliest")).alias("resent")
    )
    greatest = clean_rows.groupBy(F.to_date("load_datetime").alias("delivery_day")).agg(F.max("load_datetime").alias("_greatest"))
    so_far = Window.orderBy("delivery_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marks = files.select("delivery_day").distinct().join(greatest, "delivery_day", "left")
    marks = marks.withColumn("mark_after", F.greatest(first_mark, F.max("_greatest").over(so_far)))
    marks = marks.withColumn("mark_before", F.coalesce(F.lag("mark_after").over(Window.orderBy("delivery_day")), first_mark))
    return files.join(marks, "delivery_day").groupBy("delivery_day", "mark_before", "mark_after").agg(
        F.count("*").alias("n_files"),
        F.count_if(F.col("delivered_at") <= F.col("mark_before")).alias("n_missed"),
        F.count_if("late").alias("n_late"),
        F.count_if("resent").alias("n_resent"),
    )


STEPS = ["before_mark", "empty", "without_identity", "only_closed", "applied"]


def load_reconciliation(deliveries: DataFrame, latest_ids: DataFrame, history: DataFrame, mark: Column) -> DataFrame:
    """Per delivery, its number of records and how many ended at each step of the load; nulls where the document is not valid JSON."""
    landings = landing_key(deliveries)
    key = ["file_name", "delivered_at", "doc_sha"]
    rows = null_sentinels(type_hr_records(hr_records(landings, keep=["doc_sha"]), keep=["doc_sha"]), HR_STRING_PAYLOAD)
    known = latest_ids.select(parse_int32("USER_ID").alias(HR_KEY), F.lit(True).alias("_known")).dropna().distinct()
    versions = history.groupBy(HR_KEY).agg(F.bool_or(is_active_flag("active_ind")).alias("_active"))
    step = (
        F.when(F.col("load_datetime") <= mark, "before_mark")
        .when(F.coalesce(*(F.col(c).cast("string") for c in HR_PAYLOAD)).isNull(), "empty")
        .when(F.col("_known").isNull(), "without_identity")
        .when(~F.col("_active"), "only_closed")
        .otherwise("applied")
    )
    ended = rows.join(known, HR_KEY, "left").join(versions, HR_KEY, "left").select("file_name", F.col("load_datetime").alias("delivered_at"), "doc_sha", step.alias("step"))
    counts = ended.groupBy(*key).agg(F.count("*").alias("n_records"), *(F.count_if(F.col("step") == s).alias(f"n_{s}") for s in STEPS))
    files = parse_documents(landings).select("file_name", F.col("delivered_at").cast("timestamp").alias("delivered_at"), "doc_sha", "_copies", "valid_json")
    names = ["n_records", *(f"n_{s}" for s in STEPS)]
    found = files.join(counts, key, "left").select("file_name", "delivered_at", "_copies", *(F.when(F.col("valid_json"), F.coalesce(n, F.lit(0))).alias(n) for n in names))
    return repeat_per_copy(found)


def _as_text(name: str) -> Column:
    return F.date_format(name, "yyyy-MM-dd HH:mm:ss") if HR_TYPES[name] == "timestamp" else F.col(name).cast("string")


def stale_overwrites(clean_rows: DataFrame) -> DataFrame:
    """Employee fields whose current value came from an older file than another value of theirs.

    Both winners of a field, by landing and by the day its file names, are found in one aggregation.
    """
    landed = [F.col(c) for c in ("load_datetime", "file_name", "record_no")]
    file_day = F.coalesce(name_day("file_name"), F.to_date("load_datetime"))

    def last(name: str, order: list[Column]) -> Column:
        text = _as_text(name)
        return F.max_by(F.struct(text.alias("value"), F.col("file_name").alias("file")), F.when(F.col(name).isNotNull(), F.struct(*order, text)))

    winners = (F.struct(last(c, landed).alias("current"), last(c, [file_day, *landed]).alias("newest")).alias(c) for c in HR_PAYLOAD)
    folded = clean_rows.where(F.col(HR_KEY).isNotNull()).groupBy(HR_KEY).agg(*winners)
    fields = folded.select(HR_KEY, F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("won")) for c in HR_PAYLOAD))).alias("f"))
    return fields.where("f.won.current.value != f.won.newest.value").select(
        HR_KEY, "f.attribute", F.col("f.won.current.value").alias("current_value"), F.col("f.won.newest.value").alias("newest_value"),
        F.col("f.won.current.file").alias("current_file"), F.col("f.won.newest.file").alias("newest_file"),
    )
