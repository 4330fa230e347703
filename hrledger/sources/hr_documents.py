"""HR deliveries: one JSON document per delivered file, records under ``Report_Entry``.

A delivery row carries the file name, its landing time and the full document
text. Documents are parsed JVM-side with ``from_json`` into an array of
string maps, so field names keep the case they were sent in and every value
arrives as its JSON text (numbers as their decimal text, JSON null as null).
A document that is not valid JSON parses to null and is reported, never
mistaken for an empty delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.schema import HR_FIELDS

RECORDS_KEY = "Report_Entry"

# A document is one object with any keys; every value is kept as its JSON text, and only the records are parsed further.
_DOCUMENTS_TYPE = T.ArrayType(T.MapType(T.StringType(), T.StringType()))
_MEMBER_TYPE = T.MapType(T.StringType(), T.StringType())
_RECORDS_TYPE = T.ArrayType(T.MapType(T.StringType(), T.StringType()))


def lower_keys(record: Column) -> Column:
    """The record with lower-cased field names.

    When two names differ only in case, the first non-null value among them is kept.
    """
    lowered = F.transform(F.map_keys(record), lambda k: F.lower(k))
    fast = F.map_from_arrays(lowered, F.map_values(record))
    merged = F.map_from_entries(
        F.transform(
            F.array_distinct(lowered),
            lambda k: F.struct(
                k.alias("key"),
                F.try_element_at(
                    F.map_values(F.map_filter(record, lambda kk, v: (F.lower(kk) == k) & v.isNotNull())), F.lit(1)
                ).alias("value"),
            ),
        )
    )
    return F.when(F.size(F.array_distinct(lowered)) == F.size(lowered), fast).otherwise(merged)


def field_of(record: Column, name: str) -> Column:
    """Value of field ``name`` in a record whose names were lower-cased by ``lower_keys``."""
    return record[name.lower()]


def over_all_tasks(deliveries: DataFrame) -> DataFrame:
    """Deal whole documents out to all cores before they are parsed.

    Documents compress so well that thousands of them lie in one small file, which a single task would read and parse. The condition always
    holds; without it, Spark moves filters on the parsed records, and the parsing with them, to before the shuffle.
    """
    dealt = deliveries.repartition(4 * deliveries.sparkSession.sparkContext.defaultParallelism, "file_name", "delivered_at")
    return dealt.withColumn("document", F.when(F.spark_partition_id() >= 0, F.col("document")))


def parse_documents(deliveries: DataFrame, text_col: str = "document") -> DataFrame:
    """Add ``records`` (array of string maps, null when absent) and ``valid_json``.

    The records key is matched ignoring case, and every record's field names
    are lower-cased once here, so later field lookups are plain map accesses.
    A valid document without the records key has no records.

    The text is parsed twice: as the only element of an array and as the only member of an object. The parser stops at the
    bracket that closes what it is in, so whatever follows the document is an error to at least one of the two.
    """
    wrapped = F.from_json(F.concat(F.lit("["), F.col(text_col), F.lit("]")), _DOCUMENTS_TYPE)
    member = F.from_json(F.concat(F.lit('{"document":'), F.col(text_col), F.lit("}")), _MEMBER_TYPE)
    document = F.when((F.size(wrapped) == 1) & (F.size(member) == 1), F.get(wrapped, F.lit(0)))
    records = F.try_element_at(
        F.map_values(F.map_filter(F.col("_doc"), lambda k, v: F.lower(k) == F.lit(RECORDS_KEY.lower()))), F.lit(1)
    )
    return (
        deliveries.withColumn("_doc", document)
        .withColumn("_records", F.from_json(records, _RECORDS_TYPE))
        .withColumns({"records": F.transform("_records", lower_keys), "valid_json": F.col("_doc").isNotNull()})
        .drop("_doc", "_records")
    )


def flatten_records(parsed: DataFrame, fields: list[tuple[str, str, str]] = HR_FIELDS,
                    keep: list[str] = []) -> DataFrame:
    """One text row per record: file_name, delivered_at, record_no, then every field under its stored name.

    ``keep`` names extra delivery columns to carry onto each record.
    """
    exploded = parsed.where(F.col("valid_json")).select(
        "file_name",
        F.col("delivered_at").cast("timestamp").alias("delivered_at"),
        *keep,
        F.posexplode("records").alias("record_no", "rec"),
    )
    return exploded.select(
        "file_name",
        "delivered_at",
        F.col("record_no").cast("int").alias("record_no"),
        *[field_of(F.col("rec"), src).alias(dst) for src, dst, _ in fields],
        *keep,
    )


def hr_records(deliveries: DataFrame, keep: list[str] = []) -> DataFrame:
    """Flatten delivered HR documents to one text row per record (invalid documents yield nothing)."""
    return flatten_records(
        parse_documents(over_all_tasks(deliveries.select("file_name", "delivered_at", "document", *keep))), keep=keep
    )


def record_field_names(parsed: DataFrame) -> Column:
    """Distinct field names over all records of a document, lower-cased."""
    records = F.filter(F.coalesce(F.col("records"), F.array()), lambda r: r.isNotNull())
    return F.array_distinct(F.flatten(F.transform(records, lambda r: F.map_keys(r))))
