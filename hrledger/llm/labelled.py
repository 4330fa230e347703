"""A bounded sample of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labels(labels: DataFrame, label_column: str, most: int, id_column: str = "doc_id") -> DataFrame:
    """``(id, label)`` for at most ``most`` labelled ids, chosen by a hash of the id.

    Rows with a null id or label are skipped; an id with several labels has the smallest.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    each = known.groupBy(F.col(id_column).alias("id")).agg(F.min(label_column).cast("int").alias("label"))
    return each.orderBy(F.xxhash64("id"), "id").limit(most)
