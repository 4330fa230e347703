"""Importance resampling of documents towards text that is labelled good.

Two generative models of hashed word n-grams are fitted, one on labelled good text (the target) and
one on all documents (the raw text). A document's log-weight is the sum over its n-grams
of the log ratio of the two models: how much likelier the target model is to give the document. Gumbel noise added to the log-weights turns "take the k
largest" into sampling without replacement in proportion to the weights.

A filter has to keep clean documents and drop bad ones, which such a draw doesn't do for short texts. For that, ``sharpness`` ranks documents by the
mean log ratio of their n-grams instead, multiplied by it; at ``FILTER`` the noise only decides between documents very close to the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.llm.hashing import shingle_hashes, slices, text_bytes, word_bounds, word_hashes
from hrledger.llm.labelled import sample_labels
from hrledger.session import new_run_dir

BITS = 18  # n-grams are hashed into 2**BITS buckets
FILTER = 1000.0  # the sharpness at which the noise is worth about 0.001 of a mean log ratio


@dataclass
class QualityModel:
    """``log_ratio`` per bucket, and the mean log ratio that best parts labelled good from labelled bad documents."""

    log_ratio: np.ndarray
    threshold: float


def ngram_buckets(column: pa.Array, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word and word pair of a column of texts, and the row of each."""
    data, at = text_bytes(column)
    starts, ends, first = word_bounds(data, at)
    words = word_hashes(data, starts, ends)
    runs = [shingle_hashes(words, first, size) for size in (1, 2)]
    hashes, rows = (np.concatenate(x) for x in zip(*runs))
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), rows


def count_ngrams(docs: DataFrame, text_column: str = "text", target_column: str = "is_target") -> tuple[np.ndarray, np.ndarray]:
    """Occurrences per bucket over all documents, and over those whose ``target_column`` is true."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for part in slices(batch, text_column):
                buckets, rows = ngram_buckets(part.column(text_column))
                target = part.column(target_column).to_numpy(zero_copy_only=False).astype(bool)
                sums[0] += np.bincount(buckets, minlength=1 << BITS)
                sums[1] += np.bincount(buckets[target[rows]], minlength=1 << BITS)
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[0, seen]), pa.array(sums[1, seen])], names=["bucket", "n", "n_target"])

    counts = docs.select(text_column, target_column).mapInArrow(count, "bucket long, n long, n_target long")
    found = counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow()  # a row per bucket at most
    raw, target = np.zeros(1 << BITS), np.zeros(1 << BITS)
    raw[found["bucket"]], target[found["bucket"]] = found["n"], found["n_target"]
    return raw, target


def log_weights(docs: DataFrame, log_ratio: np.ndarray, keep: list[str], text_column: str = "text", to: str = "log_weight") -> DataFrame:
    """The columns ``keep`` of every document, its log-weight in column ``to``, and the mean log ratio in ``<to>_mean``; a text without words has 0."""
    ratio = docs.sparkSession.sparkContext.broadcast(log_ratio.astype(np.float32))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "_text"):
                buckets, rows = ngram_buckets(part.column("_text"))
                sums = np.bincount(rows, ratio.value[buckets], part.num_rows).astype(float)  # without any n-gram, numpy counts in integers
                mean = sums / np.maximum(np.bincount(rows, minlength=part.num_rows), 1)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), pa.array(sums), pa.array(mean)], names=[*keep, to, f"{to}_mean"])

    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(to, T.DoubleType()), T.StructField(f"{to}_mean", T.DoubleType())])
    return docs.select(*keep, F.col(text_column).alias("_text")).mapInArrow(weigh, schema)


def best_threshold(weights: np.ndarray, good: np.ndarray) -> float:
    """The cut with the fewest labelled documents on the wrong side; without both labels, one that keeps all."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    weights, good = weights[order], good[order]
    wrong = np.concatenate(([0], np.cumsum(good))) + np.concatenate((np.cumsum((~good)[::-1])[::-1], [0]))
    wrong = wrong[:-1].astype(float)
    wrong[1:][weights[1:] == weights[:-1]] = np.inf  # a cut can't part equal weights
    cut = int(np.argmin(wrong))
    return float(weights[0]) if cut == 0 else float(weights[cut - 1] + weights[cut]) / 2


def fit_quality(docs: DataFrame, labels: DataFrame, most_labels: int = 60_000, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Fit the n-gram models and the threshold.

    The raw model counts every document. At most ``most_labels`` labelled rows are used: two thirds of them give the target
    model its good texts, the rest set the threshold.
    """
    picked = F.broadcast(sample_labels(labels, "quality", most_labels, id_column))  # at most most_labels rows
    marked = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(picked, "id", "left")
    to_fit = F.pmod(F.xxhash64(F.lit("fold"), "id"), F.lit(3)) != 0
    raw, target = count_ngrams(marked.withColumn("is_target", F.coalesce((F.col("label") == 1) & to_fit, F.lit(False))))
    log_ratio = np.log((target + 1) / (target.sum() + len(target))) - np.log((raw + 1) / (raw.sum() + len(raw)))
    if not target.any():
        return QualityModel(np.zeros(len(raw)), -np.inf)
    held = log_weights(marked.where(F.col("label").isNotNull() & ~to_fit), log_ratio, ["label"]).toPandas()
    return QualityModel(log_ratio, best_threshold(held["log_weight_mean"].to_numpy(), held["label"].to_numpy() == 1))


def gumbel_key(log_weight: Column, *identity: Column) -> Column:
    """The log-weight plus standard Gumbel noise that depends on ``identity`` alone."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("gumbel"), *identity), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return log_weight - F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest value of a one-column frame, by counts in ever finer bins; nothing is sorted."""
    column = F.col(values.columns[0])
    low, high = values.agg(F.min(column), F.max(column)).first()
    above = 0  # values greater than high
    while low < high:
        step = (high - low) / 1024
        inside = values.where(column.between(low, high))
        bins = inside.groupBy(F.least(F.floor((column - low) / step), F.lit(1023)).alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(bins.collect(), key=lambda r: -r["bin"]):  # 1,024 rows at most
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
    return high


def resample(docs: DataFrame, model: QualityModel, keep: list[str], id_column: str = "doc_id", text_column: str = "text", sharpness: float | None = None) -> DataFrame:
    """Documents drawn in proportion to their importance, or nearly a filter with ``sharpness`` (see above): columns ``keep`` and ``_log_weight``.

    The size k of the sample is the number of documents whose mean log ratio reaches the model's threshold, so the share
    that is taken follows the share of good text. Rows with equal keys at the k-th place all stay (exact copies under one id).
    Null texts count as empty, and empty texts have the log-weight 0, that of text as common in either model.
    """
    mean = F.col("_log_weight_mean")
    key = gumbel_key(F.col("_log_weight") if sharpness is None else mean * F.lit(sharpness), F.col(id_column))
    keys = log_weights(docs, model.log_ratio, [id_column], text_column, "_log_weight")
    folder = new_run_dir(docs.sparkSession, "quality-keys")
    keys.select(mean, key.alias("key")).write.parquet(folder)
    staged = docs.sparkSession.read.parquet(folder)
    k = staged.where(mean >= model.threshold).count()
    scored = log_weights(docs, model.log_ratio, keep, text_column, "_log_weight")
    chosen = scored.where(key >= kth_largest(staged.select("key"), k)) if k else scored.where(F.lit(False))
    return chosen.drop("_log_weight_mean")
