"""A toxicity classifier that is held to the same score when a text names another group.

Features are the words of a text and their first letters, lower-cased, each present or not. In
labelled sentences that name a group, the name is swapped for another one; the fit
penalises every change of score between the two, so that the names themselves carry no weight and neutral
mentions of a group aren't taken for abuse.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.llm.hashing import distinct_by_row, lower_ascii, slices, text_bytes, word_bounds, word_hashes
from hrledger.llm.labelled import sample_labels
from hrledger.session import new_run_dir

# Names of groups that are swapped for one another, each within its own line.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "blind", "deaf", "elderly", "young"),
)
STEMS = (4, 5, 6)  # bytes of a word's beginning that are features besides the whole word
LEAST_TOXIC = 5  # labelled toxic texts that a feature must occur in
MOST_FEATURES = 20_000
_SEPARATES = np.array([chr(b) if b < 128 else "a" for b in range(256)])
_SEPARATES = np.array([not (c.isalnum()) for c in _SEPARATES])


@dataclass
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def features_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features, and the index of each text's first (one more than texts)."""
    data, at = text_bytes(column)
    data = np.where(_SEPARATES[data], np.uint8(32), lower_ascii(data))
    starts, ends, first = word_bounds(data, at)
    rows = np.repeat(np.arange(len(at) - 1), np.diff(first))
    found = [(word_hashes(data, starts, ends), rows)]
    for n in STEMS:
        long = ends - starts > n
        found.append((word_hashes(data, starts[long], starts[long] + n) ^ np.uint64(n), rows[long]))
    hashes, rows = (np.concatenate(x) for x in zip(*found))
    return distinct_by_row(hashes, rows, len(at) - 1)


def swap_terms(text: str) -> str:
    """The text with every group's name swapped for the next one of its line."""
    return _TERMS.sub(lambda m: _NEXT[m[0].lower()], text)


_NEXT = {term: line[(k + 1) % len(line)] for line in IDENTITY_TERMS for k, term in enumerate(line)}
_TERMS = re.compile(r"\b(?:" + "|".join(_NEXT) + r")\b", re.IGNORECASE)
_SENTENCE = re.compile(r"[^.!?\n]+")


def fit_weights(rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, twin: np.ndarray, n_features: int, fairness: float,
                shrink: float = 1e-5, steps: int = 1500, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Logistic regression on present features, by gradient steps of adapted size (Adam).

    ``rows`` and ``columns`` list the features of each text. ``twin`` has the row of each text's swapped form, or -1;
    swapped forms have no label of their own (``toxic`` is -1). ``fairness`` weighs the squared change of score between twins.
    """
    n, labelled = len(toxic), toxic >= 0
    share = max(labelled.sum(), 1)
    paired = np.flatnonzero(twin >= 0)
    weights = np.zeros(n_features + 1)  # the last one is the bias
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = np.bincount(rows, weights[columns], n) + weights[-1]
        pull = np.where(labelled, 1 / (1 + np.exp(-np.clip(score, -50, 50))) - toxic, 0.0) / share
        change = 2 * fairness * (score[paired] - score[twin[paired]]) / max(len(paired), 1)
        push = pull.copy()
        push[paired] += change
        push[twin[paired]] -= change
        slope = np.append(np.bincount(columns, push[rows], n_features) + shrink * weights[:-1], pull.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, fairness: float = 5.0,
                 id_column: str = "doc_id", text_column: str = "text") -> ToxicityModel:
    """Fit on at most ``most_labels`` labelled documents; without toxic ones, every text scores near 0."""
    picked = F.broadcast(sample_labels(labels, "toxic", most_labels, id_column))  # at most most_labels rows
    folder = new_run_dir(docs.sparkSession, "toxicity-sample")
    docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(picked, "id").select("text", "label").write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                features, first = features_of(part.column("text"))
                toxic = np.repeat(part.column("label").to_numpy(), np.diff(first))
                keys, back = np.unique(features, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(back, toxic, len(keys)).astype(np.int64)), pa.array(np.bincount(back, minlength=len(keys)))], names=["feature", "n_toxic", "n"])

    totals = sample.agg(F.sum("label"), F.count("*")).first()
    n_toxic, n = totals[0] or 0, totals[1]
    if n_toxic == 0 or n_toxic == n:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 20.0 if n and n_toxic == n else -20.0)
    counts = sample.mapInArrow(count, "feature long, n_toxic long, n long").groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n"))
    # Features that are more than twice as frequent in toxic texts as in clean ones, beyond chance by five standard deviations.
    share = n_toxic / n
    expected = F.col("n") * F.lit(share)
    strength = (F.col("n_toxic") - expected) / F.sqrt(expected * F.lit(1 - share))
    frequent = F.col("n_toxic") / F.lit(n_toxic) > 2 * (F.col("n") - F.col("n_toxic")) / F.lit(n - n_toxic)
    best = counts.where((F.col("n_toxic") >= LEAST_TOXIC) & frequent & (strength > 5)).orderBy(strength.desc(), "feature").limit(MOST_FEATURES)
    features = np.sort(best.select("feature").toPandas()["feature"].to_numpy(np.int64).view(np.uint64))
    known = docs.sparkSession.sparkContext.broadcast(features)

    def present(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, toxic, twin = [], [], []
            for text, label in zip(frame["text"], frame["label"]):
                text = text or ""
                texts.append(text)
                toxic.append(label)
                twin.append(-1)
                if _TERMS.search(text):
                    for sentence in _SENTENCE.findall(text):
                        if _TERMS.search(sentence):
                            twin += [len(texts) + 1, -1]
                            toxic += [-1, -1]
                            texts += [sentence, swap_terms(sentence)]
            hashes, first = features_of(pa.array(texts, pa.string()))
            at = np.minimum(np.searchsorted(known.value, hashes), max(len(known.value) - 1, 0))
            hit = known.value[at] == hashes if len(known.value) else np.zeros(len(hashes), bool)
            rows = np.repeat(np.arange(len(texts)), np.diff(first))[hit]
            cut = np.searchsorted(rows, np.arange(len(texts) + 1))
            yield pd.DataFrame({"toxic": toxic, "ahead": [t - k if t >= 0 else 0 for k, t in enumerate(twin)], "has": [at[hit][a:b].tolist() for a, b in zip(cut, cut[1:])]})

    # The sample is bounded, and so are its few known features.
    table = sample.mapInPandas(present, "toxic int, ahead int, has array<long>").toPandas()
    lengths = table["has"].map(len).to_numpy(np.int64)
    rows = np.repeat(np.arange(len(table)), lengths)
    columns = np.concatenate([np.asarray(x, np.int64) for x in table["has"]]) if len(table) else np.zeros(0, np.int64)
    ahead = table["ahead"].to_numpy()
    weights, bias = fit_weights(rows, columns, table["toxic"].to_numpy(), np.where(ahead > 0, np.arange(len(table)) + ahead, -1), len(features), fairness)
    return ToxicityModel(features, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` for every whole text, between 0 and 1; null and empty texts have the score of a text without known features."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = features_of(part.column("text"))
                sums = np.full(part.num_rows, float(model.bias))
                if len(model.features):
                    at = np.minimum(np.searchsorted(model.features, hashes), len(model.features) - 1)
                    hit = model.features[at] == hashes
                    sums += np.bincount(np.repeat(np.arange(part.num_rows), np.diff(first))[hit], model.weights[at[hit]], part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -50, 50))))], names=[id_column, "score"])

    schema = T.StructType([docs.schema[id_column], T.StructField("score", T.DoubleType())])
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(score, schema)
