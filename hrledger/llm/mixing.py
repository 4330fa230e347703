"""Rates at which documents are repeated so that domains reach target weights, with DataFrame functions only.

A naive Bayes classifier, fitted on a labelled table, gives every document a probability for each domain, and its tokens count
towards the domains in these proportions. Projected gradient steps on the squared distance between expected and wanted
tokens then fit a rate for each document. A step needs the domains' totals alone; a document's rate is
recomputed from the steps so far, so nothing is stored for it.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.llm.labelled import sample_labels

logger = logging.getLogger(__name__)

BUCKETS = 4096  # words are hashed into so many buckets
STEPS = 60
CLOSE = 1e-4  # stops when every domain's total is this near its target, as a share


def word_buckets(text: Column) -> Column:
    words = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.pmod(F.hash(w), F.lit(BUCKETS)))


def fit_domains(docs: DataFrame, labels: DataFrame, domain_column: str, most_labels: int, id_column: str, text_column: str) -> dict[str, list[float]]:
    """Per domain, the log-probability of each bucket, fitted on at most ``most_labels`` rows of the labelled table."""
    picked = F.broadcast(sample_labels(labels.withColumn("_any", F.lit(1)), "_any", most_labels, id_column))  # at most most_labels rows
    known = docs.select(F.col(id_column).alias("id"), F.col(domain_column).alias("domain"), F.col(text_column).alias("text")).where("domain is not null").join(picked, "id")
    counts = known.select("domain", F.explode(word_buckets(F.col("text"))).alias("bucket")).groupBy("domain", "bucket").count().collect()  # BUCKETS rows a domain
    found: dict[str, list[float]] = {}
    for row in counts:
        found.setdefault(row["domain"], [1.0] * BUCKETS)[row["bucket"]] += row["count"]
    return {domain: [math.log(n / sum(ns)) for n in ns] for domain, ns in sorted(found.items())}


def add_shares(docs: DataFrame, model: dict[str, list[float]], text_column: str) -> DataFrame:
    """``docs`` with ``_tokens`` and ``_share``, an array with the probability of each domain; a text without words has equal ones."""
    tables = [F.split(F.lit(",".join(f"{x:.6f}" for x in table)), ",").cast("array<double>") for table in model.values()]

    def score(table: Column) -> Column:
        return F.aggregate("_buckets", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))

    # Every step is a column of its own, so that no lambda computes it again for each element.
    scored = docs.withColumn("_buckets", word_buckets(F.col(text_column))).withColumn("_scores", F.array(*map(score, tables)))
    scored = scored.withColumn("_tokens", F.size("_buckets")).withColumn("_best", F.array_max("_scores"))
    scored = scored.withColumn("_powers", F.transform("_scores", lambda s: F.exp(s - F.col("_best"))))
    scored = scored.withColumn("_sum", F.aggregate("_powers", F.lit(0.0), lambda a, b: a + b)).withColumn("_share", F.transform("_powers", lambda p: p / F.col("_sum")))
    return scored.drop("_buckets", "_scores", "_best", "_powers", "_sum")


def targets_without_loss(totals: list[float], weights: list[float]) -> list[float]:
    """Tokens per domain in proportion to ``weights``, as few as leave every domain all it has."""
    scale = max((t / w for t, w in zip(totals, weights) if w > 0), default=0.0)
    return [scale * w for w in weights]


def fit_rates(rows: DataFrame, n_domains: int, weights: list[float] | None, least_rate: float) -> Column:
    """The rate of each document as a column over ``tokens`` and ``share`` (its domain probabilities).

    Without ``weights``, a domain's target weight is the square root of its share of tokens, which evens out the mix. Rates stay at or
    above ``least_rate``, at 0 at least. Changes are kept small per token, so long and short documents of a kind get the same rate.
    """
    p = [F.get("share", F.lit(d)) for d in range(n_domains)]
    pairs = [(a, b) for a in range(n_domains) for b in range(n_domains)]
    sums = rows.agg(*(F.sum(F.col("tokens") * x) for x in p), *(F.sum(F.col("tokens") * p[a] * p[b]) for a, b in pairs)).first()
    totals = [x or 0.0 for x in sums[:n_domains]]
    overlap = {pair: x or 0.0 for pair, x in zip(pairs, sums[n_domains:])}
    targets = targets_without_loss(totals, weights or [math.sqrt(t) for t in totals])
    own = [max(overlap[d, d], 1e-9) for d in range(n_domains)]
    steepest = max(sum(overlap[a, b] / math.sqrt(own[a] * own[b]) for b in range(n_domains)) for a in range(n_domains))
    rate = F.lit(1.0)
    for _ in range(STEPS):
        misses = [want - have for want, have in zip(targets, totals)]
        if all(abs(miss) <= CLOSE * max(want, 1.0) for miss, want in zip(misses, targets)):
            break
        change = sum((p[d] * F.lit(misses[d] / own[d] / max(steepest, 1.0)) for d in range(n_domains)), F.lit(0.0))
        rate = F.greatest(F.lit(max(least_rate, 0.0)), rate + change)
        totals = list(rows.agg(*(F.sum(F.col("tokens") * x * rate) for x in p)).first())
    else:
        logger.warning("domains are still %s of their targets after %d steps", [round(have / want, 4) if want else None for have, want in zip(totals, targets)], STEPS)
    return rate


def mix_documents(docs: DataFrame, labels: DataFrame, domain_column: str = "lang", weights: dict[str, float] | None = None, least_rate: float = 0.0,
                  most_labels: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with ``_tokens`` (words), ``_share`` (domain probabilities, domains in alphabetical order), ``_rate`` and ``_copies``.

    ``_copies`` is the rate rounded up or down at random, by a hash of the id and text, so that its mean is the rate. Without any labelled
    document, every rate is 1. Null texts have no tokens and get the rate of a text of average content. Repeated rows have the same rate. Other columns may have any name and type.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("_text"))
    model = fit_domains(docs, labels, domain_column, most_labels, id_column, text_column)
    if not model:
        return rows.select("doc", F.lit(0).alias("_tokens"), F.array().cast("array<double>").alias("_share"), F.lit(1.0).alias("_rate"), F.lit(1).alias("_copies"))
    chosen = [weights.get(d, 0.0) for d in model] if weights else None
    scored = add_shares(rows, model, "_text")
    shares = scored.select(F.col("_tokens").alias("tokens"), F.transform("_share", lambda x: F.round(x, 3)).alias("share"))
    shares = shares.groupBy("share").agg(F.sum("tokens").alias("tokens")).checkpoint()  # few distinct shares stand for all documents
    rate = fit_rates(shares, len(model), chosen, least_rate)
    scored = scored.withColumn("share", F.transform("_share", lambda x: F.round(x, 3))).withColumn("_rate", rate).drop("share")
    chance = F.shiftrightunsigned(F.xxhash64(F.lit("copies"), F.col("doc")[id_column], F.col("_text")), 11) / F.lit(float(1 << 53))
    return scored.withColumn("_copies", F.floor(F.col("_rate") + chance).cast("int")).drop("_text")
