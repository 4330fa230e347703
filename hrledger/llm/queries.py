"""Named jobs over a folder of tables: each takes a session and the folder, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrledger.llm import decontamination, fingerprints, mixing, near_duplicates, quality, secrets, token_counts, token_files, toxicity, url_filter, warc, whitening
from hrledger.session import new_run_dir

END_OF_TEXT = 2  # id written after each document
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled by their importance for labelled good text: doc_id and log_weight of those taken."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    return quality.resample(docs, model, ["doc_id"]).withColumnRenamed("_log_weight", "log_weight")


def web_archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and read the archives back: size, digest, kind and reference of each record."""
    target = new_run_dir(spark, "warc")
    index = warc.write_archives(_table(spark, folder, "pages"), target)
    records = warc.payload_sizes(warc.read_archives(index, target))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; the labels of a third of the ids are held out of the fit."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials, access keys, hexadecimal secrets, signed tokens and private keys in every document."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def unigram_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = token_counts.load_pieces(_vocabulary("piece_bpe_32k.model"))
    return token_counts.count_tokens(_table(spark, folder, "documents"), pieces)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to binary shards and read them back: place, number and checksum."""
    target = new_run_dir(spark, "token-ids")
    manifest = token_files.write_shards(_table(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), END_OF_TEXT, target)
    return token_files.read_shards(manifest, target)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document's shingle set, and the component of near duplicates it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold near copies of benchmark items."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to repeat every document so that the languages' shares even out."""
    mixed = mixing.mix_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return mixed.select("doc.doc_id", F.col("_tokens").alias("n_words"), F.col("_share").alias("domain_shares"), F.col("_rate").alias("rate"), F.col("_copies").alias("copies"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host and path, the URL rule that decides about it, and whether it is allowed or blocked."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the eight leading components of all, each scaled to unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
