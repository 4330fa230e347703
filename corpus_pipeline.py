"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and write token ids.

Each stage takes the documents that the one before it kept, and returns them with the same columns, whatever those are; the last one
returns where each document's token ids lie. Null and empty texts are near copies of nothing and hold no benchmark items.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrledger.llm import decontamination, mixing, near_duplicates, quality, token_files
from hrledger.session import new_run_dir

END_OF_TEXT = 2


def _with_key(docs: DataFrame) -> DataFrame:
    """``doc``, the whole row, with its text and ``_key``: rows are told apart by their id and contents, since ids may be null or repeated."""
    contents = (F.to_json(F.struct(f.name)) if "map<" in f.dataType.simpleString() else F.col(f.name) for f in docs.schema)  # maps can't be hashed
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64(*contents).alias("row"))
    return docs.select(F.struct("*").alias("doc"), "text", key.alias("_key"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents by their importance for text that is labelled good, with hardly any chance in it: clean text has to stay."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.resample(docs, model, docs.columns, sharpness=quality.FILTER).drop("_log_weight")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates; of rows that are equal throughout, one."""
    keyed = _with_key(docs)
    folder = new_run_dir(spark, "duplicate-keys")
    found = near_duplicates.near_duplicates(keyed, "_key").groupBy("_key").agg(F.count("*").alias("n"), F.min("component_id").alias("first"))
    found.where("n > 1 or _key != first").write.parquet(folder)
    extra = spark.read.parquet(folder)
    single = keyed.join(decontamination.small(extra.select("_key")), "_key", "left_anti")
    repeated = keyed.join(decontamination.small(extra.where("_key = first").select("_key")), "_key", "left_semi")
    repeated = repeated.groupBy("_key").agg(F.first("doc").alias("doc"))
    return single.select("doc").union(repeated.select("doc")).select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold near copies of benchmark items."""
    keyed = _with_key(docs)
    folder = new_run_dir(spark, "leaking-keys")
    decontamination.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "_key").select("_key").distinct().write.parquet(folder)
    return keyed.join(decontamination.small(spark.read.parquet(folder)), "_key", "left_anti").select("doc.*")


def even_out_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of rarer languages; every document stays at least once."""
    mixed = mixing.mix_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), least_rate=1.0)
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("doc.*")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to binary shards and read them back."""
    folder = new_run_dir(spark, "corpus-tokens")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_files.read_shards(token_files.write_shards(docs, vocabulary, END_OF_TEXT, folder), folder)


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing sources to target weights", even_out_languages),
    ("token-ID / binary output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; each stage's result is written as Parquet and read again."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
