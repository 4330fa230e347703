"""Benchmark items in documents: SimHash of item-sized windows, with DataFrame functions only.

A window of a document has as many words as an item. Windows are laid where a document has a 5-word shingle of the benchmark, since a
window without any can't be similar. Each window's SimHash is looked up by blocks: 64 bits make 8 blocks, and fingerprints within RADIUS bits differ by at most FLIPS bits in one of them, so every such
item is found. The exact similarity of the shingles decides, plain or weighted.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.llm.fingerprints import word_hash_array
from hrledger.session import new_run_dir

WORDS = 5
BLOCKS, BLOCK_BITS, FLIPS = 8, 8, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
LEAST_SIMILARITY = 0.8
BROADCAST_ROWS = 1_000_000


def small(table: DataFrame) -> DataFrame:
    """The table, marked for broadcast if it is short enough; a longer one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def shingle_array(hashes: Column) -> Column:
    """The hash of the five words from each position on, without the last four positions."""
    runs = F.transform(hashes, lambda first, k: F.xxhash64(first, *(F.get(hashes, k + i) for i in range(1, WORDS))))
    return F.slice(runs, 1, F.greatest(F.size(hashes) - (WORDS - 1), F.lit(0)))


def simhash(shingles: Column) -> Column:
    """Bit b is set if more than half of the shingles have it."""

    def ones(b: Column) -> Column:
        return F.aggregate(shingles, F.lit(0), lambda n, s: n + F.getbit(s, b).cast("int"))

    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda b: F.when(ones(b) * 2 > F.size(shingles), F.lit(1)).otherwise(F.lit(0)))
    return F.conv(F.array_join(F.reverse(bits), ""), 2, -10).cast("long")


def block_keys(fingerprint: Column, flips: int) -> Column:
    """``block * 256 + value`` for each block, with every value that up to ``flips`` changed bits give."""
    masks = [sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in combinations(range(BLOCK_BITS), n)]

    def keys(block: int) -> Column:
        value = F.shiftrightunsigned(fingerprint, BLOCK_BITS * block).bitwiseAND(F.lit(255))
        return F.transform(F.array(*map(F.lit, masks)), lambda mask: value.bitwiseXOR(mask) + F.lit(256 * block))

    return F.flatten(F.array(*map(keys, range(BLOCKS))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """``(id, item, start_word, similarity)``: every document and item of which the document holds a near copy, at the best place.

    Texts are lower-cased and split at white space. The similarity is the greater of two Jaccard similarities of shingles. In the plain one
    all count alike. In the other one a shingle weighs one over the number of items that have it, so changes to wording that many
    items share count little; shingles that the item lacks have the mean weight of its own. Null texts and items of fewer than five words match nothing. Repeated documents are reported once.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "leaks")
    items = benchmark.select(F.col(item_column).alias("item"), word_hash_array(F.lower(item_text)).alias("hashes"))
    items = items.select("item", F.size("hashes").alias("n_words"), shingle_array(F.col("hashes")).alias("shingles")).where(F.size("shingles") > 0)
    places = items.select("item", "n_words", F.posexplode("shingles").alias("offset", "shingle"))
    places.write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    shares = places.groupBy("shingle").agg((1 / F.count_distinct("item")).alias("weight"))
    weighted = places.select("item", "shingle").distinct().join(shares, "shingle").groupBy("item").agg(F.collect_list(F.struct("shingle", "weight")).alias("weights"))
    weighted.write.parquet(f"{folder}/weights")
    items.distinct().select("item", "n_words", simhash(F.col("shingles")).alias("item_hash")).write.parquet(f"{folder}/items")
    indexed = spark.read.parquet(f"{folder}/items").withColumn("key", F.explode(block_keys(F.col("item_hash"), FLIPS)))  # hundreds of rows an item

    text = F.lower(F.coalesce(F.col(text_column), F.lit("")))
    keyed = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(F.col(id_column), text).alias("doc"))
    found = keyed.select("doc", word_hash_array(F.col("text")).alias("hashes")).select("doc", F.posexplode(shingle_array(F.col("hashes"))).alias("place", "shingle"))
    wanted = places.select("shingle", "offset", "n_words").distinct()
    starts = found.join(small(wanted), "shingle").select("doc", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "n_words").distinct()
    starts.groupBy("doc").agg(F.collect_set(F.struct("start", "n_words")).alias("windows")).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    held = keyed.join(small(windows), "doc").select("id", "windows", word_hash_array(F.col("text")).alias("hashes"))
    held = held.select("id", "windows", shingle_array(F.col("hashes")).alias("all")).select("id", "all", F.explode("windows").alias("w"))
    held = held.select("id", "w.start", "w.n_words", F.slice("all", F.col("w.start") + 1, F.col("w.n_words") - (WORDS - 1)).alias("own"))
    held.withColumn("own_hash", simhash(F.col("own"))).write.parquet(f"{folder}/hashed")
    probes = spark.read.parquet(f"{folder}/hashed").withColumn("key", F.explode(block_keys(F.col("own_hash"), 0)))

    near = probes.join(indexed, ["n_words", "key"]).where(F.bit_count(F.col("own_hash").bitwiseXOR(F.col("item_hash"))) <= RADIUS)
    near = near.join(spark.read.parquet(f"{folder}/weights"), "item")
    total = F.aggregate("weights", F.lit(0.0), lambda s, w: s + w["weight"])
    common = F.aggregate("weights", F.lit(0.0), lambda s, w: s + F.when(F.array_contains("own", w["shingle"]), w["weight"]).otherwise(F.lit(0.0)))
    wording = F.transform("weights", lambda w: w["shingle"])
    foreign, n = F.size(F.array_except("own", wording)), F.size("weights")
    plain = F.size(F.array_intersect("own", wording)) / (n + foreign)
    scored = near.select("id", "item", "start", F.greatest(plain, common / (total + foreign * total / n)).alias("similarity")).where(F.col("similarity") >= LEAST_SIMILARITY)
    best = scored.groupBy("id", "item").agg(F.max(F.struct("similarity", -F.col("start"))).alias("best"))
    return best.select(F.col("id").alias(id_column), F.col("item").alias(item_column), (-F.col("best.col2")).alias("start_word"), "best.similarity")
