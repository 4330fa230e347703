"""URL rules compiled to a cascade of Bloom filters, which answers for every key of the corpus without a join and without error.

A Bloom filter of the listed keys lets some other keys pass by mistake. Those are known, since all keys of the corpus can be tried, and a second
filter holds them. The listed keys that the second filter takes in by mistake are held by a third one, and so on until no mistake is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrledger.llm.hashing import mix
from hrledger.session import new_run_dir

MOST_KEYS = 100_000_000  # of the rules in one cascade, which then takes some 500 MB at most; more rules are applied in turns
LATER_RATE = 0.5  # share of mistakes of all filters but the first
NOWHERE = (1 << 31) - 1  # place of the rule of a URL that none fits


@dataclass
class Level:
    """One Bloom filter: ``bits`` in 64-bit words, and how many places each key sets."""

    bits: np.ndarray
    places: int
    salt: int


def key_places(a: np.ndarray, b: np.ndarray, level: Level) -> Iterator[np.ndarray]:
    """The bit numbers of keys, given by two 64-bit hashes each, one array for each place."""
    salt = mix(np.array([level.salt + 1], np.uint64))[0]
    start, step = mix(a.view(np.uint64) ^ salt), mix(b.view(np.uint64) + salt) | np.uint64(1)
    for k in range(level.places):
        yield mix(start + np.uint64(k) * step) % np.uint64(64 * len(level.bits))


def holds(level: Level, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    found = np.ones(len(a), bool)
    for at in key_places(a, b, level):
        found &= (level.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found


def depth(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many filters in a row hold each key. Listed keys are held by an odd number of them."""
    found, left = np.zeros(len(a), np.int64), np.arange(len(a))
    for level in levels:
        left = left[holds(level, a[left], b[left])]
        found[left] += 1
    return found


def new_level(keys: DataFrame, n: int, rate: float, salt: int) -> Level:
    """A filter of the ``n`` rows (a, b) of ``keys`` that takes in about the share ``rate`` of other keys."""
    empty = Level(np.zeros(ceil(n * log2(1 / rate) / log(2) / 64) + 1, np.uint64), max(1, round(log2(1 / rate))), salt)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate([*key_places(*(c.to_numpy() for c in batch.columns), empty)]))
            words, first = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(words.astype(np.int64)), pa.array(bits.view(np.int64))], names=["word", "bits"])

    found = keys.select("a", "b").mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    empty.bits[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return empty


def fit_cascade(listed: DataFrame, universe: DataFrame, n_universe: int) -> list[Level]:
    """Filters that tell the ``listed`` keys from all others of the ``universe``; both have columns a and b, two hashes of a key.

    ``n_universe`` is roughly the universe's size and only decides how large the first filter is. The universe may repeat keys. It is
    read once: after that, only mistakes are.
    """
    spark = listed.sparkSession
    folder = new_run_dir(spark, "cascade")
    listed.select("a", "b").distinct().write.parquet(f"{folder}/0")
    held, other = spark.read.parquet(f"{folder}/0"), universe.select("a", "b")
    levels: list[Level] = []
    while n := held.count():
        levels.append(new_level(held, n, min(0.5, n / max(1, n_universe)) if not levels else LATER_RATE, len(levels)))
        last = spark.sparkContext.broadcast(levels[-1])  # MOST_KEYS bounds its size

        def mistaken(batches: Iterator[pa.RecordBatch], last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(holds(last.value, *(c.to_numpy() for c in batch.columns))))

        wrong = other.mapInArrow(mistaken, "a long, b long")
        if len(levels) == 1:
            wrong = wrong.distinct().join(held, ["a", "b"], "left_anti")
        wrong.write.parquet(f"{folder}/{len(levels)}")
        held, other = spark.read.parquet(f"{folder}/{len(levels)}"), held
    return levels


def lower(text: Column) -> Column:
    """Text with A-Z in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty if there is none."""
    return lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def hashes(host: Column, path: Column) -> tuple[Column, Column]:
    return F.xxhash64(F.lit(1), host, path).alias("a"), F.xxhash64(F.lit(2), host, path).alias("b")


def keys_of(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The rules that would fit a URL, longest first, as structs; a shape is a host's number of labels and a path's length."""

    def key(shape: Column) -> Column:
        end, start = F.call_function("substring_index", host, F.lit("."), -shape["labels"]), F.substring(path, F.lit(1), shape["chars"])
        text = F.concat(end, start)
        return F.struct(F.length(text).alias("length"), F.length(end).alias("host_length"), text.alias("rule"), *hashes(end, start))

    known = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars")) for labels, chars in shapes))
    fitting = F.filter(known, lambda shape: (F.size(F.split(host, r"\.")) >= shape["labels"]) & (F.length(path) >= shape["chars"]))
    return F.sort_array(F.transform(fitting, key), asc=False)


def look_up(urls: DataFrame, listed: Broadcast, blocking: Broadcast) -> DataFrame:
    """Set ``place`` to the first of each row's keys that is listed, if it comes before the present one, and ``blocked`` to what that rule says."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            a, b = (keys.flatten().field(name).to_numpy() for name in "ab")
            row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
            found = np.flatnonzero(depth(listed.value, a, b) % 2)
            rows, first = np.unique(row[found], return_index=True)
            key = found[first]
            place, blocked = batch.column("place").to_numpy().copy(), batch.column("blocked").to_numpy(zero_copy_only=False).copy()
            new = key - np.searchsorted(row, rows)
            better = new < place[rows]
            place[rows[better]] = new[better]
            blocked[rows[better]] = depth(blocking.value, a[key[better]], b[key[better]]) % 2 == 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(place), pa.array(blocked)], names=batch.schema.names)

    return urls.mapInArrow(judge, urls.schema)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all subdomains where the URL's path begins with the
    rule's. Of several, the one with the longest text decides, or the longest host if those are equal; a rule that is listed with both verdicts
    blocks. URLs that no rule fits are in no list: their rule is null and they are allowed. Null URLs and those without ``://`` have an empty
    host and path. Rules with a null are ignored. Repeated rows are judged alike; other columns are ignored. Keys are told apart by 128-bit hashes.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "url-filter")
    named = rules.select(lower(F.col("host")).alias("host"), "path", (F.col("verdict") == "block").alias("blocks")).dropna()
    named.groupBy("host", "path").agg(F.max("blocks").alias("blocks")).select("*", *hashes(F.col("host"), F.col("path"))).write.parquet(f"{folder}/rules")
    named = spark.read.parquet(f"{folder}/rules")
    shapes = named.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars")).distinct().collect()  # far fewer than rules

    host, path = url_host(F.col(url_column)), url_path(F.col(url_column))
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("keys", keys_of(F.col("host"), F.col("path"), [tuple(s) for s in shapes])) if shapes else urls.withColumn("keys", F.expr("array(named_struct('rule', ''))"))
    judged = urls.withColumns({"place": F.lit(NOWHERE), "blocked": F.lit(False)})
    turns = ceil(named.count() / MOST_KEYS)
    for turn in range(turns):
        part = named.where(F.pmod("a", F.lit(turns)) == turn)
        universe = urls.select(F.explode("keys").alias("key")).select("key.a", "key.b")
        listed = fit_cascade(part, universe, pages.count())
        blocking = fit_cascade(part.where("blocks"), part, part.count())
        judged = look_up(judged, spark.sparkContext.broadcast(listed), spark.sparkContext.broadcast(blocking))
        if turns > 1:
            judged.write.parquet(f"{folder}/judged-{turn}")
            judged = spark.read.parquet(f"{folder}/judged-{turn}")
    rule = F.when(F.col("place") < NOWHERE, F.get("keys", F.col("place").cast("int"))["rule"])
    return judged.select(F.col("id").alias(id_column), "host", "path", rule.alias("rule"), F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))
