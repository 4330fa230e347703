"""Exact Jaccard similarity join of documents on word shingles, as a grouped prefix join.

Two sets can only be similar enough if the first shingles of each, in one common order, have some in common. The order puts
rare shingles first. Documents with the same prefix and the same size form a group. Most groups share too few prefix shingles with all others
together to be similar to any, such as those that only quote a common passage; they are set aside first. The rest are candidates if they share a prefix
shingle and are close enough in size; they are linked to one another within each shingle's list rather than paired, so a list of n groups gives
n - 1 links. Within connected candidates, pairs of groups are filtered by how many prefix shingles they share; what stays connected is expanded to its
distinct sets and verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.llm.components import connect
from hrledger.llm.hashing import distinct_by_row, lower_ascii, mix, shingle_hashes, slices, text_bytes, word_bounds, word_hashes
from hrledger.llm.scratch import Scratch

WORDS = 5
PERCENT = 80  # least similarity
SHARED = 10  # similar sets share at least one prefix shingle, and one more for every so many shingles of the one whose prefix ends first
BITS = 18  # occurrences are counted in 2**BITS buckets of shingles to tell rare ones from common ones
BROADCAST_ROWS = 1_000_000  # 16 bytes each; a larger table is joined by a shuffle
SEEN_GROUPS = 1_000_000  # that a task remembers, so as not to list copies again
BLOCK_SETS, BLOCK_SHINGLES = 3_000, 2_000_000  # of candidates that are verified together


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as ascending hashes, and the index of each text's first (one more than texts)."""
    data, at = text_bytes(column)
    data = lower_ascii(data)
    starts, ends, first = word_bounds(data, at)
    return distinct_by_row(*shingle_hashes(word_hashes(data, starts, ends), first, WORDS), len(at) - 1)


def sums_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each row's values, modulo 2**64."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return sums[first[1:]] - sums[first[:-1]]


def set_ids(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    return mix(sums_by_row(mix(shingles ^ np.uint64(WORDS)), first) + np.diff(first).astype(np.uint64)).view(np.int64)


def common_buckets(docs: DataFrame, text_column: str) -> np.ndarray:
    """In how many documents the shingles of each bucket occur, over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for part in slices(batch, text_column):
                shingles, _ = shingle_sets(part.column(text_column))
                sums += np.bincount((shingles >> np.uint64(64 - BITS)).astype(np.int64), minlength=1 << BITS)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["bucket", "n"])

    found = docs.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(1 << BITS, np.int64)
    sums[found["bucket"]] = found["n"]
    return sums


def common_order(shingles: np.ndarray, counts: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """The order that all sets share, as sorting indices: rare buckets first, then by hash; row by row if ``rows`` are given."""
    keys = (shingles, counts[(shingles >> np.uint64(64 - BITS)).astype(np.int64)])
    return np.lexsort(keys if rows is None else (*keys, rows))


def least_shared(size):
    """How many prefix shingles a set shares with a similar one whose prefix ends later."""
    return size // SHARED + 1


def prefixes(shingles: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of each set's prefix, and the row of each, rarest first.

    Of a set's shingles, size - ceil(size * PERCENT / 100) at most are missing from a similar one. The prefix has ``least_shared`` more.
    """
    sizes = np.diff(first)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = common_order(shingles, counts, rows)
    kept = np.arange(len(shingles)) - first[rows] < (sizes + (-sizes * PERCENT // 100) + least_shared(sizes))[rows]
    return shingles[order][kept], rows[kept]


def write_groups(docs: DataFrame, counts: Broadcast, work: Scratch, id_column: str, text_column: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per document ``members`` (id, size, set_id, group_id) and its group's prefix (group_id, size, prefix), and ``postings`` (shingle, group_id)."""
    id_type = docs.schema[id_column].dataType

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, first = shingle_sets(part.column("text"))
                sizes = np.diff(first)
                kept, rows = prefixes(shingles, first, counts.value)
                ends = np.searchsorted(rows, np.arange(part.num_rows + 1))
                groups = mix(sums_by_row(mix(kept ^ np.uint64(PERCENT)), ends) + sizes.astype(np.uint64)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(kept.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), pa.array(set_ids(shingles, first)), pa.array(groups), lists], names=["id", "size", "set_id", "group_id", "prefix"])

    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(c, T.LongType()) for c in ("size", "set_id", "group_id")), T.StructField("prefix", T.ArrayType(T.LongType()))])
    rows = work.save(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(group, schema), "groups")


    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The postings of each group, once in a task as far as ``seen`` remembers."""
        seen: set[int] = set()
        for batch in batches:
            new = np.zeros(batch.num_rows, bool)
            for k, group_id in enumerate(batch.column(0).to_pylist()):
                if group_id not in seen:
                    seen.add(group_id)
                    new[k] = True
            seen = seen if len(seen) < SEEN_GROUPS else set()
            kept = batch.filter(pa.array(new))
            owners = np.repeat(kept.column(0).to_numpy(), kept.column(1).value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([kept.column(1).flatten(), pa.array(owners)], names=["shingle", "group_id"])

    group_prefixes = rows.select("group_id", "size", "prefix").where("size > 0")
    return rows.drop("prefix"), group_prefixes, group_prefixes.select("group_id", "prefix").mapInArrow(post, "shingle long, group_id long")


def shared_postings(postings: DataFrame, groups: DataFrame, work: Scratch) -> DataFrame:
    """``(shingle, group_id, size)``: the postings that other groups share, of those groups that share enough of them.

    ``groups`` has group_id and size. A group's similar sets have at least 4/5 of its size. Postings are dealt out by ranges of
    (shingle, group), which splits the list of a very common shingle. The first and last ones of a task count as shared, since its neighbours may have others of the list.
    """

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, group = np.zeros(0, np.int64), np.zeros(0, np.int64)
        begun = False  # whether the first posting that is held has a list that began before it

        def found(closed: bool) -> pa.RecordBatch:
            same = shingle[1:] == shingle[:-1]
            shared = np.concatenate(([begun], same)) | np.concatenate((same, [closed]))
            last = len(shingle) - (not closed)
            return pa.RecordBatch.from_arrays([pa.array(c[:last][shared[:last]]) for c in (shingle, group)], names=["shingle", "group_id"])

        for batch in batches:
            if not batch.num_rows:
                continue
            first = not len(shingle)
            joined = [np.concatenate((held, c.to_numpy())) for held, c in zip((shingle, group), batch.columns)]
            new = np.concatenate(([True], (joined[0][1:] != joined[0][:-1]) | (joined[1][1:] != joined[1][:-1])))
            shingle, group = (c[new] for c in joined)
            begun = begun or first
            yield found(closed=False)
            begun = len(shingle) > 1 and bool(shingle[-1] == shingle[-2]) or len(shingle) == 1 and begun
            shingle, group = shingle[-1:], group[-1:]
        if len(shingle):
            yield found(closed=True)

    ordered = postings.repartitionByRange("shingle", "group_id").sortWithinPartitions("shingle", "group_id")
    found = work.save(ordered.mapInArrow(share, "shingle long, group_id long"), "shared-postings")
    enough = F.floor(F.ceil(F.col("size") * PERCENT / 100) / SHARED) + 1
    sharing = found.groupBy("group_id").count().join(groups, "group_id").where(F.col("count") >= enough).select("group_id", "size")
    return found.join(sharing, "group_id").select("shingle", "group_id", "size")


def candidate_links(postings: DataFrame, work: Scratch) -> DataFrame:
    """Links ``(a, b)`` that connect all groups with a prefix shingle in common and sizes close enough.

    Postings are dealt out by ranges of (shingle, size, group), which splits the list of a very common shingle. Neighbours in
    a list are linked to the first one before them, unless the sizes of two neighbours are too far apart; then no pair across that gap can be similar. Each task
    also returns its first and last posting, and those of neighbouring tasks are linked in the end.
    """

    def chain(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, last, opened = TaskContext.get().partitionId(), None, False
        names = ["a", "b", "task", "shingle", "size"]

        def edge_row(row):
            return pa.RecordBatch.from_arrays([pa.array([row[1]]), pa.array([None], pa.int64()), pa.array([task], pa.int64()), pa.array([row[0]]), pa.array([row[2]])], names=names)

        for batch in frames:
            if not batch.num_rows:
                continue
            columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
            if not opened:
                opened = True
                yield edge_row([int(c[0]) for c in columns])
            if last is not None:
                columns = [np.concatenate(([x], c)) for x, c in zip(last, columns)]
            shingle, group, size = columns
            apart = (shingle[1:] != shingle[:-1]) | (100 * size[:-1] < PERCENT * size[1:])
            head = group[np.maximum.accumulate(np.where(np.concatenate(([True], apart)), np.arange(len(group)), 0))]
            links = np.unique(np.stack((head, group))[:, head != group], axis=1)
            last = [int(c[-1]) for c in columns]
            none = pa.nulls(links.shape[1], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1]), none, none, none], names=names)
        if last is not None:
            yield edge_row(last)

    spark = postings.sparkSession
    ordered = postings.repartitionByRange("shingle", "size", "group_id").sortWithinPartitions("shingle", "size", "group_id")
    found = work.save(ordered.select("shingle", "group_id", "size").mapInArrow(chain, "a long, b long, task long, shingle long, size long"), "candidate-links")
    ends = found.where("task is not null").select("task", "shingle", "size", "a").orderBy("task", "shingle", "size", "a").collect()  # two rows a task
    across = [(x["a"], y["a"]) for x, y in zip(ends, ends[1:]) if x["task"] != y["task"] and x["shingle"] == y["shingle"] and x["a"] != y["a"] and 100 * x["size"] >= PERCENT * y["size"]]
    return found.where("task is null").select("a", "b").union(spark.createDataFrame(across, "a long, b long")).distinct()


def link_rows(ids: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches by links among the given rows.

    Rows hold whole sets of ``sizes`` shingles, or only their prefixes. Whole sets are linked if they are similar enough. Prefixes are linked if
    the sets may be: up to the place in the common order where the first of two prefixes ends, both sets are known; beyond it they
    can share no more than either has left. Rows are compared only with those that no link has reached yet, so the work on near copies of one text grows
    with their number, not with its square.
    """
    n, held = len(ids), np.diff(first)
    rest = sizes - held
    distinct, token, times = np.unique(shingles, return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), held)
    place = np.empty(len(distinct), np.int64)
    place[common_order(distinct.view(np.uint64), counts)] = np.arange(len(distinct))
    places_held = np.sort(rows * len(distinct) + place[token])  # row by row, in the common order
    end = places_held[first[1:] - 1] - np.arange(n) * len(distinct)

    def left(row: np.ndarray | int, at: np.ndarray) -> np.ndarray:
        """How many shingles the sets of ``row`` have beyond the place ``at``."""
        return rest[row] + first[row + 1] - np.searchsorted(places_held, row * len(distinct) + at, side="right")

    shared = times[token] > 1
    token, rows = token[shared], rows[shared]
    bounds = np.searchsorted(rows, np.arange(n + 1))
    component, unreached = np.arange(n), np.ones(n, bool)
    listed = 2 * n  # rows in the lists of owners, which are made at the start and anew once more than half of them are reached
    for start in range(n):
        reached = [start] if unreached[start] else []
        unreached[start] = False
        while reached:
            k = reached.pop()
            component[k] = start
            if 2 * (left_over := np.count_nonzero(unreached)) < listed:
                listed, held_on = left_over, unreached[rows]
                owners = rows[held_on][np.argsort(token[held_on], kind="stable")]
                starts = np.concatenate(([0], np.cumsum(np.bincount(token[held_on], minlength=len(times)))))
            if not left_over:
                continue
            own = token[bounds[k] : bounds[k + 1]]
            lengths = starts[own + 1] - starts[own]
            places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
            common = np.bincount(owners[places], minlength=n)
            near = 100 * np.minimum(sizes[k], sizes) >= PERCENT * np.maximum(sizes[k], sizes)
            near = np.flatnonzero(near & (common > 0) & unreached)
            known = np.minimum(end[k], end[near])
            most = common[near] + np.minimum(left(k, known), left(near, known))
            linked = near[(100 + PERCENT) * most >= PERCENT * (sizes[k] + sizes[near])]
            unreached[linked] = False
            reached.extend(linked.tolist())
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, component, ids)
    return smallest[component]


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """``(id, clusters)`` for the rows that share a cluster with others; ``clusters`` has structs (cluster, blocks).

    ``sets`` has id, cluster and size. Sets of very different sizes can't be similar, so a large cluster is cut by size: each
    part holds two neighbouring bands of sizes, a factor of 1.25 wide each, and each set is in two parts.
    """

    def measured(rows: DataFrame) -> DataFrame:
        need = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES))
        return rows.groupBy("cluster").agg(F.count("*").alias("n"), need.alias("blocks")).where("n > 1").drop("n")

    whole = sets.join(measured(sets), "cluster")
    band = F.floor(F.log("size") / F.log(F.lit(100 / PERCENT)))
    parts = whole.where("blocks > 1").select("id", "size", F.explode(F.array(F.xxhash64("cluster", band), F.xxhash64("cluster", band - 1))).alias("cluster"))
    rows = whole.where("blocks = 1").select("id", "cluster", "blocks").union(parts.join(measured(parts), "cluster").select("id", "cluster", "blocks"))
    return rows.groupBy("id").agg(F.collect_list(F.struct("cluster", "blocks")).alias("clusters"))


def link_within(rows: DataFrame, counts: Broadcast) -> DataFrame:
    """``(a, b)``: every row with the smallest one that ``link_rows`` links it to, itself left out.

    ``rows`` has id, size, shingles and clusters. A cluster that is still too large for one task is cut into blocks, and every two blocks are compared.
    """

    def check(frame: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, part in frame.groupby("cluster"):
            first = np.concatenate(([0], np.cumsum(part["shingles"].map(len).to_numpy(np.int64))))
            ids = part["id"].to_numpy()
            out.append(pd.DataFrame({"a": ids, "b": link_rows(ids, part["size"].to_numpy(), np.concatenate(part["shingles"].tolist()), first, counts.value)}))
        return pd.concat(out)

    placed = rows.select("id", "size", "shingles", F.inline("clusters")).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    # Small clusters share a task; a large one has a task for every two of its blocks.
    several = F.struct("cluster", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    none = F.lit(0).cast("long")
    task = F.when(F.col("blocks") == 1, F.struct(F.pmod("cluster", F.lit(1 << 12)).alias("cluster"), none.alias("a"), none.alias("b"))).otherwise(several)
    return placed.groupBy(task.alias("task")).applyInPandas(check, "a long, b long").where("a != b")


def build_sets(docs: DataFrame, text_column: str) -> DataFrame:
    """``(id, shingles)``: the id and the shingles of each text's set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, first = shingle_sets(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, first)), lists], names=["id", "shingles"])

    return docs.select(F.col(text_column).alias("text")).mapInArrow(build, "id long, shingles array<long>")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of distinct 5-word shingles have a Jaccard similarity of 0.8 or more; words are lower-cased in
    A-Z and split at ASCII white space, and fewer than 5 words are one shingle. A component is named by its smallest id. Null, empty and
    blank texts have no shingles and are linked with nothing. Repeated rows are documents of their own. Sets are told
    apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    work = Scratch(spark, "near-duplicates")
    counts = spark.sparkContext.broadcast(common_buckets(docs, text_column))  # a number per bucket
    members, group_prefixes, postings = write_groups(docs, counts, work, id_column, text_column)

    def components_of(edges: DataFrame, rows: DataFrame, name: str) -> DataFrame:
        """``(id, clusters)`` for the rows (id, group_id, size) whose groups ``edges`` connect with others, or that share a group."""
        found = rows.join(connect(edges), F.col("group_id") == F.col("node"), "left")
        found = work.save(found.select("id", F.coalesce("component", "group_id").alias("cluster"), "size"), f"{name}-rows")
        table = work.save(candidate_clusters(found), name)
        return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table

    groups = work.save(group_prefixes.select("group_id", "size").distinct(), "group-sizes")
    near = components_of(candidate_links(shared_postings(postings, groups, work), work), groups.withColumn("id", F.col("group_id")), "near-groups")
    held = group_prefixes.select(F.col("group_id").alias("id"), "size", F.col("prefix").alias("shingles")).join(near, "id").dropDuplicates(["id"])
    links = work.save(link_within(held, counts), "group-links")

    sets = members.where("size > 0").groupBy(F.col("set_id").alias("id")).agg(F.first("group_id").alias("group_id"), F.first("size").alias("size"))
    near = components_of(links, sets, "near-sets")
    held = build_sets(docs, text_column).join(near, "id").groupBy("id").agg(F.first("shingles").alias("shingles"), F.first("clusters").alias("clusters"))
    classes = connect(work.save(link_within(held.withColumn("size", F.size("shingles").cast("long")), counts), "links"))

    named = members.join(classes, F.when(F.col("size") > 0, F.col("set_id")) == F.col("node"), "left").withColumn("class", F.coalesce("component", "set_id"))
    several = named.where("size > 0").groupBy("class").agg(F.min("id").alias("smallest"), F.count("*").alias("n")).where("n > 1")
    smallest = work.save(several.select("class", "smallest"), "smallest")  # a table of its own, so that Spark can split the rows of a large class
    joined = named.join(smallest, "class", "left")
    result = joined.select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))
    result = work.finish(result)
    counts.destroy()
    return result
