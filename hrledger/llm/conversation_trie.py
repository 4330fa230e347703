"""The trie of conversations that begin alike, by vertical bitmaps.

Conversations are dealt out in shards of neighbouring ids. Within a shard, every turn at every position has a bitmap of the conversations that have it
there. A node's children are found by intersecting its own bitmap with those of the next position, depth first. Shards then add up
what they found about the same node.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrledger.session import new_run_dir

SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 200_000  # a shard ends with the conversation that reaches either
ROOT = bytes(16)
LOCAL = "shard long, place int, last int, parent int, node binary, depth int, chars long, conv_id long, n long, inner boolean, ends string"

Conversation = tuple[int, list[tuple[bytes, int]]]  # its id; the digest and length of each turn


def bits_of(bitmap: int) -> Iterator[int]:
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def shard_nodes(conversations: list[Conversation]) -> list[tuple]:
    """The nodes of one shard in depth-first order, as rows of ``LOCAL``; ids ascend."""
    having: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ending: defaultdict[int, int] = defaultdict(int)
    for k, (_, turns) in enumerate(conversations):
        ending[len(turns)] |= 1 << k
        for position, (turn, _) in enumerate(turns):
            having[position, turn] |= 1 << k
    found: list[tuple] = []
    parents: list[int] = []
    stack = [(ROOT, (1 << len(conversations)) - 1, 0, -1, 0)]
    while stack:
        node, members, depth, parent, chars = stack.pop()
        place, ends = len(found), members & ending[depth]
        first = next(bits_of(members))
        going_on = members ^ ends
        parents.append(parent)
        ids = ",".join(str(conversations[k][0]) for k in bits_of(ends))
        found.append((node, depth, chars, conversations[first][0], members.bit_count(), going_on > 0, ids))
        while going_on:
            turn, length = conversations[next(bits_of(going_on))][1][depth]
            child = members & having[depth, turn]
            going_on ^= child
            stack.append((hashlib.blake2b(node + turn, digest_size=16).digest(), child, depth + 1, place, length))
    last = list(range(len(found)))  # of each node's subtree
    for place in range(len(found) - 1, 0, -1):
        last[parents[place]] = max(last[parents[place]], last[place])
    return [(conversations[0][0], place, last[place], parents[place], *rest) for place, rest in enumerate(found)]


def find_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all shards, from turns (conv_id, digest, chars) in order; a null digest only says that the conversation exists."""
    names = [column.split()[0] for column in LOCAL.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()]
    shard: list[Conversation] = []
    n_turns = 0

    def finished() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*shard_nodes(shard)), types)], names=names)

    for batch in batches:
        for conv_id, digest, chars in zip(*(column.to_pylist() for column in batch.columns)):
            if not shard or shard[-1][0] != conv_id:
                if len(shard) >= SHARD_CONVERSATIONS or n_turns >= SHARD_TURNS:
                    yield finished()
                    shard, n_turns = [], 0
                shard.append((conv_id, []))
            if digest is not None:
                shard[-1][1].append((digest, chars))
                n_turns += 1
    if shard:
        yield finished()


def add_up_subtrees(rows: pd.DataFrame) -> pd.DataFrame:
    """What one shard knows of the subtrees of its nodes. Each node's own values are counted by the first shard that has it."""
    rows = rows.sort_values("place")
    own = (rows["first_shard"] == rows["shard"]).to_numpy()
    parent, place, last = (rows[c].to_numpy() for c in ("parent", "place", "last"))

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(np.where(own, values, 0))))
        return sums[last + 1] - sums[place]

    children = np.bincount(parent[own & (parent >= 0)], minlength=len(rows))
    of_parent = rows["conv_id"].astype("Int64").take(np.maximum(parent, 0)).mask(parent < 0)
    return pd.DataFrame({
        "node": rows["node"], "conv_id": rows["conv_id"], "depth": rows["depth"], "parent_conv_id": of_parent.array, "n_convs": rows["n_convs"], "n_children": children,
        "n_leaves": below(~rows["inner"].to_numpy(bool)), "saved_tokens": below((rows["n_convs"] - 1).to_numpy() * rows["chars"].to_numpy()),
    })


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's list of ids, from its pieces (node, ends) in order; lists are never held whole."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, piece in zip(*(column.to_pylist() for column in batch.columns)):
            if name != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], kind) for k, kind in enumerate((pa.binary(), pa.string()))], names=["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every distinct way in which conversations begin, the empty one (the root) included.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by ``turn``, null first. ``conversations`` may name
    further ids, of conversations without turns. A node of depth d stands for the same first d turns (role and text); its members are the conversations that
    begin so. Columns: conv_id, the smallest member; depth; parent_conv_id, the parent's conv_id (root: null); n_convs, members; n_children;
    n_leaves, nodes without children in its subtree, itself included; saved_tokens, the characters that members need not repeat: (n_convs - 1) times the
    length of the last text, added up over the subtree; ends_sha256, the SHA-256 of the ids of members that end here, ascending and joined by commas.

    A null role or text counts as empty. Rows without conv_id are left out. Repeated rows are turns of their own; turns with the same
    number are ordered by a digest. Without any conversation there are no rows. Other columns are ignored. Turns are told apart by 128-bit digests; one task
    holds the digests of a whole conversation, 16 bytes a turn, but no texts.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversation-trie")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role), F.lit(" "), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.length(text).alias("chars"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(), allowMissingColumns=True)
    order = ["conv_id", F.asc_nulls_first("turn"), "digest"]
    ordered = rows.dropna(subset=["conv_id"]).repartitionByRange("conv_id").sortWithinPartitions(*order)
    ordered.select("conv_id", "digest", "chars").mapInArrow(find_nodes, LOCAL).write.parquet(f"{folder}/local")
    local = spark.read.parquet(f"{folder}/local")

    nodes = local.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.min("shard").alias("first_shard"), F.max("inner").alias("inner"))
    placed = local.select("shard", "place", "last", "parent", "node", "depth", "chars").join(nodes, "node")
    schema = "node binary, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    parts = placed.groupBy("shard").applyInPandas(add_up_subtrees, schema)
    totals = parts.groupBy("node", "conv_id", "depth", "parent_conv_id", "n_convs").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))

    pieces = local.where("ends != ''").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    digests = pieces.select("node", "ends").mapInArrow(digest_ends, "node binary, ends_sha256 string")
    none = F.sha2(F.lit("").cast("binary"), 256)
    return totals.join(digests, "node", "left").select(*totals.columns[1:], F.coalesce("ends_sha256", none).alias("ends_sha256"))
