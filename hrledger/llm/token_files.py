"""Token ids in binary shards: fixed-size blocks, split into bit or byte planes, each plane compressed.

A shard is a run of blocks followed by its index and an eight-byte length of the index. A block
holds ``BLOCK_IDS`` ids (the last one fewer) as little-endian unsigned 32-bit integers,
transposed so that all first bytes (or bits) come together, then all second ones, and
so on; each plane is its own zstandard frame. The index is a JSON object with
the kind of plane, the number of ids, the ids per block and the offset of every plane.
"""

from __future__ import annotations

import functools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrledger.llm.hashing import slices, text_bytes, word_bounds
from hrledger.llm.wordtable import WordTable
from hrledger.session import new_run_dir

BLOCK_IDS = 1 << 16
PROBE = "The cat's\tmat, 12 ÉTÉ!\n\nend"
BAR = "|"  # stands between words that are encoded together
JOINED_WORDS = 1_000
KEPT_WORDS = 3_000_000  # that a worker remembers, about 40 bytes each


def to_planes(ids: np.ndarray, kind: str) -> list[bytes]:
    """The 4 byte planes or 32 bit planes of ids."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if kind == "bit":
        return [np.packbits(plane).tobytes() for plane in np.unpackbits(rows, axis=1).T]
    return [plane.tobytes() for plane in rows.T]


def from_planes(planes: list[bytes], n: int, kind: str) -> np.ndarray:
    """The ids that ``to_planes`` split."""
    rows = np.stack([np.frombuffer(p, np.uint8) for p in planes])
    if kind == "bit":
        rows = np.packbits(np.unpackbits(rows, axis=1, count=n).T, axis=1).T
    return np.ascontiguousarray(rows.T).view("<u4").reshape(-1)


class ShardWriter:
    """Writes one shard; ids may come in runs of any length."""

    def __init__(self, stream, kind: str = "byte", block_ids: int = BLOCK_IDS):
        self.stream, self.kind, self.block_ids = stream, kind, block_ids
        self.count, self.waiting, self.runs = 0, 0, []
        self.offset, self.offsets = 0, []
        self.zstd = zstandard.ZstdCompressor(level=3)

    def write(self, ids: np.ndarray) -> None:
        self.runs.append(ids)
        self.waiting += len(ids)
        self.count += len(ids)
        if self.waiting >= self.block_ids:
            held = np.concatenate(self.runs)
            whole = len(held) - len(held) % self.block_ids
            for k in range(0, whole, self.block_ids):
                self._block(held[k : k + self.block_ids])
            self.runs, self.waiting = [held[whole:]], len(held) - whole

    def _block(self, ids: np.ndarray) -> None:
        at = []
        for plane in to_planes(ids, self.kind):
            packed = self.zstd.compress(plane)
            self.stream.write(packed)
            at.append(self.offset)
            self.offset += len(packed)
        self.offsets.append(at)

    def finish(self) -> None:
        if self.waiting:
            self._block(np.concatenate(self.runs))
        index = json.dumps({"planes": self.kind, "ids": self.count, "block_ids": self.block_ids, "offsets": self.offsets, "end": self.offset}).encode()
        self.stream.write(index + len(index).to_bytes(8, "little"))


class ShardReader:
    """Reads ranges of ids from a shard, one block at a time."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        length = int.from_bytes(file.read_at(8, size - 8), "little")
        self.index = json.loads(file.read_at(length, size - 8 - length))
        self.held = (-1, np.zeros(0, np.uint32))

    def block(self, k: int) -> np.ndarray:
        if self.held[0] != k:
            at = self.index["offsets"]
            edges = [*at[k], at[k + 1][0] if k + 1 < len(at) else self.index["end"]]
            raw = self.file.read_at(edges[-1] - edges[0], edges[0])
            unzip = zstandard.ZstdDecompressor()
            planes = [unzip.decompress(raw[a - edges[0] : b - edges[0]]) for a, b in zip(edges, edges[1:])]
            n = min(self.index["block_ids"], self.index["ids"] - k * self.index["block_ids"])
            self.held = (k, from_planes(planes, n, self.index["planes"]))
        return self.held[1]

    def read(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` on, in runs that lie within one block each."""
        size = self.index["block_ids"]
        while count > 0:
            run = self.block(start // size)[start % size :][:count]
            yield run
            start, count = start + len(run), count - len(run)


class Encoder:
    """Token ids of whole texts with the ``tokenizers`` library.

    Where the tokenizer drops white space, a text's ids are those of its words in a row; then
    each distinct word is encoded once and remembered. Other tokenizers encode every text whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        whole, *words = self._encode([PROBE, *PROBE.split()])
        self.by_word = np.array_equal(whole, np.concatenate(words))
        self.bar = self._encode([BAR])[0]
        self._forget()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has.

        Most words are encoded in long runs with a bar between them, which takes half the time of one call a word. Words that hold a bar are encoded alone.
        """
        if len(self.bar) != 1:
            each = self._encode(words)
            return np.concatenate((np.zeros(0, np.uint32), *each)), np.array([len(x) for x in each], np.int64)
        barred = np.array([BAR in w for w in words], bool)
        plain = [w for w in words if BAR not in w]
        runs = self._encode([f" {BAR} ".join(plain[k : k + JOINED_WORDS]) + f" {BAR}" for k in range(0, len(plain), JOINED_WORDS)])
        alone = self._encode([w for w in words if BAR in w])
        flat = np.concatenate((np.zeros(0, np.uint32), *runs))
        ends = np.flatnonzero(flat == self.bar[0])
        counts = np.empty(len(words), np.int64)
        counts[~barred] = np.diff(ends, prepend=-1) - 1
        counts[barred] = [len(x) for x in alone]
        ids = np.empty(counts.sum(), np.uint32)
        of_barred = np.repeat(barred, counts)
        ids[~of_barred] = flat[flat != self.bar[0]]
        ids[of_barred] = np.concatenate((np.zeros(0, np.uint32), *alone))
        return ids, counts

    def _forget(self) -> None:
        self.table, self.ids, self.starts = WordTable(KEPT_WORDS), np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column of texts with ``end_id`` after each, and where each text's ids start (one more than texts)."""
        if not self.by_word:
            each = [np.append(ids, np.uint32(end_id)) for ids in self._encode([t or "" for t in column.to_pylist()])]
            return np.concatenate(each), np.concatenate(([0], np.cumsum([len(x) for x in each])))
        if self.table.full:
            self._forget()
        data, at = text_bytes(column)
        starts, ends, first = word_bounds(data, at)
        words, new = self.table.number(data, starts, ends)
        if new:
            ids, counts = self._encode_words([w.decode("utf-8", "replace") for w in new])
            self.ids = np.concatenate((self.ids, ids))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(counts)))
        lengths = self.starts[words + 1] - self.starts[words]
        before = np.concatenate(([0], np.cumsum(lengths)))  # ids of the words before each word
        texts = np.arange(len(first))
        out = np.full(before[-1] + len(at) - 1, end_id, np.uint32)
        into = np.repeat(before[:-1] + np.repeat(texts[:-1], np.diff(first)), lengths)
        within = np.arange(before[-1]) - np.repeat(before[:-1], lengths)
        out[into + within] = self.ids[np.repeat(self.starts[words], lengths) + within]
        return out, before[first] + texts


@functools.lru_cache(maxsize=1)
def worker_encoder(path: str) -> Encoder:
    """The encoder of a Python worker, which keeps the words it has met for the worker's later tasks."""
    return Encoder(path)


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None, planes: str = "byte",
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, write the ids in ascending id order, and return the manifest.

    The manifest has a row per row of ``docs``: its id, the ``shard`` number, the ``file``, ``local_start`` (ids
    before it in the shard) and ``n_tokens`` with the end id. Shards in the order of their numbers hold
    all ids in order. Null and empty texts have the end id alone; null ids come first, rows with
    equal ids in the order of their texts. The manifest is written too, and names only the files of
    the attempts that Spark committed, so a lost executor leaves at worst a file that nothing names.
    """
    folder = folder or new_run_dir(docs.sparkSession, "token-ids")
    id_type = docs.schema[id_column].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/shards", recursive=True)
        file = f"{root}/shards/{shard:06d}-{uuid.uuid4().hex}.ids"
        encoder, writer = None, None
        for batch in batches:
            for part in slices(batch, text_column):
                if writer is None:
                    encoder, stream = worker_encoder(tokenizer_path), store.open_output_stream(file)
                    writer = ShardWriter(stream, planes)
                ids, at = encoder.encode(part.column(text_column), end_id)
                n = part.num_rows
                columns = [part.column(id_column), pa.array([shard] * n, pa.int32()), pa.array([file] * n), pa.array(writer.count + at[:-1]), pa.array(np.diff(at))]
                writer.write(ids)
                yield pa.RecordBatch.from_arrays(columns, names=[id_column, "shard", "file", "local_start", "n_tokens"])
        if writer is not None:
            writer.finish()
            stream.close()

    rows = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)
    rows.mapInArrow(write, f"{id_column} {id_type}, shard int, file string, local_start long, n_tokens long").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_shards(manifest: DataFrame, folder_uri: str, id_column: str = "doc_id") -> DataFrame:
    """Read every document's ids back: its id, ``start`` over all shards, ``n_tokens`` and ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    id_type = manifest.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder_uri)
        name, reader = None, None
        for batch in batches:
            sums, counts = [], []
            for file, start, count in zip(*(batch.column(name).to_pylist() for name in ("file", "local_start", "n_tokens"))):
                if file != name:
                    name, reader = file, ShardReader(store.open_input_file(file))
                crc = n = 0
                for run in reader.read(start, count):
                    crc, n = zlib.crc32(run.astype("<u4").tobytes(), crc), n + len(run)
                sums.append(crc)
                counts.append(n)
            columns = [*(batch.column(name) for name in (id_column, "shard", "local_start")), pa.array(counts, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "shard", "local_start", "n_tokens", "ids_crc32"])

    totals = manifest.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    bases = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    found = manifest.mapInArrow(read, f"{id_column} {id_type}, shard int, local_start long, n_tokens long, ids_crc32 long")
    return found.join(bases, "shard").select(id_column, (F.col("base") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")
