"""Web archives with an index: write WARC records, then read selected ones by coalesced byte ranges.

Every record is a gzip member of its own, so that any record can be read alone. The index has a row per record with
its archive, offset, length, URL and payload digest. Readers sort the selected index rows by place and
fetch neighbouring records with one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrledger.session import new_run_dir

GAP_BYTES = 64 << 10  # records at most so far apart are fetched together
READ_BYTES = 8 << 20  # a read ends with the record that reaches this size
ARCHIVE_BYTES = 1 << 30  # a new archive begins beyond this size
DATE = "2000-01-01T00:00:00Z"  # where the capture time isn't known
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = T.StructType([
    T.StructField("archive", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("url", T.StringType()), T.StructField("digest", T.StringType()), T.StructField("page_id", T.LongType()),
])

RECORDS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("refers_to", T.LongType()), T.StructField("payload_digest", T.StringType()), T.StructField("payload", T.BinaryType()),
])


ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def batch_of(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], ARROW_TYPES[field.dataType.simpleString()]) for k, field in enumerate(schema)], names=schema.names)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str) -> int | None:
    value = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC 1.1 record; with ``refers_to`` a revisit, which has the digest but not the payload."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_uri(page_id)), ("WARC-Date", DATE),
        ("WARC-Target-URI", " ".join((url or "").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
        *([("WARC-Refers-To", record_uri(refers_to)), ("WARC-Profile", PROFILE)] if revisit else []),
        ("Content-Type", "text/html"), ("Content-Length", str(len(body))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """The headers, by lower-cased name, and the content of one uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return headers, rest[: int(headers["content-length"])]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """``(page_id, url, html, refers_to)``: of pages with equal payloads, all but the one with the largest id refer to that one.

    Null payloads count as empty. Rows that repeat the largest id are responses too; a null id refers to any page with an id.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("_sha", F.unhex(F.sha1("html")))
    groups = rows.groupBy("_sha").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1").select("_sha", "newest")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    return rows.join(groups, "_sha", "left").select("page_id", "url", "html", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the index.

    The index is written as a table beside the archives and names only archives of attempts that Spark committed.
    """
    folder = folder or new_run_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        stream = None
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if stream is None:
                    name = f"{root}/archives/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
                    stream, offset = store.open_output_stream(name, compression=None), 0
                payload = html.encode()
                digest = payload_digest(payload)
                record = gzip.compress(make_record(page_id, url, payload, digest, refers_to), 6, mtime=0)
                stream.write(record)
                rows.append((name, offset, len(record), url, digest, page_id))
                offset += len(record)
                if offset >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
            yield batch_of(rows, INDEX)
        if stream is not None:
            stream.close()

    mark_revisits(pages).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def coalesce_ranges(offsets: list[int], lengths: list[int], gap: int = GAP_BYTES, most: int = READ_BYTES) -> list[tuple[int, int]]:
    """Runs ``(first, after last)`` of sorted records that are fetched with one read each."""
    runs, first = [], 0
    for k in range(1, len(offsets) + 1):
        if k == len(offsets) or offsets[k] > offsets[k - 1] + lengths[k - 1] + gap or offsets[k - 1] + lengths[k - 1] - offsets[first] >= most:
            runs.append((first, k))
            first = k
    return runs


def read_archives(selected: DataFrame, folder_uri: str) -> DataFrame:
    """Read the records that the index rows in ``selected`` name.

    Returns page_id, url, record_type, refers_to, payload_digest and payload (null for a revisit). The digest
    of a response is taken from the bytes that were read, and must be that of the index.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder_uri)
        for batch in batches:
            for archive, part in batch.to_pandas().groupby("archive", sort=False):
                offsets, lengths, digests = (part[c].tolist() for c in ("offset", "length", "digest"))
                with store.open_input_file(archive) as file:
                    for first, last in coalesce_ranges(offsets, lengths):
                        start, rows = offsets[first], []
                        data = file.read_at(offsets[last - 1] + lengths[last - 1] - start, start)
                        for k in range(first, last):
                            headers, content = parse_record(gzip.decompress(data[offsets[k] - start : offsets[k] - start + lengths[k]]))
                            revisit = headers["warc-type"] == "revisit"
                            digest = headers["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(content)
                            if digest != digests[k]:
                                raise ValueError(f"{archive} at {offsets[k]}: the payload isn't the one that the index names")
                            refers_to = page_of(headers["warc-refers-to"]) if revisit else None
                            rows.append((page_of(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], refers_to, digest, None if revisit else content))
                        yield batch_of(rows, RECORDS)

    ordered = selected.select("archive", "offset", "length", "digest").repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
    return ordered.mapInArrow(read, RECORDS)


def payload_sizes(records: DataFrame) -> DataFrame:
    """The records with ``payload_bytes`` in place of the payload; a revisit has the size of the response with its digest."""
    rows = records.withColumn("_own", F.length("payload").cast("long")).drop("payload")
    sizes = rows.where(F.col("record_type") == "response").groupBy("payload_digest").agg(F.max("_own").alias("_size"))
    return rows.join(sizes, "payload_digest", "left").withColumn("payload_bytes", F.coalesce("_own", "_size")).drop("_own", "_size")
