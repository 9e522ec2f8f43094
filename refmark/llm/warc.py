"""Write web archives as seekable Zstandard bundles, and read records back.

A bundle is one file of independent Zstandard frames, each holding whole WARC
records, closed by a seek table: a skippable frame that lists every frame's
compressed and plain size. Any Zstandard reader can decompress a bundle; a
reader that knows a record's frame and offset decompresses that frame alone.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refmark.llm.staging import bounded_batches, read_table
from refmark.session import shared_dir

# Plain bytes after which a frame is closed, and a bundle.
FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 24

SKIPPABLE_MAGIC = 0x184D2A5E
# The last four bytes of every seek table.
SEEKABLE_MAGIC = struct.pack("<I", 0x8F92EAB1)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: dict, payload: bytes) -> bytes:
    """One WARC record with its HTTP response; a revisit leaves out the payload."""
    revisit = page["record_type"] == "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if revisit else http + payload
    key = "" if page["record_id"] is None else str(page["record_id"])
    head = [
        "WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, key)}>",
        f"WARC-Date: {page['date']}", f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", f"X-Page-ID: {key}",
    ]
    if page["url"]:
        head.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", page["url"]))
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"X-Refers-To-Page-ID: {page['refers_to']}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


class _Bundle:
    """Frames of one file under construction."""

    def __init__(self):
        self.frames, self.sizes, self.open, self.plain = [], [], [], 0
        self.waiting = 0

    def add(self, record: bytes) -> None:
        self.open.append(record)
        self.waiting += len(record)
        self.plain += len(record)
        if self.waiting >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(level=3).compress(b"".join(self.open))
            self.frames.append(frame)
            self.sizes.append((len(frame), self.waiting))
            self.open, self.waiting = [], 0

    def finish(self) -> bytes:
        """All frames and the seek table but for its last four bytes."""
        self.close_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IB", len(self.sizes), 0)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE_MAGIC, len(table) + 4) + table


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    task, number, bundle = TaskContext.get().partitionId(), 0, _Bundle()

    def close() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "bundle": pa.array([f"{task:06d}-{number:06d}"]), "content": pa.array([bundle.finish()], pa.binary())})

    for batch in batches:
        for page in batch.to_pylist():
            bundle.add(_record(page, (page["payload"] or "").encode()))
            if bundle.plain >= BUNDLE_BYTES:
                yield close()
                number, bundle = number + 1, _Bundle()
    if bundle.plain:
        yield close()


def mark_revisits(pages: DataFrame, record_id: str, payload: Column, least_bytes: int = 0) -> DataFrame:
    """Add ``record_type`` and ``refers_to`` for payloads that occur more than once.

    Of equal payloads of at least ``least_bytes``, the record with the smallest
    id is the response and the others revisit it. Rows that share that id, and
    rows of a payload all of whose ids are null, are responses.
    """
    digest = F.sha2(F.coalesce(payload, F.lit("")), 256)
    keyed = pages.withColumn("_digest", digest)
    # the smallest id per repeated payload; grouping keeps one row per task of a payload that very many share
    first = keyed.groupBy("_digest").agg(F.min(record_id).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    # joined on a derived key, so that both sides are shuffled and Spark can split a payload with very many rows
    first = first.select(F.concat(F.lit("+"), "_digest").alias("_join"), "_first")
    joined = keyed.withColumn("_join", F.concat(F.lit("+"), "_digest")).join(first, "_join", "left")
    small = F.octet_length(F.coalesce(payload, F.lit(""))) < least_bytes
    revisit = F.coalesce((F.col("_first").isNotNull()) & ~F.col(record_id).eqNullSafe(F.col("_first")) & ~small, F.lit(False))
    return joined.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("_first")),
    }).drop("_digest", "_join", "_first")


def write_bundles(pages: DataFrame, path: str, record_id: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` to seekable bundles below ``path``.

    ``path`` may be in any store Spark writes to. Null payloads are written
    empty; null ids and addresses are left blank. An empty table writes no
    bundle. Other columns are ignored.
    """
    bounded_batches(pages.sparkSession)
    marked = mark_revisits(
        pages.select(F.col(record_id).alias("record_id"), F.col(url).cast("string").alias("url"), F.col(payload).alias("payload")),
        "record_id", F.col("payload"))
    rows = marked.withColumn("date", F.lit(date)).mapInArrow(_bundles, "bundle string, content binary")
    # Each row is one file. The text writer copies its bytes and ends the row
    # with the separator, which is the seek table's closing magic number.
    (rows.select("bundle", F.col("content").cast("string")).write.partitionBy("bundle")
     .option("encoding", "ISO-8859-1").option("lineSep", SEEKABLE_MAGIC.decode("latin-1")).text(path))


def seek_table(content: bytes) -> list[tuple[int, int, int]]:
    """``(start, compressed size, plain size)`` of every frame of a bundle."""
    if content[-4:] != SEEKABLE_MAGIC:
        raise ValueError("not a seekable bundle")
    count, = struct.unpack_from("<I", content, len(content) - 9)
    start, frames = 0, []
    for packed, plain in struct.iter_unpack("<II", content[len(content) - 9 - 8 * count:len(content) - 9]):
        frames.append((start, packed, plain))
        start += packed
    return frames


def read_frame(content: bytes, frame: tuple[int, int, int]) -> bytes:
    start, packed, plain = frame
    return zstandard.ZstdDecompressor().decompress(content[start:start + packed], max_output_size=plain)


def parse_record(data: bytes, offset: int) -> tuple[dict[str, str], bytes, int]:
    """Headers, body and end of the WARC record at ``offset``."""
    split = data.index(b"\r\n\r\n", offset)
    lines = data[offset:split].decode().split("\r\n")[1:]
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    end = split + 4 + int(headers["Content-Length"])
    return headers, data[split + 4:end], end + 4


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            content = content.as_py()
            for number, frame in enumerate(seek_table(content)):
                data, offset, rows = read_frame(content, frame), 0, []
                while offset < len(data):
                    headers, body, end = parse_record(data, offset)
                    http, _, payload = body.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if headers["WARC-Type"] == "response" and (len(payload), base32_sha1(payload)) != (size, digest):
                        raise ValueError(f"damaged record in bundle {bundle}, frame {number}, offset {offset}")
                    rows.append({
                        "record_id": headers["X-Page-ID"] or None, "payload_bytes": size, "payload_digest": digest,
                        "record_type": headers["WARC-Type"], "refers_to": headers.get("X-Refers-To-Page-ID"),
                        "bundle": bundle, "frame": number, "offset": offset, "length": end - offset})
                    offset = end
                yield pa.RecordBatch.from_pylist(rows, INDEX)


INDEX = pa.schema([
    ("record_id", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.string()), ("bundle", pa.string()), ("frame", pa.int64()), ("offset", pa.int64()), ("length", pa.int64())])
INDEX_DDL = ("record_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, "
             "bundle string, frame bigint, offset bigint, length bigint")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(
        F.regexp_extract("path", "bundle=([^/]+)", 1).alias("bundle"), "content")


def index_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read every record below ``path`` back: its digest, and where it lies.

    ``frame`` numbers the frames of the bundle, ``offset`` and ``length`` count
    plain bytes within the frame. Payloads are checked against their digests.
    """
    bounded_batches(spark)
    return _files(spark, path).mapInArrow(_index, INDEX_DDL)


def fetch_records(spark: SparkSession, path: str, places: DataFrame) -> DataFrame:
    """``(record_id, record)`` for rows of an index: only the frames that hold them are decompressed."""
    spots = places.groupBy("bundle").agg(F.collect_list(F.struct("record_id", "frame", "offset", "length")).alias("spots"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                frames, last = seek_table(row["content"]), (None, b"")
                for spot in sorted(row["spots"], key=lambda s: (s["frame"], s["offset"])):
                    if last[0] != spot["frame"]:
                        last = spot["frame"], read_frame(row["content"], frames[spot["frame"]])
                    record = last[1][spot["offset"]:spot["offset"] + spot["length"]]
                    yield pa.RecordBatch.from_pydict({"record_id": [spot["record_id"]], "record": [record]})

    return (_files(spark, path).join(spots, "bundle").select("content", "spots")
            .mapInArrow(fetch, "record_id string, record binary"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and say what each record holds."""
    path = shared_dir(spark, "archives")
    write_bundles(read_table(spark, folder, "pages"), path)
    return index_bundles(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "bundle", "frame", "offset", "length")
