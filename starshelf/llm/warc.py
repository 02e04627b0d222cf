"""WARC archives as a Spark data source: write captured pages, and read records back selectively.

``register(spark)`` makes the format ``warc`` available. Files are planned as partitions. Conditions on the
record type and on header columns are checked on the headers alone, and the payload of a record that
fails them is neither decompressed nor decoded. Each record is a gzip member of its own that names its
compressed length, so a reader can step from record to record; members without it are read through.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from starshelf.workspace import new_run_dir

# Payloads from this size on are stored once; later captures refer to the record that holds them.
REVISIT_BYTES = 1000
SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_bytes": "Payload-Length",
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WRITTEN_AT = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 22
BATCH_BYTES = 1 << 24
# A gzip member's extra field: our two letters, the field's length, and the member's length in bytes.
FIXED_HEAD = b"\x1f\x8b\x08\x04" + bytes(6) + (8).to_bytes(2, "little") + b"SL" + (4).to_bytes(2, "little")


def arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(c.split(" ")[0], kinds[c.split(" ")[1]]) for c in SCHEMA.split(", ")])


def member(head: bytes, payload: bytes) -> bytes:
    """One record as a gzip member that starts with its own length."""
    packer = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = packer.compress(head) + packer.compress(payload) + packer.compress(b"\r\n\r\n") + packer.flush()
    check = zlib.crc32(b"\r\n\r\n", zlib.crc32(payload, zlib.crc32(head)))
    size = len(head) + len(payload) + 4 & 0xFFFFFFFF
    length = len(FIXED_HEAD) + 4 + len(body) + 8
    return FIXED_HEAD + length.to_bytes(4, "little") + body + check.to_bytes(4, "little") + size.to_bytes(4, "little")


def record(row: dict) -> bytes:
    """A WARC record of a row of ``SCHEMA``; header values keep to one line."""
    payload = row["payload"] or b""
    lines = ["WARC/1.1", f"WARC-Date: {WRITTEN_AT}", f"Content-Length: {len(payload)}"]
    for column, name in HEADERS.items():
        if row[column] is not None:
            lines.append(f"{name}: {re.sub('[\\r\\n]+', ' ', str(row[column]))}")
    if row["record_type"] == "revisit":
        lines.append(f"WARC-Profile: {SAME_PAYLOAD}")
    return member("\r\n".join([*lines, "", ""]).encode(), payload)


class Window:
    """A file read in large pieces, addressed by place."""

    def __init__(self, source: pa.NativeFile):
        self.source, self.size, self.at, self.data = source, source.size(), 0, b""

    def get(self, at: int, length: int) -> bytes:
        if at < self.at or at + length > self.at + len(self.data):
            self.at, self.data = at, self.source.read_at(min(max(length, READ_BYTES), self.size - at), at)
        return self.data[at - self.at : at - self.at + length]


def inflate(window: Window, at: int, known: int | None) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and the place after it."""
    unpacker, out = zlib.decompressobj(31), []
    while not unpacker.eof and at < window.size:
        data = window.get(at, min(known or 1 << 16, window.size - at))
        out.append(unpacker.decompress(data))
        at += len(data) - len(unpacker.unused_data)
    return b"".join(out), at


def parse_head(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(source: pa.NativeFile, wanted: dict[str, set], with_payload: bool) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` whose header columns have one of the ``wanted`` values."""
    window, at = Window(source), 0
    while at < window.size:
        start = window.get(at, min(len(FIXED_HEAD) + 4, window.size - at))
        known = int.from_bytes(start[-4:], "little") if start.startswith(FIXED_HEAD) else None
        content = None
        if known:
            data = window.get(at + len(start), known - len(start) - 8)
            unpacker, head = zlib.decompressobj(-15), b""
            while b"\r\n\r\n" not in head and (piece := unpacker.decompress(data, 2048)):
                head, data = head + piece, unpacker.unconsumed_tail
            after = at + known
        else:
            content, after = inflate(window, at, None)
            head = content
        headers = parse_head(head.partition(b"\r\n\r\n")[0])
        found = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        length = int(headers.get("content-length", 0))
        found["payload_bytes"] = int(found["payload_bytes"] or length)
        if all(found[column] in values for column, values in wanted.items()):
            payload = None
            if with_payload:
                content = content or inflate(window, at, known)[0]
                begin = content.index(b"\r\n\r\n") + 4
                payload = content[begin : begin + length]
            yield (*found.values(), payload)
        at = after


@dataclass
class WarcFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.uri, self.with_payload = options["path"], options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            if isinstance(condition, (EqualTo, In)) and condition.attribute[0] in HEADERS and len(condition.attribute) == 1:
                values = set(condition.value if isinstance(condition, In) else [condition.value])
                column = condition.attribute[0]
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield condition

    def partitions(self) -> list[WarcFile]:
        store, folder = fs.FileSystem.from_uri(self.uri)
        found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
        return [WarcFile(f.path) for f in found if f.is_file and f.base_name.endswith(".warc.gz")] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.uri)
        schema, rows, size = arrow_schema(), [], 0
        with store.open_input_file(partition.path) as source:
            for row in read_records(source, self.wanted, self.with_payload):
                rows.append(row)
                size += len(row[-1] or b"") + 500
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


@dataclass
class Written(WriterCommitMessage):
    path: str


class WarcWriter(DataSourceArrowWriter):
    """Tasks write under hidden names; only the files of successful tasks get their final names."""

    def __init__(self, options: dict):
        self.uri = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.uri)
        store.create_dir(folder)
        path = f"{folder}/.{uuid.uuid4().hex}.part"
        with store.open_output_stream(path) as sink:
            for batch in iterator:
                for at in range(batch.num_rows):
                    sink.write(record({name: batch[name][at].as_py() for name in batch.schema.names}))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.uri)
        for done in filter(None, messages):
            folder, _, name = done.path.rpartition("/")
            store.move(done.path, f"{folder}/{name[1:-5]}.warc.gz")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.uri)
        for done in filter(None, messages):
            store.delete_file(done.path)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option ``payload`` set to false leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: object, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("WARC folders are only appended to")
        return WarcWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def page_records(pages: DataFrame) -> DataFrame:
    """One record per page. Of equal payloads of 1000 bytes or more, the largest ``page_id`` keeps the content."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("bytes")
    )
    holders = (
        hashed.where(F.col("bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    revisit = F.col("holder").isNotNull() & (F.col("holder") != F.col("page_id"))
    return hashed.join(holders, "digest", "left").select(
        F.format_string("<urn:page:%d>", "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.when(revisit, F.format_string("<urn:page:%d>", "holder")).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        F.col("bytes").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"),
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all pages to WARC files in the session's shared folder and report what the files hold.

    ``pages`` needs ``page_id`` (unique), ``url`` and ``html``; other columns are ignored. Returns per page
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full content, ``record_type`` and
    ``refers_to``. For responses both are worked out from the content that was read back; for revisits, which
    have none, they come from the record's headers. Null html counts as empty. An empty table gives an empty result.
    """
    spark = pages.sparkSession
    register(spark)
    path = new_run_dir(spark, "warc")
    page_records(pages).write.format("warc").mode("append").save(path)
    read = spark.read.format("warc").load(path)
    stored = F.col("record_type") == "response"

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")

    return read.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.substring("payload_digest", 6, 40)).alias("payload_digest"),
        "record_type",
        F.when(~stored, page("refers_to")).alias("refers_to"),
    )
