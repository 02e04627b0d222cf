"""Token-id files: compressed blocks of ids with an index, written and read by Spark tasks.

Ids are stored in blocks of 1024 by patched frame of reference: the block's smallest id is subtracted,
the differences are packed at a width that fits most of them, and the few larger ones stand in full
in an exception list. A file ends with the start of every block and the id counts of its documents,
so that any range of ids can be read without decoding the rest.

Layout (little-endian): blocks, then the arrays ``doc_id`` (int64), ``n_tokens`` (int64) and ``block start``
(int64, one more than blocks), then a tail of four int64: documents, ids, blocks and the magic number.
A block: smallest id (uint32), exceptions (uint16), width (uint8), a spare byte, the packed words (uint64), then
the exceptions' positions (uint16) and differences (uint32).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.llm.common import staged
from starshelf.llm.encoding import word_cache
from starshelf.workspace import new_run_dir

BLOCK_IDS = 1024
# Share of a block's ids, in percent, that the packed width has to fit.
FITTING_PERCENT = 95
# Ids gathered before blocks are written, or decoded at once when reading.
BUFFER_IDS = 1 << 20
MAGIC = 0x31524F4650  # "PFOR1"
TAIL = 4 * 8


def pack(values: np.ndarray, width: int) -> np.ndarray:
    """Pack rows of 64 values below ``2 ** width`` into ``width`` 64-bit words each."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T.astype(np.uint64))
    out = np.zeros((width, lanes.shape[1]), dtype=np.uint64)
    for i in range(64 if width else 0):
        word, shift = divmod(i * width, 64)
        out[word] |= lanes[i] << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lanes[i] >> np.uint64(64 - shift)
    return out.T


def unpack(words: np.ndarray, width: int) -> np.ndarray:
    """The values that ``pack`` packed."""
    packed = np.ascontiguousarray(words.reshape(-1, width).T)
    lanes = np.zeros((64, packed.shape[1]), dtype=np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        lanes[i] = packed[word] >> np.uint64(shift)
        if shift + width > 64:
            lanes[i] |= packed[word + 1] << np.uint64(64 - shift)
    return (lanes & np.uint64((1 << width) - 1)).T.reshape(-1)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Encode ids as blocks; the last block is filled up with copies of its last id."""
    if not len(ids):
        return []
    blocks = np.pad(ids, (0, -len(ids) % BLOCK_IDS), mode="edge").reshape(-1, BLOCK_IDS).astype(np.uint32)
    least = blocks.min(axis=1)
    above = blocks - least[:, None]
    fitting = np.partition(above, BLOCK_IDS * FITTING_PERCENT // 100, axis=1)[:, BLOCK_IDS * FITTING_PERCENT // 100]
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.int64)
    outside = above >> widths[:, None].astype(np.uint64) > 0
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        fitted = np.where(outside[rows], 0, above[rows])
        packed = pack(fitted, width).reshape(len(rows), -1)
        for k, row in enumerate(rows.tolist()):
            at = np.flatnonzero(outside[row])
            head = int(least[row]).to_bytes(4, "little") + len(at).to_bytes(2, "little") + bytes([width, 0])
            out[row] = b"".join(
                [head, packed[k].tobytes(), at.astype("<u2").tobytes(), above[row, at].astype("<u4").tobytes()]
            )
    return out


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of consecutive blocks; ``starts`` are the blocks' places in ``data``, ``data`` ends with the last."""
    out = np.empty((len(starts), BLOCK_IDS), dtype=np.uint32)
    heads = np.frombuffer(b"".join(data[s : s + 8] for s in starts.tolist()), dtype=np.uint8).reshape(-1, 8)
    widths = heads[:, 6]
    for width in np.unique(widths).tolist():
        rows = np.flatnonzero(widths == width)
        size = BLOCK_IDS // 8 * width
        packed = b"".join(data[s + 8 : s + 8 + size] for s in starts[rows].tolist())
        out[rows] = unpack(np.frombuffer(packed, "<u8"), width).reshape(-1, BLOCK_IDS) if width else 0
    for row, start in enumerate(starts.tolist()):
        least, count = int.from_bytes(data[start : start + 4], "little"), int.from_bytes(data[start + 4 : start + 6], "little")
        if count:
            at = start + 8 + BLOCK_IDS // 8 * int(widths[row])
            out[row, np.frombuffer(data, "<u2", count, at)] = np.frombuffer(data, "<u4", count, at + 2 * count)
        out[row] += np.uint32(least)
    return out.reshape(-1)


class TokenFileWriter:
    """Write documents' ids to one file."""

    def __init__(self, sink: pa.NativeFile):
        self.sink, self.at, self.waiting, self.size = sink, 0, [], 0
        self.docs: list[int] = []
        self.counts: list[int] = []
        self.starts = [0]

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.counts.append(len(ids) // 4)
        self.waiting.append(ids)
        self.size += len(ids) // 4
        if self.size >= BUFFER_IDS:
            self._write(self.size - self.size % BLOCK_IDS)

    def _write(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        for block in encode_blocks(ids[:count]):
            self.sink.write(block)
            self.at += len(block)
            self.starts.append(self.at)
        self.waiting, self.size = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> None:
        self._write(self.size)
        for column in (self.docs, self.counts, self.starts):
            self.sink.write(np.array(column, dtype="<i8").tobytes())
        tail = [len(self.docs), sum(self.counts), len(self.starts) - 1, MAGIC]
        self.sink.write(np.array(tail, dtype="<i8").tobytes())


class TokenFile:
    """Read a token file: its documents, and any range of its ids."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        docs, self.size, blocks, magic = np.frombuffer(source.read_at(TAIL, size - TAIL), "<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a token file")
        length = 8 * (2 * docs + blocks + 1)
        index = np.frombuffer(source.read_at(length, size - TAIL - length), "<i8")
        self.doc_ids, self.counts, self.starts = index[:docs], index[docs : 2 * docs], index[2 * docs :]

    def ids(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from the file's id number ``first``; only the blocks that hold them are read."""
        if not count:
            return np.empty(0, dtype=np.uint32)
        low, high = first // BLOCK_IDS, (first + count - 1) // BLOCK_IDS + 1
        begin, end = int(self.starts[low]), int(self.starts[high])
        found = decode_blocks(self.source.read_at(end - begin, begin), self.starts[low:high] - begin)
        return found[first - low * BLOCK_IDS :][:count]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Every document's id, its first id's number in the file, and its ids, in file order."""
        first = done = 0
        ends = np.cumsum(self.counts)
        while done < len(self.doc_ids):
            upto = max(int(np.searchsorted(ends, first + BUFFER_IDS, "right")), done + 1)
            ids, at = self.ids(first, int(ends[upto - 1]) - first), 0
            for doc, count in zip(self.doc_ids[done:upto].tolist(), self.counts[done:upto].tolist()):
                yield doc, first + at, ids[at : at + count]
                at += count
            first, done = int(ends[upto - 1]), upto


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0) -> DataFrame:
    """Encode every document and write the ids to files under ``path``, in ascending order of ``doc_id``.

    Returns the files' list: ``part`` (their order), ``file``, ``n_docs`` and ``n_tokens``. A file belongs to
    the result only if it is listed, so the leavings of lost or repeated tasks do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder)
        name, end = f"ids-{uuid.uuid4().hex}", end_id.to_bytes(4, "little")
        with store.open_output_stream(f"{folder}/{name}") as sink:
            writer, words = TokenFileWriter(sink), word_cache(definition)
            for batch in batches:
                for doc, ids in zip(batch["doc_id"].to_pylist(), words.encode(t.as_py() for t in batch["text"])):
                    writer.add(doc, ids + end)
            writer.close()
        row = {"part": TaskContext.get().partitionId(), "file": name, "n_docs": len(writer.docs), "n_tokens": sum(writer.counts)}
        yield pa.RecordBatch.from_pylist([row] if writer.docs else [], schema=listed)

    listed = pa.schema([("part", pa.int64()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
    return staged(
        rows.sortWithinPartitions("doc_id").mapInArrow(run, "part long, file string, n_docs long, n_tokens long"), "token-files"
    )


def read_token_files(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Read listed token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for file, first in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                with store.open_input_file(f"{folder}/{file}") as source:
                    found = [(d, first + s, len(i), zlib.crc32(i.astype("<u4").tobytes())) for d, s, i in TokenFile(source).documents()]
                columns = [pa.array(c, pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    first, rows = 0, []
    for part in files.orderBy("part").collect():  # one row per file
        rows.append((part.part, part.file, first))
        first += part.n_tokens
    listed = spark.createDataFrame(rows, "part long, file string, first long")
    return listed.repartition(max(len(rows), 1), "part").mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def token_round_trip(docs: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """Write all documents' token ids to files in the session's shared folder and read them back.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Null and empty texts consist
    of the end id alone. An empty table gives an empty result.
    """
    path = new_run_dir(docs.sparkSession, "ids")
    path = path if "://" in path or path.startswith("/") else path.replace("file:", "file://", 1)
    return read_token_files(docs.sparkSession, path, write_token_files(docs, path, definition, end_id))
