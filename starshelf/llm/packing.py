"""Pack documents' token ids into training sequences of one length with little padding.

Overlong documents are first cut into full windows. What is left is packed by best-fit decreasing:
pieces go in descending length to the open window with the least sufficient room, which a segment tree
over the possible remaining capacities finds in a few steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.common import staged
from starshelf.llm.encoding import word_cache

SEQUENCE_TOKENS = 4096
# Pieces packed together; each group leaves at most a few windows partly filled.
GROUP_PIECES = 200_000

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACED = f"{_PIECES}, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that counts them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._change(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and its room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._change(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A window number and an offset for every piece; longer pieces choose first, equal ones in given order."""
    windows, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    open_windows, made = OpenWindows(capacity), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        window, room = open_windows.take_tightest(length) or (made, capacity)
        made += window == made
        windows[piece], offsets[piece] = window, capacity - room
        open_windows.put(window, room - length)
    return windows, offsets


def cut_documents(docs: DataFrame, definition: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of every document's ids: full windows from its start, then the rest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_cache(definition), end_id.to_bytes(4, "little")
        names = [part.split(" ")[0] for part in _PIECES.split(", ")]
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), words.encode(t.as_py() for t in batch["text"])):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5)], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def pack_documents(
    docs: DataFrame,
    definition: str,
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Each document's ids end with
    ``end_id``; null and empty texts consist of it alone. Returns one row per piece: ``doc_id``, ``start``
    and ``length`` in the document, ``ids_crc32`` of the piece's ids as little-endian 32-bit integers,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence, where pieces follow each other without
    gaps. An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.Table.from_batches(batches, schema) if (batches := list(batches)) else schema.empty_table()
        windows, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        windows += TaskContext.get().partitionId() << 32
        placed = pieces.append_column("sequence_id", pa.array(windows)).append_column("offset", pa.array(offsets))
        yield from placed.to_batches()

    schema = pa.schema([(part.split(" ")[0], pa.int64()) for part in _PIECES.split(", ")])
    pieces = staged(cut_documents(docs, definition, end_id, capacity), "pieces")
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.repartition(groups, "doc_id", "start").sortWithinPartitions("doc_id", "start")
    return dealt.mapInArrow(run, _PLACED)
