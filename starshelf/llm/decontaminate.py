"""Find benchmark passages in documents with a Wu-Manber search over words.

Every benchmark item is cut into windows of consecutive words. The search looks at the last three
words of the place where a window could end: a shift table says how far the search may jump before
any window can end there, so most words are never looked at. Where no jump is allowed, the bucket
of windows ending in these three words is compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.llm.common import plain_words

WINDOW_WORDS = 13
BLOCK_WORDS = 3
# Benchmark words searched in one pass over the documents; a larger benchmark takes several passes.
PASS_WORDS = 250_000
# A document is contaminated when at least one word in so many is hit.
CONTAMINATED_SHARE = 20

_FOUND = "doc_id long, n_words long, spans array<struct<start:long,stop:long>>, items array<string>"
_FOUND_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


class WindowSearch:
    """A Wu-Manber search for word windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.longest_shift = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                block = window[end - self.block : end]
                self.shifts[block] = min(self.shifts.get(block, self.longest_shift), length - end)
            self.buckets[window[-self.block :]][window] = items

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The start of every occurrence of a window, in order, with the items it belongs to."""
        end, block, shifts, longest = self.length, self.block, self.shifts, self.longest_shift
        while end <= len(words):
            last = tuple(words[end - block : end])
            shift = shifts.get(last, longest)
            if shift:
                end += shift
                continue
            items = self.buckets[last].get(tuple(words[end - self.length : end]))
            if items is not None:
                yield end - self.length, items
            end += 1


def build_searches(items: list[tuple[str | None, bytes | None]], window_words: int) -> list[WindowSearch]:
    """One search per window length: the full length, and the whole of each shorter item."""
    windows: dict[int, dict[tuple[bytes, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = plain_words(text)
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            windows[length][tuple(words[start : start + length])].update(() if item is None else (item,))
    return [WindowSearch(length, found) for length, found in windows.items()]


def find_passages(words: list[bytes], searches: list[WindowSearch]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged word ranges covered by benchmark windows, and the items the windows belong to."""
    places, items = [], set()
    for search in searches:
        for start, owners in search.find(words):
            places.append((start, start + search.length))
            items |= owners
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(places):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged, items


def _passes(benchmark: DataFrame, pass_words: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    """The benchmark in pieces of about ``pass_words`` words, so that a task holds one piece at most."""
    piece, words = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("i"), F.col("text").cast("binary").alias("t"))
    for item, text in rows.toLocalIterator():
        piece.append((item, None if text is None else bytes(text)))
        words += len(plain_words(piece[-1][1]))
        if words >= pass_words:
            yield piece
            piece, words = [], 0
    yield piece


def _search(docs: DataFrame, items: list[tuple[str | None, bytes | None]], window_words: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = build_searches(items, window_words)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = plain_words(text.as_py())
                spans, found = find_passages(words, searches)
                spans = [{"start": a, "stop": b} for a, b in spans]
                rows.append({"doc_id": doc, "n_words": len(words), "spans": spans, "items": sorted(found)})
            yield pa.RecordBatch.from_pylist(rows, schema=_FOUND_ARROW)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(run, _FOUND)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, pass_words: int = PASS_WORDS
) -> DataFrame:
    """How much of each document lies inside benchmark passages.

    ``docs`` needs ``doc_id`` (unique) and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. A passage is ``window_words`` consecutive words of an item, or the whole of
    a shorter one. Returns one row per document: ``n_words``, ``n_hit`` (words inside any passage),
    ``n_items`` and ``items_sha256`` (the items found, sorted as strings and joined with commas),
    ``contaminated`` (at least one word in 20 hit) and ``spans`` (the word ranges). Null and empty
    texts have no words and are never contaminated; items without words never occur; an item
    without an id still marks words but is not listed. Repeated items count once.
    """
    found = None
    for piece in _passes(benchmark, pass_words):
        part = _search(docs, piece, window_words)
        found = part if found is None else found.unionByName(part)
    merged = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    # Spans of one pass do not overlap; those of several passes may, so count only what lies past the last end.
    hit = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("seen")),
        lambda acc, s: F.struct(
            (acc["hit"] + F.greatest(s["stop"] - F.greatest(s["start"], acc["seen"]), F.lit(0))).alias("hit"),
            F.greatest(acc["seen"], s["stop"]).alias("seen"),
        ),
        lambda acc: acc["hit"],
    )
    return merged.withColumn("n_hit", hit).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "spans",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that repeat benchmark passages."""
    leaked = benchmark_overlap(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti")
