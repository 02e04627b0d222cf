"""Near-duplicate documents by SimHash: 64-bit fingerprints compared in bit-sliced form.

A fingerprint bit is the majority vote of that bit over the XXH64 values of a text's word shingles.
Texts whose fingerprints differ in few bits are near-duplicates. To find them without comparing all
pairs, fingerprints are cut into ``max_bits + 2`` fields; two fingerprints within the distance agree
on at least two whole fields, so every pair of fields is a bucket key. Inside a bucket the
fingerprints stand as vertical bit planes: one XOR compares 64 neighbours at once, carry-save counters
add up the differing bits, and a block of 64 is left as soon as all of it lies beyond the distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.llm.common import staged
from starshelf.operators.linked import components

SHINGLE_WORDS = 3
MAX_BITS = 2
# Buckets with more fingerprints are linked through shared neighbours instead, at a cost linear in their size.
BUCKET_LIMIT = 16384
VOTE_BLOCK = 1 << 16
PLANES_BETWEEN_CHECKS = 8


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 when it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    n = len(words) - shingle_words + 1
    votes = np.zeros(64, dtype=np.int64)
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    for start in range(0, n, VOTE_BLOCK):
        block = np.fromiter(hashes, dtype="<u8", count=min(VOTE_BLOCK, n - start))
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the signed 64-bit fingerprint ``fp`` of every row's whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fp long")


def _planes(fps: np.ndarray) -> np.ndarray:
    """64 rows of packed bits; bit i of row p is bit p of fingerprint i. One spare word ends each row."""
    bits = np.unpackbits(fps.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    words = -(-len(fps) // 64) + 1
    rows = np.zeros((64, words * 8), dtype=np.uint8)
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    rows[:, : packed.shape[1]] = packed
    return rows.view("<u8")


def _beyond(counter: list[np.ndarray], over: np.ndarray, radius: int) -> np.ndarray:
    """Lanes whose bit-sliced count exceeds ``radius``."""
    more, equal = over.copy(), ~over
    for bit in reversed(range(len(counter))):
        if radius >> bit & 1:
            equal &= counter[bit]
        else:
            more |= equal & counter[bit]
            equal &= ~counter[bit]
    return more


def _within(planes: np.ndarray, lanes: np.ndarray, shift: int, radius: int) -> np.ndarray:
    """Those fingerprints i in ``lanes`` that differ from fingerprint i + shift in at most ``radius`` bits."""
    blocks, at = np.unique(lanes >> 6, return_inverse=True)
    alive = np.zeros(len(blocks), dtype=np.uint64)
    np.bitwise_or.at(alive, at, np.uint64(1) << (lanes & 63).astype(np.uint64))
    far, by = shift >> 6, np.uint64(shift & 63)
    counter = [np.zeros(len(blocks), dtype=np.uint64) for _ in range(radius.bit_length())]
    over = np.zeros(len(blocks), dtype=np.uint64)
    last = planes.shape[1] - 1
    for p, plane in enumerate(planes):
        ahead = plane[np.minimum(blocks + far, last)]
        if by:
            ahead = ahead >> by | plane[np.minimum(blocks + far + 1, last)] << (np.uint64(64) - by)
        carry = plane[blocks] ^ ahead
        for c in counter:
            c ^= carry
            carry &= ~c
        over |= carry
        if p % PLANES_BETWEEN_CHECKS == PLANES_BETWEEN_CHECKS - 1:
            alive &= ~_beyond(counter, over, radius)
            keep = alive != 0
            if not keep.all():
                blocks, alive, over = blocks[keep], alive[keep], over[keep]
                counter = [c[keep] for c in counter]
            if not len(blocks):
                return np.empty(0, dtype=np.int64)
    bits = np.unpackbits(alive.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, lane = np.nonzero(bits)
    return blocks[row] * 64 + lane


def bucket_links(keys: np.ndarray, fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each run of equal ``keys``, all fingerprints connected within ``radius``.

    Neighbours at a growing shift are compared; pairs already connected are passed over, so a bucket
    of n fingerprints yields at most n - 1 links.
    """
    n = len(keys)
    if not n:
        return fps, fps
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    left = np.repeat(np.r_[starts[1:], n], np.diff(np.r_[starts, n])) - np.arange(n)
    group = np.arange(n)
    planes = _planes(fps)
    lanes, shift, links = np.flatnonzero(left > 1), 1, []
    while len(lanes):
        open_lanes = lanes[group[lanes] != group[lanes + shift]]
        if len(open_lanes):
            hits = _within(planes, open_lanes, shift, radius)
            for i in hits.tolist():
                a, b = i, i + shift
                while group[a] != a:
                    a = group[a]
                while group[b] != b:
                    b = group[b]
                if a != b:
                    group[max(a, b)] = min(a, b)
                    links.append((i, i + shift))
            while len(hits) and (group[group] != group).any():
                group = group[group]
        shift += 1
        lanes = lanes[left[lanes] > shift]
    pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
    return fps[pairs[:, 0]], fps[pairs[:, 1]]


def _field_keys(fp: Column, radius: int) -> Column:
    """One bucket key for each pair of the ``radius + 2`` fields that a fingerprint is cut into."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    fields = [F.shiftrightunsigned(fp, lo).bitwiseAND((1 << hi - lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    return F.array(*(F.xxhash64(F.lit(i), F.lit(j), fields[i], fields[j]) for i, j in combinations(range(radius + 2), 2)))


def fingerprint_links(fps: DataFrame, radius: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``fp`` differing in at most ``radius`` bits.

    Buckets above ``bucket_limit`` use the fact that two fingerprints two bits apart share a
    fingerprint one bit from both: every member names itself and its 64 one-bit neighbours, and
    members that name the same value are linked. Repeated over the found neighbours for a larger
    radius this would grow too fast, so such buckets are only split off for a radius of 2.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

        def linked(k: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            a, b = bucket_links(k, f, radius)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            fps = np.concatenate([fps, batch["fp"].to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield linked(keys[:whole], fps[:whole])
                keys, fps = keys[whole:], fps[whole:]
        yield linked(keys, fps)

    keyed = fps.select("fp", F.explode(_field_keys(F.col("fp"), radius)).alias("key"))
    buckets = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(buckets, "key")
    if radius != 2:
        small, crowded = shared, None
    else:
        small, crowded = shared.where(F.col("members") <= bucket_limit), shared.where(F.col("members") > bucket_limit)
    links = small.select("key", "fp").repartition("key").sortWithinPartitions("key", "fp").mapInArrow(run, "a long, b long")
    if crowded is None:
        return links
    around = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit((1 << i) - (1 << 64 if i == 63 else 0))) for i in range(64)))
    named = crowded.select("fp").distinct().select("fp", F.explode(around).alias("value"))
    first = named.groupBy("value").agg(F.min("fp").alias("a"), F.max("fp").alias("b"), F.count("*").alias("n"))
    pairs = first.where("n > 1").select("a", "b")
    more = named.join(first.where("n > 2").select("value", "a"), "value").select("a", F.col("fp").alias("b"))
    return links.unionByName(pairs).unionByName(more.where("a <> b").distinct())


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``radius`` bits.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored. Returns one row per
    document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` of its group, which is the document itself when nothing is near. Null, empty and
    blank texts have fingerprint zero and group together. Equal fingerprints are compared only once,
    so thousands of copies cost no more than one. An empty table gives an empty result.
    """
    rows = staged(fingerprints(docs, shingle_words), "simhash")
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_doc"))
    groups = components(fingerprint_links(first.select("fp"), radius, bucket_limit))
    labelled = first.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = labelled.join(smallest, "component").select("fp", "component_id")
    return rows.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each group the document with the smallest ``doc_id`` stays."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
