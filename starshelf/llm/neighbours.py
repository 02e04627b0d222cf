"""Approximate nearest neighbours by largest inner product, with early abandoning of candidates.

Vectors are dealt to lists around centroids. A query scans the lists nearest to it. Within a list all vectors are
rotated at random and stand in blocks of columns, so a scan adds up the inner products block by block. After each
block a hypothesis test compares the partial product with the best full ones found so far: if a vector that belongs to
the nearest ones would fall that low only very rarely, the candidate is abandoned without reading its other columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.llm.common import staged

NEAREST = 20
# Vectors that the lists are fitted on, at most; every vector is indexed.
SAMPLE = 16384
MOST_LISTS = 1024
FIT_PASSES = 8
# Share of the sample's true neighbours that the scanned lists must hold.
WANTED_RECALL = 0.97
TRIAL_QUERIES = 256
# Longer lists are split into parts of about so many vectors.
PART_VECTORS = 8192
QUERY_BATCH = 128
COLUMN_BLOCK = 16
# How many standard deviations below its expected share a partial product may be.
CONFIDENCE = 3.0


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors with ``size`` columns."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones are filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows, flat = np.zeros((len(vectors), size)), vectors.flatten().to_numpy(zero_copy_only=False)
    rows[np.arange(size) < lengths[:, None]] = flat
    return rows


@dataclass
class Index:
    """Centroids of the lists, and how many lists a query scans. List 0 is scanned by all: it holds very long vectors."""

    size: int
    centroids: np.ndarray
    scanned: int
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, nearest: int) -> Index:
        rng = np.random.default_rng(len(sample))
        centroids = sample[rng.permutation(len(sample))[:lists]].copy()
        for _ in range(FIT_PASSES):
            home = cls._nearest(sample, centroids)
            sums = np.zeros_like(centroids)
            np.add.at(sums, home, sample)
            members = np.bincount(home, minlength=len(centroids))
            centroids[members > 0] = sums[members > 0] / members[members > 0, None]
        found = cls(sample.shape[1], centroids, len(centroids), float(np.linalg.norm(sample, axis=1).max(initial=0)) * 1.01)
        found.scanned = found._needed(sample, nearest)
        return found

    @staticmethod
    def _nearest(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        return (rows @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)

    def _needed(self, sample: np.ndarray, nearest: int) -> int:
        """How many lists hold the wanted share of true neighbours, measured within the sample."""
        queries = sample[:TRIAL_QUERIES]
        if len(queries) < 2 or len(self.centroids) == 1:
            return len(self.centroids)
        products = queries @ sample.T
        np.fill_diagonal(products, -np.inf)
        true = np.argpartition(-products, min(nearest, len(sample) - 1) - 1, axis=1)[:, :nearest]
        places = np.argsort(np.argsort(-(queries @ self.centroids.T), axis=1), axis=1)
        needed = np.take_along_axis(places, self._nearest(sample, self.centroids)[true], axis=1)
        return int(np.quantile(needed, WANTED_RECALL, method="higher")) + 1

    def lists_of(self, rows: np.ndarray) -> np.ndarray:
        """The list that each vector belongs to."""
        return np.where(np.linalg.norm(rows, axis=1) > self.longest, 0, 1 + self._nearest(rows, self.centroids))

    def scans_of(self, rows: np.ndarray) -> np.ndarray:
        """The lists that each query scans."""
        order = np.argsort(-(rows @ self.centroids.T), axis=1, kind="stable")[:, : self.scanned]
        return np.c_[np.zeros(len(rows), dtype=order.dtype), order + 1]


class Columns:
    """One part of a list: its vectors as given, and rotated in blocks of columns."""

    def __init__(self, ids: list[np.ndarray], rows: np.ndarray):
        self.ids, self.rows = ids, rows
        self.first = np.array([i[0] for i in ids])
        self.rotated = rows @ rotation(rows.shape[1])
        self.norms = np.linalg.norm(rows, axis=1)
        self.blocks = [np.ascontiguousarray(self.rotated[:, c : c + COLUMN_BLOCK].T) for c in range(0, rows.shape[1], COLUMN_BLOCK)]

    def scan(self, queries: np.ndarray, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ids and products of its nearest vectors here, at most ``nearest``."""
        size, rotated = queries.shape[1], queries @ rotation(queries.shape[1])
        partial = rotated[:, :COLUMN_BLOCK] @ self.blocks[0]
        keep = min(nearest, len(self.rows))
        # The full products of the most promising candidates set the bar.
        likely = np.argpartition(-partial, keep - 1, axis=1)[:, :keep]
        bar = np.einsum("qd,qkd->qk", queries, self.rows[likely]).min(axis=1) if keep == nearest else np.full(len(queries), -np.inf)
        reach = np.linalg.norm(queries, axis=1)[:, None] * self.norms
        alive = np.ones(partial.shape, dtype=bool)
        for at in range(1, len(self.blocks)):
            done = at * COLUMN_BLOCK
            # A product p of two vectors shows p * done / size in the first columns, with this deviation.
            spread = np.sqrt(done * (size - done) / size**3)
            alive &= partial >= (bar * done / size)[:, None] - CONFIDENCE * spread * np.hypot(reach, bar[:, None].clip(-reach, reach))
            columns = slice(done, done + COLUMN_BLOCK)
            if 4 * np.count_nonzero(alive) > alive.size:
                partial += rotated[:, columns] @ self.blocks[at]
            else:
                query, row = np.nonzero(alive)
                partial[query, row] += np.einsum("nd,nd->n", rotated[query, columns], self.rotated[row, columns])
        alive &= partial >= bar[:, None] - 1e-9 * (1 + reach)
        np.put_along_axis(alive, likely, True, axis=1)
        for query, lanes in enumerate(alive):
            row = np.flatnonzero(lanes)
            products = np.einsum("nd,d->n", self.rows[row], queries[query])
            best = np.lexsort((self.first[row], -products))[:nearest]
            ids = np.concatenate([self.ids[i] for i in row[best]])
            products = np.repeat(products[best], [len(self.ids[i]) for i in row[best]])
            order = np.lexsort((ids, -products))[:nearest]
            yield ids[order], products[order]


def _scan_parts(size: int, nearest: int):
    """Scan sorted rows: each part's vectors come first, then the queries that scan it, which are read in batches."""
    schema = pa.schema([("key", pa.string()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, ids, rows, columns = None, [], [], None
        for batch in batches:
            parts, queries = batch["part"].to_numpy(), batch["key"].is_valid().to_numpy(zero_copy_only=False)
            vectors = matrix(batch["vector"], size)
            edges = np.flatnonzero(np.r_[True, (parts[1:] != parts[:-1]) | (queries[1:] != queries[:-1])]) if len(parts) else []
            for start, end in zip(edges, [*edges[1:], len(parts)]):
                if parts[start] != part:
                    part, ids, rows, columns = parts[start], [], [], None
                if not queries[start]:
                    ids += [np.array(i) for i in batch["ids"].slice(start, end - start).to_pylist()]
                    rows.append(vectors[start:end])
                    continue
                if not ids:
                    continue
                columns = columns or Columns(ids, np.concatenate(rows))
                for at in range(start, end, QUERY_BATCH):
                    to = min(at + QUERY_BATCH, end)
                    found = list(columns.scan(vectors[at:to], nearest))
                    keys = np.repeat(np.arange(at, to), [len(i) for i, _ in found])
                    arrays = [batch["key"].take(pa.array(keys)), pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]))]
                    yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def _usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids and vectors of the rows that can be compared: all components finite, not all of them zero."""
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    return rows.where(F.forall("vector", fine) & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())


def nearest_vectors(
    vectors: DataFrame, queries: str, nearest: int = NEAREST, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``nearest`` vectors with the largest inner products for every query.

    ``queries`` is a condition on ``vec_id`` that tells which rows to search for; candidates are all other rows. ``vectors`` needs unique ids and arrays of numbers; other columns are ignored.
    Returns ``query_id, rank, vec_id, score``: ranks count from 1, equal products go to the smaller id, and the score is
    the product of the vectors as given, in double precision. Vectors that are null, empty, all zero, or hold a null or
    non-finite component take no part. Shorter vectors count as filled up with zeros. Equal vectors are searched once,
    so thousands of copies cost no more than one. Without candidates there are no rows.

    The lists are fitted on a sample of at most 16,384 vectors, and as many lists are scanned as the sample needs to
    find 97 % of its true neighbours. Long lists are split, so no task holds more than a part of one.
    """
    rows = _usable(vectors, id_column, vector_column)
    total, size = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = max(1, 2 * total // SAMPLE)
    chosen = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(SAMPLE).toArrow()
    sample = matrix(chosen["vector"], size)[np.argsort(chosen["vec_id"].to_numpy())]
    lists = int(np.clip(total**0.5 / 8, 1, MOST_LISTS))
    index = Index.fit(sample if len(sample) else np.ones((1, size)), lists, nearest)

    # Of equal vectors only the smallest ids can be among the nearest; one more makes up for the query itself.
    own = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = rows.withColumn("place", own).where(F.col("place") <= nearest + 1)
    distinct = few.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = index.lists_of(matrix(batch["vector"], size)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["vector"], batch["ids"], pa.array(homes)], ["vector", "ids", "list"])

    kind = dict(rows.dtypes)["vector"]
    dealt = staged(distinct.mapInArrow(deal, f"vector {kind}, ids array<long>, list int"), "vectors")
    parts = np.ones(len(index.centroids) + 1, dtype=np.int64)
    for found in dealt.groupBy("list").count().collect():
        parts[found["list"]] = -(-found["count"] // PART_VECTORS)
    starts = np.cumsum(np.r_[0, parts])

    def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scans = [np.concatenate([np.arange(starts[i], starts[i + 1]) for i in row]) for row in index.scans_of(matrix(batch["vector"], size))]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["vector"], pa.array(scans, pa.list_(pa.int64()))], ["key", "vector", "parts"])

    key = F.concat_ws("-", F.xxhash64("vector"), F.xxhash64(F.lit(size), "vector"))
    asked = rows.where(queries).select("vec_id", key.alias("key"), "vector")
    kinds = asked.groupBy("key").agg(F.first("vector").alias("vector"))
    aimed = kinds.mapInArrow(aim, f"key string, vector {kind}, parts array<long>").select("key", "vector", F.explode("parts").alias("part"))
    part_of = F.element_at(F.array(*map(F.lit, starts[:-1].tolist())), F.col("list") + 1)
    split = F.element_at(F.array(*map(F.lit, parts.tolist())), F.col("list") + 1)
    held = dealt.select("vector", "ids", (part_of + F.pmod(F.xxhash64(F.col("ids")[0]), split)).alias("part"))
    meeting = held.unionByName(aimed, allowMissingColumns=True).select("part", "key", "vector", "ids")
    scanned = meeting.repartition("part").sortWithinPartitions("part", F.col("key").isNotNull()).mapInArrow(
        _scan_parts(size, nearest + 1), "key string, vec_id long, score double"
    )
    order = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    best = scanned.withColumn("place", order).where(F.col("place") <= nearest + 1)
    answers = best.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    answered = asked.select(F.col("vec_id").alias("query_id"), "key").join(answers, "key")
    ranked = answered.select("query_id", F.posexplode(others).alias("place", "near"))
    return ranked.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "near.vec_id", "near.score")
