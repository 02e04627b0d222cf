"""Planning a load: which keys land in which camera-bucket cell, chunk and flush batch.

The grid is tiny (cameras x buckets), but the keys inside one cell are not: a cell can hold a
large share of all keys. Ranking keys inside a cell therefore never sorts a whole cell in one
task. Keys are first split into quantile bins of ``star_no`` per cell, ranked within their bin,
and shifted by the key counts of the lower bins (see ``rank_in_cells``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.functions.keys import good_keys, selected_keys
from starshelf.operators.common import bounded_broadcast, ccd_list, grid
from starshelf.params import LoadParams

# Keys per ranking bin; a bin is sorted inside one task.
DEFAULT_KEYS_PER_BIN = 2_000_000
MAX_BINS = 4096


def stars_per_ccd(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Selected keys per camera 1..C, good and bad, including cameras without keys."""
    counts = (
        selected_keys(lists.select("key"), params)
        .groupBy("ccd")
        .agg(F.count("*").alias("n_keys"), F.count_if(F.col("key_reason").isNotNull()).alias("n_bad"))
    )
    cams = ccd_list(lists.sparkSession, params)
    return (
        cams.join(bounded_broadcast(counts, params.num_ccds), "ccd", "left")
        .select(
            "ccd",
            F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
            F.coalesce("n_bad", F.lit(0)).cast("bigint").alias("n_bad"),
        )
    )


def cell_key_counts(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Good keys per non-empty cell. Reads only the key column."""
    return good_keys(lists.select("key"), params).groupBy("ccd", "bucket").agg(F.count("*").alias("n_keys"))


def bucket_members(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Members of each non-empty cell, comma-joined in code-point order.

    The member string of a cell is one value by definition, so the whole cell's key list is
    gathered into one row; keep this report out of the write path.
    """
    return (
        good_keys(lists.select("key"), params)
        .groupBy("ccd", "bucket")
        .agg(F.count("*").alias("n_keys"), F.array_join(F.array_sort(F.collect_list("key")), ",").alias("members"))
    )


def bucket_occupancy(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Every cell of the grid with its key count and whether a load skips it."""
    counts = cell_key_counts(lists, params)
    return (
        grid(lists.sparkSession, params)
        .join(bounded_broadcast(counts, params.grid_cells), ["ccd", "bucket"], "left")
        .select("ccd", "bucket", F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"))
        .withColumn("is_empty", F.col("n_keys") == 0)
    )


def bucket_path(lists: DataFrame, params: LoadParams, root: str) -> DataFrame:
    """Archive folder of each non-empty cell: ``{root}/ccd={ccd}/bucket={bucket}``."""
    return cell_key_counts(lists, params).select(
        "ccd", "bucket", F.format_string(root.rstrip("/") + "/ccd=%d/bucket=%d", "ccd", "bucket").alias("path")
    )


def number_buckets(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Dispatch order of non-empty cells, numbered from 1 by camera then bucket.

    The window has no partition, but it runs over at most C x B rows after the aggregate.
    """
    cells = cell_key_counts(lists, params).select("ccd", "bucket")
    return cells.select("ccd", "bucket", F.row_number().over(Window.orderBy("ccd", "bucket")).cast("int").alias("seq"))


def rank_in_cells(keys: DataFrame, params: LoadParams, keys_per_bin: int = DEFAULT_KEYS_PER_BIN) -> DataFrame:
    """Add ``rank`` (0-based, by star_no then key within the cell) and ``n`` (keys in the cell).

    ``keys`` has one row per good key with ``key, ccd, bucket, star_no``. When a cell exceeds
    ``keys_per_bin`` keys it is cut into star-number bins at approximate quantiles; equal star
    numbers always share a bin, so the bin order is the rank order. Each bin is ranked by its own
    window task, and the key counts of the bins below it are added. Exact for any bin edges.
    """
    counts = keys.groupBy("ccd", "bucket").agg(F.count("*").alias("n"))
    max_n = counts.agg(F.max("n")).first()[0] or 0
    n_bins = min(MAX_BINS, max(1, math.ceil(max_n / keys_per_bin)))
    cells = bounded_broadcast(counts, params.grid_cells)
    if n_bins == 1:
        w = Window.partitionBy("ccd", "bucket").orderBy("star_no", "key")
        return keys.join(cells, ["ccd", "bucket"]).withColumn("rank", (F.row_number().over(w) - 1).cast("int"))

    fractions = [i / n_bins for i in range(1, n_bins)]
    edges = keys.groupBy("ccd", "bucket").agg(F.percentile_approx("star_no", fractions, 10000).alias("edges"))
    binned = keys.join(bounded_broadcast(edges, params.grid_cells), ["ccd", "bucket"]).withColumn(
        "bin", F.size(F.filter("edges", lambda e: e < F.col("star_no")))
    ).drop("edges")
    local = binned.withColumn(
        "local_rank", F.row_number().over(Window.partitionBy("ccd", "bucket", "bin").orderBy("star_no", "key")) - 1
    )
    bin_counts = binned.groupBy("ccd", "bucket", "bin").agg(F.count("*").alias("bin_n"))
    below = Window.partitionBy("ccd", "bucket").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bin_counts.select("ccd", "bucket", "bin", F.coalesce(F.sum("bin_n").over(below), F.lit(0)).alias("offset"))
    return (
        local.join(bounded_broadcast(offsets, params.grid_cells * n_bins), ["ccd", "bucket", "bin"])
        .join(cells, ["ccd", "bucket"])
        .withColumn("rank", (F.col("offset") + F.col("local_rank")).cast("int"))
        .drop("bin", "local_rank", "offset")
    )


def chunk_of(rank, n, chunk_keys: int | None):
    """Chunk of the key of 0-based ``rank`` in a cell of ``n`` keys: k = max(n div M, 1) chunks,
    chunk = min(rank div (n div k), k - 1); the last chunk takes the remainder."""
    if chunk_keys is None:
        return F.lit(0)
    k = F.greatest(F.floor(n / F.lit(chunk_keys)), F.lit(1))
    return F.least(F.floor(rank / F.floor(n / k)), k - 1).cast("int")


def chunk_buckets(lists: DataFrame, params: LoadParams, keys_per_bin: int = DEFAULT_KEYS_PER_BIN, keep=()) -> DataFrame:
    """Each good key with its cell and write chunk."""
    keys = good_keys(lists.select("key", *keep), params).select("key", "ccd", "star_no", "bucket", *keep)
    ranked = rank_in_cells(keys, params, keys_per_bin)
    return ranked.select("key", "ccd", "star_no", "bucket", chunk_of(F.col("rank"), F.col("n"), params.chunk_keys).alias("chunk"), *keep)


def chunk_sizes(lists: DataFrame, params: LoadParams, keys_per_bin: int = DEFAULT_KEYS_PER_BIN) -> DataFrame:
    """Keys per chunk of every non-empty cell."""
    return (
        chunk_buckets(lists, params, keys_per_bin)
        .groupBy("ccd", "bucket", "chunk")
        .agg(F.count("*").alias("n_keys"))
    )


def chunk_row_counts(lists: DataFrame, params: LoadParams, keys_per_bin: int = DEFAULT_KEYS_PER_BIN) -> DataFrame:
    """Keys, records and longest list per chunk, showing record skew that key counts hide."""
    with_len = lists.select("key", F.size("lines").cast("bigint").alias("n_lines"))
    return (
        chunk_buckets(with_len, params, keys_per_bin, keep=("n_lines",))
        .groupBy("ccd", "bucket", "chunk")
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("n_lines").cast("bigint").alias("n_records"),
            F.max("n_lines").cast("bigint").alias("max_records"),
        )
    )


def flush_batches(lists: DataFrame, params: LoadParams, keys_per_bin: int = DEFAULT_KEYS_PER_BIN) -> DataFrame:
    """Flush batches of the older loader: full batches of max(L + 1, 2) keys, then the leftovers."""
    keys = good_keys(lists.select("key"), params).select("key", "ccd", "star_no", "bucket")
    ranked = rank_in_cells(keys, params, keys_per_bin)
    return ranked.select("key", "ccd", "bucket", F.floor(F.col("rank") / params.flush_batch_size).cast("int").alias("batch"))


# Reference SQL (DuckDB, tables as views under their own names), standard parameters.

_GOOD = R.good_keyed("star_lists")
_RANKED = R.ranked_keys("star_lists")
_CHUNKED = R.chunked_keys("star_lists", 100)

STARS_PER_CCD_SQL = f"""
SELECT CAST(c.ccd AS INTEGER) AS ccd, coalesce(k.n_keys, 0) AS n_keys, coalesce(k.n_bad, 0) AS n_bad
FROM range(1, 5) c(ccd)
LEFT JOIN (
  SELECT ccd, count(*) AS n_keys, count(*) FILTER (WHERE key_reason IS NOT NULL) AS n_bad
  FROM {R.keyed("star_lists")} s WHERE selected GROUP BY ccd
) k ON k.ccd = c.ccd
"""

BUCKET_MEMBERS_SQL = f"""
SELECT ccd, bucket, count(*) AS n_keys, string_agg(key, ',' ORDER BY key) AS members
FROM {_GOOD} g GROUP BY ccd, bucket
"""

BUCKET_OCCUPANCY_SQL = f"""
SELECT CAST(c.ccd AS INTEGER) AS ccd, CAST(b.bucket AS INTEGER) AS bucket,
       coalesce(k.n_keys, 0) AS n_keys, coalesce(k.n_keys, 0) = 0 AS is_empty
FROM range(1, 5) c(ccd) CROSS JOIN range(0, 6) b(bucket)
LEFT JOIN (SELECT ccd, bucket, count(*) AS n_keys FROM {_GOOD} g GROUP BY ALL) k
  ON k.ccd = c.ccd AND k.bucket = b.bucket
"""

BUCKET_PATH_SQL = f"""
SELECT DISTINCT ccd, bucket, '/data/archive/ccd=' || ccd || '/bucket=' || bucket AS path FROM {_GOOD} g
"""

NUMBER_BUCKETS_SQL = f"""
SELECT ccd, bucket, CAST(row_number() OVER (ORDER BY ccd, bucket) AS INTEGER) AS seq
FROM (SELECT DISTINCT ccd, bucket FROM {_GOOD} g) c
"""

CHUNK_BUCKETS_SQL = f"SELECT key, ccd, star_no, bucket, chunk FROM {_CHUNKED} c"

CHUNK_SIZES_SQL = f"SELECT ccd, bucket, chunk, count(*) AS n_keys FROM {_CHUNKED} c GROUP BY ALL"

CHUNK_ROW_COUNTS_SQL = f"""
SELECT ccd, bucket, chunk, count(*) AS n_keys, CAST(sum(n_lines) AS BIGINT) AS n_records,
       CAST(max(n_lines) AS BIGINT) AS max_records
FROM {_CHUNKED} c GROUP BY ALL
"""

FLUSH_BATCHES_SQL = f"SELECT key, ccd, bucket, CAST(rnk // 4 AS INTEGER) AS batch FROM {_RANKED} r"
