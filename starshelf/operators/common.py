"""Small shared helpers: size-checked broadcasts and the camera-bucket grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.params import LoadParams

# Largest row count we broadcast on the strength of a bound known before running.
BROADCAST_ROW_BOUND = 1_000_000


def bounded_broadcast(df: DataFrame, row_bound: int) -> DataFrame:
    """Broadcast ``df`` only when its row count is provably at most ``BROADCAST_ROW_BOUND``.

    ``row_bound`` is a bound that follows from parameters (for example the number of grid cells),
    not a measured size. Beyond it the join falls back to Spark's own choice (sort-merge).
    """
    return F.broadcast(df) if row_bound <= BROADCAST_ROW_BOUND else df


def grid(spark: SparkSession, params: LoadParams) -> DataFrame:
    """Every (ccd, bucket) cell of the load grid: cameras 1..C times buckets 0..B-1."""
    ccds = spark.range(1, params.num_ccds + 1).select(F.col("id").cast("int").alias("ccd"))
    buckets = spark.range(0, params.num_buckets).select(F.col("id").cast("int").alias("bucket"))
    return ccds.crossJoin(buckets)


def ccd_list(spark: SparkSession, params: LoadParams) -> DataFrame:
    return spark.range(1, params.num_ccds + 1).select(F.col("id").cast("int").alias("ccd"))
