"""Auditing a finished load against the full camera-bucket grid.

``audited_load`` counts the rows of every archive cell before and after a quarantine load and
compares what each cell gained with what it was planned to receive. Counts per cell are tiny
(one row per cell), so they are the only thing collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshelf.functions import sql_rules as R
from starshelf.functions.keys import good_keys
from starshelf.operators.common import bounded_broadcast, grid
from starshelf.operators.elements import classify, is_valid
from starshelf.params import LoadParams
from starshelf.plans.load import load_lists
from starshelf.plans.storage import path_exists
from starshelf.sources.snapshot import read_archive

CELL_COUNT_SCHEMA = T.StructType(
    [T.StructField("ccd", T.IntegerType()), T.StructField("bucket", T.IntegerType()), T.StructField("n_rows", T.LongType())]
)


def cell_row_counts(spark: SparkSession, archive_path: str) -> DataFrame:
    """Rows per cell now, materialised as a small local table (one row per cell folder)."""
    if not path_exists(spark, archive_path):
        rows = []
    else:
        rows = read_archive(spark, archive_path).groupBy("ccd", "bucket").count().collect()
    return spark.createDataFrame([(r["ccd"], r["bucket"], r["count"]) for r in rows], CELL_COUNT_SCHEMA)


def planned_cells(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Per cell: good keys, valid elements (planned rows) and invalid elements (rejected rows)."""
    good = good_keys(lists.select("key", "lines"), params)
    keys = good.groupBy("ccd", "bucket").agg(F.count("*").alias("n_keys"))
    elements = classify(good.select("key", "ccd", "bucket", F.posexplode("lines").alias("pos", "line")))
    rows = elements.groupBy("ccd", "bucket").agg(
        F.count_if(is_valid()).alias("planned_rows"), F.count_if(~is_valid()).alias("rejected_rows")
    )
    return keys.join(rows, ["ccd", "bucket"], "full")


def audited_load(
    spark: SparkSession, lists: DataFrame, archive_path: str, params: LoadParams, *, rejects_path: str | None
) -> DataFrame:
    """Run a quarantine load and return the per-cell audit of the whole grid.

    Columns: ccd, bucket, n_keys, planned_rows, rejected_rows, written_rows. ``written_rows`` is
    the cell's row count after the load minus before it, which assumes a single writer.
    """
    before = cell_row_counts(spark, archive_path)
    plan = spark.createDataFrame(planned_cells(lists, params).collect(), planned_schema())
    load_lists(lists, archive_path, params, on_error="quarantine", rejects_path=rejects_path)
    after = cell_row_counts(spark, archive_path)
    cells = params.grid_cells
    audit = (
        grid(spark, params)
        .join(bounded_broadcast(plan, cells), ["ccd", "bucket"], "left")
        .join(bounded_broadcast(before.withColumnRenamed("n_rows", "before"), cells), ["ccd", "bucket"], "left")
        .join(bounded_broadcast(after.withColumnRenamed("n_rows", "after"), cells), ["ccd", "bucket"], "left")
    )
    zero = F.lit(0).cast("bigint")
    return audit.select(
        "ccd",
        "bucket",
        F.coalesce(F.col("n_keys").cast("bigint"), zero).alias("n_keys"),
        F.coalesce(F.col("planned_rows").cast("bigint"), zero).alias("planned_rows"),
        F.coalesce(F.col("rejected_rows").cast("bigint"), zero).alias("rejected_rows"),
        (F.coalesce("after", zero) - F.coalesce("before", zero)).cast("bigint").alias("written_rows"),
    )


def planned_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("ccd", T.IntegerType()),
            T.StructField("bucket", T.IntegerType()),
            T.StructField("n_keys", T.LongType()),
            T.StructField("planned_rows", T.LongType()),
            T.StructField("rejected_rows", T.LongType()),
        ]
    )


def _completion(audit: DataFrame, expected: int, *group: str) -> DataFrame:
    written = F.count_if(F.col("written_rows") > 0)
    agg = audit.groupBy(*group).agg(
        F.lit(expected).cast("bigint").alias("expected_buckets"),
        F.count_if(F.col("planned_rows") > 0).alias("planned_buckets"),
        written.alias("written_buckets"),
        (written >= expected).alias("grid_full"),
        F.bool_and(F.col("written_rows") == F.col("planned_rows")).alias("complete"),
    )
    return agg


def load_completion(audit: DataFrame, params: LoadParams) -> DataFrame:
    """One row: expected, planned and written cells; grid_full; complete (every cell got its rows)."""
    return _completion(audit, params.grid_cells)


def ccd_completion(audit: DataFrame, params: LoadParams) -> DataFrame:
    """The same check per camera, against its ``num_buckets`` cells."""
    return _completion(audit, params.num_buckets, "ccd").select(
        "ccd", "expected_buckets", "planned_buckets", "written_buckets", "grid_full", "complete"
    )


# Reference SQL (DuckDB, tables as views under their own names): what a correct quarantine load
# into an empty archive gives, where every cell gains exactly its planned rows.

CELL_AUDIT_SQL = f"""
WITH keys AS (SELECT ccd, bucket, count(*) AS n_keys FROM {R.good_keyed("star_lists")} g GROUP BY ALL),
rows AS (
  SELECT ccd, bucket,
    count(*) FILTER (WHERE line IS NOT NULL AND bad_field IS NULL) AS planned_rows,
    count(*) FILTER (WHERE line IS NULL OR bad_field IS NOT NULL) AS rejected_rows
  FROM {R.good_list_elements("star_lists")} e GROUP BY ALL
)
SELECT CAST(c.ccd AS INTEGER) AS ccd, CAST(b.bucket AS INTEGER) AS bucket,
  coalesce(k.n_keys, 0) AS n_keys, coalesce(r.planned_rows, 0) AS planned_rows,
  coalesce(r.rejected_rows, 0) AS rejected_rows, coalesce(r.planned_rows, 0) AS written_rows
FROM range(1, 5) c(ccd) CROSS JOIN range(0, 6) b(bucket)
LEFT JOIN keys k ON k.ccd = c.ccd AND k.bucket = b.bucket
LEFT JOIN rows r ON r.ccd = c.ccd AND r.bucket = b.bucket
"""

LOAD_COMPLETION_SQL = f"""
SELECT CAST(24 AS BIGINT) AS expected_buckets,
  count(*) FILTER (WHERE planned_rows > 0) AS planned_buckets,
  count(*) FILTER (WHERE written_rows > 0) AS written_buckets,
  count(*) FILTER (WHERE written_rows > 0) >= 24 AS grid_full,
  bool_and(written_rows = planned_rows) AS complete
FROM ({CELL_AUDIT_SQL}) a
"""

CCD_COMPLETION_SQL = f"""
SELECT ccd, CAST(6 AS BIGINT) AS expected_buckets,
  count(*) FILTER (WHERE planned_rows > 0) AS planned_buckets,
  count(*) FILTER (WHERE written_rows > 0) AS written_buckets,
  count(*) FILTER (WHERE written_rows > 0) >= 6 AS grid_full,
  bool_and(written_rows = planned_rows) AS complete
FROM ({CELL_AUDIT_SQL}) a GROUP BY ccd
"""
