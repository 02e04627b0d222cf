"""Write steps on their own: a plain append, and reports on what a partitioned load wrote.

``append_parquet`` appends parsed rows to one directory with no de-duplication, so appending the
same rows twice stores them twice. The reports read an archive back: rows and distinct stars per
cell, and whether each cell stayed within the load's data-file bound, counted from the files the
rows were read from (``_metadata.file_path``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.operators.common import bounded_broadcast
from starshelf.params import LoadParams


def append_parquet(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the Parquet directory ``path``.

    Every task writes what it parsed, without a shuffle, so writers grow with the input.
    """
    rows.write.mode("append").parquet(path)


def rows_per_star(appended: DataFrame) -> DataFrame:
    """Stored rows per star id of a plain appended directory."""
    return appended.groupBy("star_id").agg(F.count("*").alias("n_rows"))


def write_partitioned(archive: DataFrame) -> DataFrame:
    """Distinct stars and rows in every cell an archive holds."""
    return archive.groupBy("ccd", "bucket").agg(F.count_distinct("star_id").alias("n_stars"), F.count("*").alias("n_rows"))


def limit_output_files(archive: DataFrame, cell_keys: DataFrame, params: LoadParams) -> DataFrame:
    """Rows and data files of every cell one load filled, against that load's file bound.

    ``cell_keys`` holds the good-key count ``n_keys`` of each loaded cell; a cell of n keys has
    k = max(n div chunk_keys, 1) chunks and may receive at most ``k * write_slices`` files.
    """
    per_cell = archive.select("ccd", "bucket", F.col("_metadata.file_path").alias("file_path")).groupBy("ccd", "bucket").agg(
        F.count("*").alias("n_rows"), F.count_distinct("file_path").alias("n_files")
    )
    if params.chunk_keys is None:
        chunks = F.lit(1)
    else:
        chunks = F.greatest(F.floor(F.col("n_keys") / F.lit(params.chunk_keys)), F.lit(1))
    bound = (chunks * F.lit(params.write_slices)).cast("bigint")
    return (
        per_cell.join(bounded_broadcast(cell_keys, params.grid_cells), ["ccd", "bucket"])
        .select("ccd", "bucket", "n_rows", "n_files", bound.alias("max_files"))
        .withColumn("within_limit", F.col("n_files") <= F.col("max_files"))
    )


# Reference SQL (DuckDB, tables as views under their own names), standard parameters. The
# file count of ``limit_output_files`` depends on how Spark splits the work, so its SQL states the
# other columns only; the tests hold those against the report.

_LOADED = R.valid_rows(R.good_list_elements("star_lists"))

APPEND_PARQUET_SQL = f"SELECT star_id, 2 * count(*) AS n_rows FROM {_LOADED} v GROUP BY star_id"

WRITE_PARTITIONED_SQL = f"""
SELECT ccd, bucket, count(DISTINCT star_id) AS n_stars, count(*) AS n_rows FROM {_LOADED} v GROUP BY ccd, bucket
"""

LIMIT_OUTPUT_FILES_ROWS_SQL = f"""
SELECT v.ccd, v.bucket, count(*) AS n_rows, CAST(2 * greatest(k.n_keys // 100, 1) AS BIGINT) AS max_files
FROM {_LOADED} v
JOIN (SELECT ccd, bucket, count(*) AS n_keys FROM {R.good_keyed("star_lists")} g GROUP BY ALL) k
  ON k.ccd = v.ccd AND k.bucket = v.bucket
GROUP BY v.ccd, v.bucket, k.n_keys
"""
