"""Archive maintenance: remove exact repeats, compact small files, migrate an old folder layout,
and a report of each cell's data files that tells which cells need compacting.

Rewrites never read and overwrite the same files in one job. The new content is first written
to a staging folder under the shared work folder; then the cells are replaced from there with a
dynamic partition overwrite, which swaps a cell only after its new files are complete. A complete
staged copy is noted before the first cell is replaced. If a rewrite stops, the next one of the
same archive finishes it from that copy, so rows that move between cells are never lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.keys import INT_TOKEN_RE
from starshelf.operators.common import bounded_broadcast
from starshelf.plans.storage import forget_swap, note_swap, noted_swap, path_of, remove_own_folder, replace_partitions
from starshelf.schema import ARCHIVE_NAMES, RECORD_NAMES, RECORD_SCHEMA
from starshelf.sources.snapshot import read_archive
from starshelf.workspace import new_run_dir


def _swap(spark: SparkSession, archive_path: str, stage: str, touched: list[list[int]] | None) -> None:
    """Replace the archive's cells by a complete staged copy. It may be repeated after a stop."""
    cells = spark.createDataFrame(touched, "ccd int, bucket int") if touched else None
    replace_partitions(read_archive(spark, stage), archive_path, ["ccd", "bucket"], ARCHIVE_NAMES, cells)
    forget_swap(spark, archive_path)


def finish_rewrite(spark: SparkSession, archive_path: str) -> str | None:
    """Finish a rewrite of the archive that stopped between cells; returns which one it was, if any.

    Its staged copy stays in the shared work folder, as another run made it.
    """
    left = noted_swap(spark, archive_path)
    if left is None:
        return None
    _swap(spark, archive_path, left["stage"], left["details"])
    return left["name"]


def rewrite_archive(
    spark: SparkSession, content: DataFrame, archive_path: str, name: str, touched: list[list[int]] | None = None
) -> None:
    """Replace cells of the archive by ``content``; ``touched`` cells that it has no rows for end up empty."""
    stage = new_run_dir(spark, name)
    content.select(*ARCHIVE_NAMES).write.partitionBy("ccd", "bucket").parquet(stage)
    note_swap(spark, archive_path, name, stage, touched)
    _swap(spark, archive_path, stage, touched)
    # After a failed swap the staged copy may be the only whole one, so it goes only now.
    remove_own_folder(spark, stage)


def _rows_of_cells(archive: DataFrame, cells: DataFrame) -> DataFrame | None:
    """The rows of the given cells, a row each; None without cells. There are at most as many as cell folders."""
    found = [(r["ccd"], r["bucket"]) for r in cells.select("ccd", "bucket").distinct().collect()]
    if not found:
        return None
    chosen = archive.sparkSession.createDataFrame(found, "ccd int, bucket int")
    return archive.join(bounded_broadcast(chosen, len(found)), ["ccd", "bucket"], "left_semi")


def dedupe_archive(spark: SparkSession, archive_path: str) -> None:
    """Keep one row of each group of rows equal in all 27 columns (NaN equals NaN).

    Only cells in which two rows have the same hash are rewritten, so a second run writes nothing.
    ``dropDuplicates`` de-duplicates map-side before its shuffle, so a large group of copies
    collapses in the tasks that read it. Adaptive execution sizes the files of each cell.
    """
    finish_rewrite(spark, archive_path)
    archive = read_archive(spark, archive_path)
    hashes = archive.select("ccd", "bucket", F.xxhash64(*ARCHIVE_NAMES).alias("row_hash"))
    repeats = hashes.groupBy("ccd", "bucket", "row_hash").count().where("count > 1")
    rows = _rows_of_cells(archive, repeats)
    if rows is not None:
        content = rows.dropDuplicates(ARCHIVE_NAMES).hint("rebalance", "ccd", "bucket")
        rewrite_archive(spark, content.sortWithinPartitions("ccd", "bucket", "star_id"), archive_path, "dedupe")


def compact_cells(spark: SparkSession, archive_path: str, max_files: int = 2) -> None:
    """Rewrite every cell of more than ``max_files`` data files as at most so many, rows unchanged.

    Rows take their slots by their place in the old files, which is balanced even for many
    identical rows and the same when a task is retried. A second run writes nothing.
    """
    finish_rewrite(spark, archive_path)
    archive = read_archive(spark, archive_path)
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    placed = archive.select("*", F.pmod(place, F.lit(max_files)).alias("slot"))
    rows = _rows_of_cells(placed, cell_file_report(archive, max_files).where("needs_compaction"))
    if rows is not None:
        content = rows.repartition("ccd", "bucket", "slot").drop("slot")
        rewrite_archive(spark, content.sortWithinPartitions("ccd", "bucket", "star_id"), archive_path, "compact")


def rebucket_archive(spark: SparkSession, archive_path: str, old_buckets: int, new_buckets: int) -> None:
    """Spread an archive over ``new_buckets`` per camera, a multiple of the ``old_buckets`` it has.

    A row moves to its star number's new bucket if that number explains the old one. Otherwise
    another key placed the row, and it stays. The new content is complete before any cell is replaced,
    and a run after a stop finishes from it.
    """
    if new_buckets % old_buckets:
        raise ValueError("new_buckets must be a multiple of old_buckets")
    if finish_rewrite(spark, archive_path) == "rebucket":
        return
    archive = read_archive(spark, archive_path)
    token = F.get(F.split("star_id", "_"), F.lit(2))
    star = F.when(token.rlike(INT_TOKEN_RE), token.try_cast("int"))
    explained = (star >= 0) & (star % old_buckets == F.col("bucket"))
    moved = archive.withColumn("bucket", F.when(explained, star % new_buckets).otherwise(F.col("bucket")).cast("int"))
    touched = [[r["ccd"], r["bucket"]] for r in archive.select("ccd", "bucket").distinct().collect()]
    content = moved.hint("rebalance", "ccd", "bucket").sortWithinPartitions("ccd", "bucket", "star_id")
    rewrite_archive(spark, content, archive_path, "rebucket", touched)


def read_bare_archive(spark: SparkSession, root: str) -> DataFrame:
    """Read an archive stored as ``{root}/{ccd}/{bucket}/*.parquet`` with bare number folders.

    Only Parquet files exactly two folder levels below ``root``, both named by digits, are data;
    ``ccd`` and ``bucket`` are recovered from those folder names.
    """
    files = spark.read.schema(RECORD_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(root.rstrip("/") + "/*/*/")
    # Folders are counted from the root, whose own name may be a number too.
    levels = F.split(F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), "/")
    root_levels = len(path_of(spark, root).rstrip("/").split("/"))
    rows = files.select(*RECORD_NAMES, levels.alias("levels")).where(F.size("levels") == root_levels + 3)
    ccd, bucket = F.get("levels", F.lit(root_levels)), F.get("levels", F.lit(root_levels + 1))
    return rows.where(ccd.rlike("^[0-9]+$") & bucket.rlike("^[0-9]+$")).select(
        *RECORD_NAMES, ccd.try_cast("int").alias("ccd"), bucket.try_cast("int").alias("bucket")
    )


def migrate_bare_archive(spark: SparkSession, old_root: str, new_root: str) -> None:
    """Copy a bare-number archive into ``ccd=``/``bucket=`` partition folders; the old tree stays.

    Cells that the new archive already has are replaced, so a rerun changes nothing.
    """
    rows = read_bare_archive(spark, old_root).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    rows.partitionBy("ccd", "bucket").parquet(new_root)


def cell_file_report(archive: DataFrame, max_files: int = 2) -> DataFrame:
    """Data files, rows and bytes of every archive cell, and whether it holds more than ``max_files``.

    File path and size come from the scan's ``_metadata`` column, so no data column is read and
    the folders are never listed on the driver. Rows are first counted per file, a map-side
    partial count that leaves one row per file, then files are summed per cell. A file split over
    several read tasks is counted once, because its size is taken per file, not per split.
    """
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    meta = F.col("_metadata")
    per_file = archive.select(
        "ccd", "bucket", meta.getField("file_path").alias("file_path"), meta.getField("file_size").alias("file_size")
    ).groupBy("ccd", "bucket", "file_path", "file_size").agg(F.count("*").alias("rows"))
    return (
        per_file.groupBy("ccd", "bucket")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("rows").alias("n_rows"),
            F.sum("file_size").alias("total_bytes"),
            F.min("file_size").alias("min_file_bytes"),
            F.max("file_size").alias("max_file_bytes"),
        )
        .withColumn("needs_compaction", F.col("n_files") > F.lit(max_files))
    )
