"""A quarantine load that can stop at any point and be resumed, landing every valid row once.

State lives in a folder of tables under ``state_path`` (shared storage), each written once:

* ``plan``     every good key with its cell and chunk (the chunk plan of the load)
* ``before``   the data files each planned cell held before the load
* ``staged``   the parsed valid rows, partitioned by cell, with key, pos and chunk
* ``progress`` an append-only log: one row per finished preparation step, and one row per
               (cell, chunk) whose rows are in the archive

Preparation parses the snapshot once with full parallelism. Publishing appends the staged rows
of all unfinished cells in one write job and then logs a progress row for each of their chunks.
On restart, finished steps and cells are skipped. A cell that holds files which are neither in
``before`` nor logged as finished was partly written by the stopped run: it is rebuilt from its
``before`` files plus its staged rows, replacing the cell, so none of its rows land twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshelf.functions.keys import selected_keys
from starshelf.operators.common import bounded_broadcast
from starshelf.operators.elements import classify, parse_valid
from starshelf.operators.planning import chunk_buckets
from starshelf.params import LoadParams
from starshelf.plans.load import bad_key_elements, reject_rows, write_cells, write_rejects
from starshelf.plans.storage import path_exists, replace_partitions
from starshelf.schema import ARCHIVE_NAMES
from starshelf.sources.snapshot import read_archive

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("ccd", T.IntegerType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("chunk", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


class LoadState:
    """Paths of one resumable load's state tables."""

    def __init__(self, state_path: str) -> None:
        root = state_path.rstrip("/")
        self.path = root
        self.plan = root + "/plan"
        self.before = root + "/before"
        self.staged = root + "/staged"
        self.progress = root + "/progress"


def read_progress(spark: SparkSession, state: LoadState) -> DataFrame:
    if not path_exists(spark, state.progress):
        return spark.createDataFrame([], PROGRESS_SCHEMA)
    return spark.read.schema(PROGRESS_SCHEMA).parquet(state.progress)


def log_progress(rows: DataFrame, state: LoadState) -> None:
    """Append progress rows (step, ccd, bucket, chunk, n_rows)."""
    rows.select(
        F.col("step").cast("string"),
        F.col("ccd").cast("int"),
        F.col("bucket").cast("int"),
        F.col("chunk").cast("int"),
        F.col("n_rows").cast("bigint"),
        F.current_timestamp().alias("logged_at"),
    ).write.mode("append").parquet(state.progress)


def _log_step(spark: SparkSession, state: LoadState, step: str) -> None:
    log_progress(spark.createDataFrame([(step, None, None, None, None)], "step string, ccd int, bucket int, chunk int, n_rows bigint"), state)


def _steps_done(spark: SparkSession, state: LoadState) -> set[str]:
    progress = read_progress(spark, state)
    return {r["step"] for r in progress.where(F.col("ccd").isNull()).select("step").distinct().collect()}


def _with_file(archive: DataFrame) -> DataFrame:
    return archive.select("*", F.col("_metadata.file_path").alias("file_path"))


def prepare_load(
    spark: SparkSession, lists: DataFrame, archive_path: str, state_path: str, params: LoadParams, *, rejects_path: str
) -> None:
    """Write the plan, the before-listing, the staged rows and the rejects, each once."""
    params.validate()
    state = LoadState(state_path)
    done = _steps_done(spark, state)
    if "plan" not in done:
        chunk_buckets(lists, params).write.mode("overwrite").parquet(state.plan)
        _log_step(spark, state, "plan")
    plan = spark.read.parquet(state.plan)
    cells = plan.select("ccd", "bucket").distinct()
    if "before" not in done:
        if path_exists(spark, archive_path):
            files = _with_file(read_archive(spark, archive_path)).join(
                bounded_broadcast(cells, params.grid_cells), ["ccd", "bucket"], "left_semi"
            )
            listing = files.select("ccd", "bucket", "file_path").distinct()
        else:
            listing = spark.createDataFrame([], "ccd int, bucket int, file_path string")
        listing.write.mode("overwrite").parquet(state.before)
        _log_step(spark, state, "before")
    selected = selected_keys(lists.select("key", "lines"), params)
    good = selected.where(F.col("key_reason").isNull())
    classified = classify(good.select("key", "ccd", "bucket", F.posexplode("lines").alias("pos", "line")))
    if "staged" not in done:
        rows = parse_valid(classified, "key", "pos").join(plan.select("key", "chunk"), "key")
        rows.write.mode("overwrite").partitionBy("ccd", "bucket").parquet(state.staged)
        _log_step(spark, state, "staged")
    if "rejects" not in done:
        write_rejects(reject_rows(classified, bad_key_elements(selected)), rejects_path)
        _log_step(spark, state, "rejects")


def _cell_keys(plan: DataFrame) -> DataFrame:
    return plan.groupBy("ccd", "bucket").agg(F.count("*").alias("n_keys"))


def pending_cells(spark: SparkSession, state: LoadState) -> DataFrame:
    """Cells with staged rows in a chunk not yet logged as published (small: one row per cell)."""
    chunks = spark.read.parquet(state.staged).select("ccd", "bucket", "chunk").distinct()
    published = read_progress(spark, state).where(F.col("step") == "cell").select("ccd", "bucket", "chunk").distinct()
    return chunks.join(published, ["ccd", "bucket", "chunk"], "left_anti").select("ccd", "bucket").distinct()


def publish_cells(
    spark: SparkSession, archive_path: str, state_path: str, params: LoadParams, cells: DataFrame | None = None
) -> None:
    """Append the staged rows of the given (default: all pending) cells and log their chunks."""
    state = LoadState(state_path)
    plan = spark.read.parquet(state.plan)
    todo = pending_cells(spark, state) if cells is None else cells.select("ccd", "bucket")
    todo = bounded_broadcast(todo, params.grid_cells)
    staged = spark.read.parquet(state.staged).join(todo, ["ccd", "bucket"], "left_semi")
    write_cells(staged, _cell_keys(plan), archive_path, params)
    log_progress(staged.groupBy("ccd", "bucket", "chunk").agg(F.count("*").alias("n_rows")).withColumn("step", F.lit("cell")), state)


def _dirty_cells(spark: SparkSession, archive_path: str, state: LoadState, pending: DataFrame, params: LoadParams) -> list:
    if not path_exists(spark, archive_path):
        return []
    before = spark.read.parquet(state.before)
    current = _with_file(read_archive(spark, archive_path)).join(
        bounded_broadcast(pending, params.grid_cells), ["ccd", "bucket"], "left_semi"
    )
    strays = current.select("ccd", "bucket", "file_path").distinct().join(before, ["ccd", "bucket", "file_path"], "left_anti")
    return [(r["ccd"], r["bucket"]) for r in strays.select("ccd", "bucket").distinct().collect()]


def _repairs(spark: SparkSession, state: LoadState, step: str) -> int:
    return read_progress(spark, state).where(F.col("step") == step).count()


def _repair_path(spark: SparkSession, state: LoadState) -> str:
    return f"{state.path}/repair-{_repairs(spark, state, 'repair-done')}"


def _finish_repair(spark: SparkSession, archive_path: str, state: LoadState) -> None:
    """Swap in repaired cells that are complete but not logged as published.

    The copy stays with the load's state, so a stop during or right after the swap is followed by the same swap.
    """
    if _repairs(spark, state, "repair-ready") == _repairs(spark, state, "repair-done"):
        return
    repair = _repair_path(spark, state)
    replace_partitions(read_archive(spark, repair + "/cells"), archive_path, ["ccd", "bucket"], ARCHIVE_NAMES)
    log_progress(spark.read.parquet(repair + "/chunks"), state)
    _log_step(spark, state, "repair-done")


def resume_load(
    spark: SparkSession, lists: DataFrame, archive_path: str, state_path: str, params: LoadParams, *, rejects_path: str
) -> None:
    """Finish (or run from the start) a resumable quarantine load. Safe to call any number of times."""
    prepare_load(spark, lists, archive_path, state_path, params, rejects_path=rejects_path)
    state = LoadState(state_path)
    _finish_repair(spark, archive_path, state)
    pending = pending_cells(spark, state)
    pending_rows = pending.collect()
    if not pending_rows:
        return
    pending = spark.createDataFrame([(r["ccd"], r["bucket"]) for r in pending_rows], "ccd int, bucket int")
    dirty = _dirty_cells(spark, archive_path, state, pending, params)
    if dirty:
        dirty_df = spark.createDataFrame(dirty, "ccd int, bucket int")
        plan = spark.read.parquet(state.plan)
        before = spark.read.parquet(state.before)
        kept = (
            _with_file(read_archive(spark, archive_path))
            .join(bounded_broadcast(dirty_df, params.grid_cells), ["ccd", "bucket"], "left_semi")
            .join(before, ["ccd", "bucket", "file_path"], "left_semi")
            .select(*ARCHIVE_NAMES)
        )
        staged = spark.read.parquet(state.staged).join(dirty_df, ["ccd", "bucket"], "left_semi")
        repair = _repair_path(spark, state)
        kept.unionByName(staged.select(*ARCHIVE_NAMES)).write.mode("overwrite").partitionBy("ccd", "bucket").parquet(repair + "/cells")
        chunks = staged.groupBy("ccd", "bucket", "chunk").agg(F.count("*").alias("n_rows")).withColumn("step", F.lit("cell"))
        chunks.write.mode("overwrite").parquet(repair + "/chunks")
        _log_step(spark, state, "repair-ready")
        _finish_repair(spark, archive_path, state)
    clean = pending.join(spark.createDataFrame(dirty, "ccd int, bucket int"), ["ccd", "bucket"], "left_anti")
    if clean.limit(1).count():
        publish_cells(spark, archive_path, state_path, params, clean)
