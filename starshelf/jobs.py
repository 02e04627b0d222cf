"""Ready-to-run jobs over a folder of tables, one per report or load.

Each job takes a Spark session and the folder that holds the tables (``star_lists``,
``star_lines``, ``bare_lists``, ``measurements``, one Parquet file each) and returns a DataFrame.
Loads write into a fresh archive under the session's shared work folder and return the archive
read back. All jobs use the standard load parameters below unless told otherwise.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators import archive as archive_ops
from starshelf.operators import feed as feed_ops
from starshelf.operators import inspection, periods, planning, sky, steps, transients, variables
from starshelf.params import LoadParams
from starshelf.plans import audit, load, maintenance, merge, writes
from starshelf.plans.storage import path_exists
from starshelf.schema import ARCHIVE_NAMES, ARCHIVE_SCHEMA, RECORD_NAMES, RECORD_SCHEMA
from starshelf.sources.kvstore import snapshot_view
from starshelf.sources.snapshot import read_archive, read_feed, read_lists
from starshelf.streaming import alerts, feed_stream
from starshelf.workspace import new_run_dir

STANDARD = LoadParams(prefix="ref", num_ccds=4, num_buckets=6, chunk_keys=100, write_slices=2, flush_length=3)
ARCHIVE_ROOT_EXAMPLE = "/data/archive"
log = logging.getLogger(__name__)

FEED_SINCE_EXAMPLE = dt.datetime(2025, 1, 8, 18, 0, 0, tzinfo=dt.timezone.utc)


def table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def lists_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lists(spark, table(folder, "star_lists"))


def feed_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, table(folder, "star_lines"))


def bare_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lists(spark, table(folder, "bare_lists"))


def measurements_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_archive(spark, table(folder, "measurements"))


# Reports over the archive.


def archive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.archive_summary(measurements_of(spark, folder))


def example_star(archive: DataFrame) -> str | None:
    """A star id to look up: the smallest one with a leading zero in its star token, if any."""
    zeros = archive.where(F.col("star_id").rlike("^[^_]*_[^_]*_0[0-9]")).agg(F.min("star_id")).first()[0]
    return zeros if zeros is not None else archive.agg(F.min("star_id")).first()[0]


def star_history(spark: SparkSession, folder: str, star_id: str | None = None) -> DataFrame:
    archive = measurements_of(spark, folder)
    star = star_id if star_id is not None else example_star(archive)
    return archive_ops.star_history(archive, star if star is not None else "")


def archive_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.archive_duplicates(measurements_of(spark, folder))


def rows_per_image(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.rows_per_image(measurements_of(spark, folder))


def rows_per_night(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.rows_per_night(measurements_of(spark, folder))


def approx_distinct_stars(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.approx_distinct_stars(measurements_of(spark, folder))


def approx_list_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.approx_list_length_quantiles(lists_of(spark, folder), STANDARD)


def new_stars(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.new_stars(lists_of(spark, folder), measurements_of(spark, folder), STANDARD)


def find_variables(spark: SparkSession, folder: str) -> DataFrame:
    return variables.find_variables(measurements_of(spark, folder))


def find_periods(spark: SparkSession, folder: str) -> DataFrame:
    return periods.find_periods(measurements_of(spark, folder))


# Reports over the push feed.


def crossmatch_feed(spark: SparkSession, folder: str) -> DataFrame:
    return sky.crossmatch(sky.feed_directions(feed_of(spark, folder)), sky.known_stars(measurements_of(spark, folder)))


def find_new_sources(spark: SparkSession, folder: str) -> DataFrame:
    return transients.find_new_sources(feed_of(spark, folder), measurements_of(spark, folder))


def feed_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.feed_conflicts(feed_of(spark, folder))


def star_light_curves(spark: SparkSession, folder: str) -> DataFrame:
    return archive_ops.star_light_curves(measurements_of(spark, folder))


def late_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.late_records(feed_of(spark, folder), STANDARD)


def approx_push_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.approx_push_delay_quantiles(feed_of(spark, folder), STANDARD)


def top_keys_by_records(spark: SparkSession, folder: str) -> DataFrame:
    return feed_ops.top_keys_by_records(feed_of(spark, folder), 10)


def feed_to_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the lists from the feed, write them as a snapshot and return it read back."""
    path = new_run_dir(spark, "feed-lists") + "/snapshot"
    feed_ops.feed_to_lists(feed_of(spark, folder)).select("key", "lines").write.parquet(path)
    return snapshot_view(read_lists(spark, path))


# Planning a load.


def stars_per_ccd(spark: SparkSession, folder: str) -> DataFrame:
    return planning.stars_per_ccd(lists_of(spark, folder), STANDARD)


def bucket_members(spark: SparkSession, folder: str) -> DataFrame:
    return planning.bucket_members(lists_of(spark, folder), STANDARD)


def bucket_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return planning.bucket_occupancy(lists_of(spark, folder), STANDARD)


def bucket_path(spark: SparkSession, folder: str, root: str = ARCHIVE_ROOT_EXAMPLE) -> DataFrame:
    return planning.bucket_path(lists_of(spark, folder), STANDARD, root)


def number_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return planning.number_buckets(lists_of(spark, folder), STANDARD)


def chunk_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return planning.chunk_buckets(lists_of(spark, folder), STANDARD)


def chunk_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return planning.chunk_sizes(lists_of(spark, folder), STANDARD)


def chunk_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return planning.chunk_row_counts(lists_of(spark, folder), STANDARD)


def flush_batches(spark: SparkSession, folder: str) -> DataFrame:
    return planning.flush_batches(lists_of(spark, folder), STANDARD)


# Checks before a load.


def validate_records(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.validate_records(lists_of(spark, folder))


def bad_keys(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.bad_keys(lists_of(spark, folder), STANDARD)


def key_census(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.key_census(lists_of(spark, folder), STANDARD)


def key_record_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.key_record_mismatch(lists_of(spark, folder), STANDARD)


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.reject_summary(lists_of(spark, folder), STANDARD)


def same_star_keys(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.same_star_keys(lists_of(spark, folder), STANDARD)


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.repeated_records(lists_of(spark, folder))


def out_of_order_records(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.out_of_order_records(lists_of(spark, folder), STANDARD)


def scan_keys(spark: SparkSession, folder: str, literal_prefix: str = "ref_2_") -> DataFrame:
    return inspection.scan_keys(lists_of(spark, folder), literal_prefix)


def longest_list_key(lists: DataFrame) -> str | None:
    """The key with the longest list (ties: the smallest key)."""
    row = lists.select("key", F.size("lines").alias("n")).orderBy(F.col("n").desc(), F.col("key")).first()
    return None if row is None else row["key"]


def scan_single_list(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    lists = lists_of(spark, folder)
    k = key if key is not None else longest_list_key(lists)
    return inspection.scan_single_list(lists, k if k is not None else "")


def tag_with_key(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.tag_with_key(bare_of(spark, folder))


def union_star_lists(spark: SparkSession, folder: str) -> DataFrame:
    return inspection.union_star_lists(lists_of(spark, folder), feed_of(spark, folder), STANDARD)


# Steps of a load on their own.


def filter_ccd_range(spark: SparkSession, folder: str) -> DataFrame:
    return steps.filter_ccd_range(lists_of(spark, folder), STANDARD)


def parse_star_key(spark: SparkSession, folder: str) -> DataFrame:
    return steps.parse_star_key(lists_of(spark, folder), STANDARD)


def assign_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return steps.assign_bucket(lists_of(spark, folder), STANDARD)


def scan_lists(spark: SparkSession, folder: str) -> DataFrame:
    return steps.scan_lists(lists_of(spark, folder), STANDARD)


def tokenize_records(spark: SparkSession, folder: str) -> DataFrame:
    return steps.tokenize_records(lists_of(spark, folder))


def parse_records(spark: SparkSession, folder: str) -> DataFrame:
    return steps.parse_records(lists_of(spark, folder))


def append_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Append the snapshot's valid records to a plain directory twice; report rows per star.

    Appending never de-duplicates, so every star ends with twice its valid records.
    """
    path = new_run_dir(spark, "append") + "/records"
    rows = load.valid_list_rows(lists_of(spark, folder), STANDARD).select(*RECORD_NAMES)
    for _ in range(2):
        writes.append_parquet(rows, path)
    return writes.rows_per_star(spark.read.schema(RECORD_SCHEMA).parquet(path))


def write_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    return writes.write_partitioned(ingest_quarantine(spark, folder))


def limit_output_files(spark: SparkSession, folder: str) -> DataFrame:
    lists = lists_of(spark, folder)
    return writes.limit_output_files(ingest_quarantine(spark, folder), planning.cell_key_counts(lists, STANDARD), STANDARD)


def cell_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data files, rows and bytes per cell of a quarantine load, flagging cells above two files."""
    return maintenance.cell_file_report(ingest_quarantine(spark, folder), max_files=2)


# Loads.


def _run_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return run + "/archive", run + "/rejects"


def ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Strict load: any bad selected key or invalid record refuses the whole load.

    A refused load appends nothing, so the archive read back is then empty.
    """
    archive, _ = _run_paths(spark, "ingest")
    try:
        load.load_lists(lists_of(spark, folder), archive, STANDARD, on_error="raise")
    except load.InvalidLoadError as err:
        log.warning("%s", err)
    return read_archive_or_empty(spark, archive)


def read_archive_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back, or no rows with the archive schema when nothing was ever written."""
    if path_exists(spark, path):
        return read_archive(spark, path)
    return spark.createDataFrame([], ARCHIVE_SCHEMA)


def ingest_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    archive, rejects = _run_paths(spark, "ingest-quarantine")
    load.load_lists(lists_of(spark, folder), archive, STANDARD, on_error="quarantine", rejects_path=rejects)
    return read_archive(spark, archive)


def ingest_ccd(spark: SparkSession, folder: str, ccd: int = 2) -> DataFrame:
    archive, rejects = _run_paths(spark, "ingest-ccd")
    load.load_lists(lists_of(spark, folder), archive, STANDARD, on_error="quarantine", rejects_path=rejects, ccd=ccd)
    return read_archive(spark, archive)


def ingest_feed(spark: SparkSession, folder: str) -> DataFrame:
    archive, rejects = _run_paths(spark, "ingest-feed")
    load.load_feed(spark, feed_of(spark, folder), archive, STANDARD, rejects_path=rejects)
    return read_archive(spark, archive)


def ingest_feed_since(spark: SparkSession, folder: str, since: dt.datetime = FEED_SINCE_EXAMPLE) -> DataFrame:
    run = new_run_dir(spark, "ingest-feed-since")
    archive = run + "/archive"
    load.load_feed_since(
        spark, feed_of(spark, folder), archive, STANDARD, rejects_path=run + "/rejects", state_path=run + "/state", since=since
    )
    return read_archive(spark, archive)


def ingest_bare(spark: SparkSession, folder: str) -> DataFrame:
    archive, rejects = _run_paths(spark, "ingest-bare")
    load.load_bare_lists(bare_of(spark, folder), archive, STANDARD, rejects_path=rejects)
    return read_archive(spark, archive)


def consolidate_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the archive, the snapshot, the older store and the feed together in a new archive."""
    archive, rejects = _run_paths(spark, "consolidate-archive")
    stores = lists_of(spark, folder), bare_of(spark, folder), feed_of(spark, folder)
    merge.consolidate_archive(spark, measurements_of(spark, folder), *stores, archive, STANDARD, rejects_path=rejects)
    return read_archive(spark, archive)


def repair_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Load the snapshot, then repair what the load rejected; returns the rows the repair added."""
    archive, rejects = _run_paths(spark, "repair-rejects")
    load.load_lists(lists_of(spark, folder), archive, STANDARD, on_error="quarantine", rejects_path=rejects)
    return merge.repair_rejects(spark, archive, rejects).select(*ARCHIVE_NAMES)


# Audits of a quarantine load into an empty archive.


def _audit(spark: SparkSession, folder: str) -> DataFrame:
    archive, rejects = _run_paths(spark, "audited-load")
    return audit.audited_load(spark, lists_of(spark, folder), archive, STANDARD, rejects_path=rejects)


def load_completion(spark: SparkSession, folder: str) -> DataFrame:
    return audit.load_completion(_audit(spark, folder), STANDARD)


def ccd_completion(spark: SparkSession, folder: str) -> DataFrame:
    return audit.ccd_completion(_audit(spark, folder), STANDARD)


def cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    return _audit(spark, folder)


# Streams.


def stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the continuous feed load over the feed files present now and return the archive."""
    run = new_run_dir(spark, "stream-ingest")
    stream = feed_stream.feed_stream(spark, folder, "star_lines.parquet")
    query = feed_stream.stream_ingest(
        spark, stream, run + "/archive", run + "/state", run + "/rejects", run + "/checkpoint", STANDARD
    )
    query.awaitTermination()
    return read_archive_or_empty(spark, run + "/archive")


def flare_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the alert stream over the feed files present now and return its alerts."""
    run = new_run_dir(spark, "flare-alerts")
    stream = feed_stream.feed_stream(spark, folder, "star_lines.parquet")
    query = alerts.stream_alerts(spark, stream, measurements_of(spark, folder), run + "/alerts", run + "/state", run + "/checkpoint")
    query.awaitTermination()
    return alerts.read_alerts(spark, run + "/alerts")


def stream_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the windowed count stream over the feed files present now and return the counts."""
    run = new_run_dir(spark, "stream-counts")
    stream = feed_stream.feed_stream(spark, folder, "star_lines.parquet")
    query = feed_stream.stream_cell_counts(spark, stream, run + "/counts", run + "/state", run + "/checkpoint", STANDARD)
    query.awaitTermination()
    return feed_stream.read_cell_counts(spark, run + "/counts")
