"""Free a store of the lists that a load has brought into the archive completely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.keys import good_keys
from starshelf.operators.elements import classify, parse_valid
from starshelf.params import LoadParams
from starshelf.schema import ARCHIVE_NAMES
from starshelf.workspace import staged


def archived_share(lists: DataFrame, archive: DataFrame, params: LoadParams) -> DataFrame:
    """How much of every list the archive lacks: ``key, n_lines, n_unsafe, purged``.

    An element is safe if the archive holds its row, equal in all columns. If a list holds a row several times, so must
    the archive, or else the rest is unsafe. So are invalid elements and all elements of lists that no load selects.
    Equal rows are counted before they meet, so neither a hot list nor a row that was loaded often lands in one task.
    """
    elements = good_keys(lists.select("key", "lines"), params).select("key", "ccd", "bucket", F.explode("lines").alias("line"))
    rows = parse_valid(classify(elements), F.col("key").alias("_key"))
    held = staged(rows.groupBy("_key", *ARCHIVE_NAMES).agg(F.count("*").alias("_held")), "held-rows")
    # Lists span few nights, so most of a grown archive is skipped by its files' statistics.
    span = held.agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    recent = archive.where(F.col("timestamp").between(F.lit(span["first"]), F.lit(span["last"])))
    archived = recent.groupBy(*ARCHIVE_NAMES).agg(F.count("*").alias("_archived"))
    safe = held.join(archived, ARCHIVE_NAMES).groupBy("_key").agg(F.sum(F.least("_held", "_archived")).alias("_safe"))
    sizes = lists.groupBy("key").agg(F.sum(F.coalesce(F.array_size("lines"), F.lit(0))).alias("n_lines"))
    unsafe = F.col("n_lines") - F.coalesce("_safe", F.lit(0))
    return sizes.join(safe, F.col("key") == F.col("_key"), "left").select("key", "n_lines", unsafe.alias("n_unsafe"), (unsafe == 0).alias("purged"))


def purge_store(lists: DataFrame, archive: DataFrame, remaining_path: str, params: LoadParams) -> DataFrame:
    """Write the store without the lists that are safe in the archive to ``remaining_path``, and report on every list.

    The whole check is finished and kept before anything is written. The store that ``lists`` reads is left as it is, so
    a stop at any time loses nothing; ``remaining_path`` must not exist yet.
    """
    params.validate()
    report = staged(archived_share(lists, archive, params), "purge-report")
    lists.join(report.where("purged").select("key"), "key", "left_anti").select(lists.columns).write.parquet(remaining_path)
    return report
