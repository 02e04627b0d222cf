"""Readers for the store's table forms and the archive, always with a fixed schema.

Schemas are never inferred: a fixed schema keeps column pruning and filter pushdown available to
Catalyst and lets an empty archive (a folder with only ``_SUCCESS``) read as zero rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.schema import ARCHIVE_SCHEMA, FEED_SCHEMA, LISTS_SCHEMA


def read_lists(spark: SparkSession, path: str) -> DataFrame:
    """A store snapshot: ``key STRING, lines ARRAY<STRING>``, one row per key."""
    return spark.read.schema(LISTS_SCHEMA).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The long-form push feed: ``key, pos, line, pushed_at``."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive: 25 record fields plus ``ccd`` and ``bucket`` (partition folders or columns)."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path)


def explode_lists(lists: DataFrame, *keep: str) -> DataFrame:
    """Long form of a snapshot: one row per element with its 0-based list position.

    ``posexplode`` is a narrow generator: no shuffle, and later per-element expressions stay in
    the same codegen stage.
    """
    return lists.select("key", *keep, F.posexplode("lines").alias("pos", "line"))
