"""Element-level work shared by every load: classify each list element and parse the valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions.records import bad_field, bad_reason, record_columns, tokenize
from starshelf.schema import ARCHIVE_NAMES


def classify(elements: DataFrame) -> DataFrame:
    """Add ``tokens``, ``bad_field`` and ``reason`` to rows carrying a ``line`` column.

    The tokeniser runs once per element: it is produced by a generator over a one-element array,
    which later projections and pushed-down filters reference instead of re-splitting the text.
    """
    tokenized = elements.select("*", F.explode(F.array(tokenize(F.col("line")))).alias("tokens"))
    with_bad = tokenized.select("*", bad_field(F.col("line"), F.col("tokens")).alias("bad_field"))
    return with_bad.select("*", bad_reason(F.col("line"), F.col("tokens"), F.col("bad_field")).alias("reason"))


def is_valid() -> F.Column:
    return F.col("line").isNotNull() & F.col("bad_field").isNull()


def parse_valid(classified: DataFrame, *keep: str) -> DataFrame:
    """The archive row (25 fields, then ccd and bucket from the key) of every valid element."""
    return classified.where(is_valid()).select(*record_columns(F.col("tokens")), "ccd", "bucket", *keep)


def archive_columns(df: DataFrame) -> DataFrame:
    return df.select(*ARCHIVE_NAMES)
