"""Shared helpers of the corpus operators: table access, staging and ASCII word splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starshelf.workspace import staged

# Upper-case ASCII becomes lower case; digits, letters and all non-ASCII bytes stay; the rest is a blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split() if text else []


__all__ = ["WORD_BYTES", "plain_words", "staged", "table"]
