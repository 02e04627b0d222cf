"""The individual steps of a load, each usable on its own and visible as a report.

A load runs these steps fused into one plan. Exposing them separately lets a user check what a
load would select, where it would place each star, and how it would read each record, without
writing anything. All steps are narrow projections or filters, except ``scan_lists``, which joins
the chunk plan to the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.functions.keys import good_keys, selected_keys
from starshelf.functions.records import record_columns, tokenize
from starshelf.operators.elements import classify, is_valid
from starshelf.operators.planning import chunk_buckets
from starshelf.params import LoadParams


def filter_ccd_range(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Keys a load selects, with their camera: prefix, a camera token valued 1..num_ccds, ``_``.

    Bad star tokens are still selected here; they are told apart by ``parse_star_key``.
    """
    return selected_keys(lists.select("key"), params).select("key", "ccd")


def parse_star_key(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Star number of every selected key; null, with a reason, when the star token is bad."""
    return selected_keys(lists.select("key"), params).select("key", "ccd", "star_no", F.col("key_reason").alias("reason"))


def assign_bucket(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Cell of every good selected key: its camera and bucket ``star_no mod num_buckets``."""
    return good_keys(lists.select("key"), params).select("key", "ccd", "star_no", "bucket")


def scan_lists(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Every element of the lists a load reads, tagged with the key's cell and write chunk.

    The chunk plan (one small row per key, computed from the key column alone) is joined to the
    lists by key before the lists are exploded, so each list moves through the shuffle once.
    """
    plan = chunk_buckets(lists, params).select("key", "ccd", "bucket", "chunk")
    return (
        lists.select("key", "lines")
        .join(plan, "key")
        .select("key", "ccd", "bucket", "chunk", F.posexplode("lines").alias("pos", "line"))
        .select("key", "ccd", "bucket", "chunk", F.col("pos").cast("int").alias("pos"), "line")
    )


def tokenize_records(lists: DataFrame) -> DataFrame:
    """How every element of every list splits into tokens: count, first and last token.

    A null element has no tokens (all three are null).
    """
    elements = lists.select("key", F.posexplode("lines").alias("pos", "line"))
    tokens = elements.select("key", "pos", F.explode(F.array(tokenize(F.col("line")))).alias("tokens"))
    return tokens.select(
        "key",
        F.col("pos").cast("int").alias("pos"),
        F.size("tokens").cast("int").alias("n_tokens"),
        F.get("tokens", 0).alias("first_token"),
        F.try_element_at("tokens", F.lit(-1)).alias("last_token"),
    )


def parse_records(lists: DataFrame) -> DataFrame:
    """The 25 typed fields of every valid element of every list, with its key and position."""
    elements = lists.select("key", F.posexplode("lines").alias("pos", "line"))
    valid = classify(elements).where(is_valid())
    return valid.select("key", F.col("pos").cast("int").alias("pos"), *record_columns(F.col("tokens")))


# Reference SQL (DuckDB, tables as views under their own names), standard parameters.

FILTER_CCD_RANGE_SQL = f"SELECT key, ccd FROM {R.keyed('star_lists')} k WHERE selected"

PARSE_STAR_KEY_SQL = f"SELECT key, ccd, star_no, key_reason AS reason FROM {R.keyed('star_lists')} k WHERE selected"

ASSIGN_BUCKET_SQL = f"SELECT key, ccd, star_no, bucket FROM {R.good_keyed('star_lists')} g"

SCAN_LISTS_SQL = f"""
SELECT e.key, c.ccd, c.bucket, c.chunk, e.pos, e.line
FROM {R.list_elements("star_lists")} e
JOIN (SELECT key, ccd, bucket, chunk FROM {R.chunked_keys("star_lists")} p) c ON c.key = e.key
"""

TOKENIZE_RECORDS_SQL = f"""
SELECT key, pos, CAST(len(toks) AS INTEGER) AS n_tokens, toks[1] AS first_token, toks[-1] AS last_token
FROM (SELECT key, pos, string_split(rtrim(line, ' '), ' ') AS toks FROM {R.list_elements("star_lists")} e) t
"""

PARSE_RECORDS_SQL = f"""
SELECT key, pos, {R.record_select()}
FROM {R.classified(R.list_elements("star_lists"))} c
WHERE line IS NOT NULL AND bad_field IS NULL
"""
