"""Key rules: which keys a load selects, and where it places each selected star.

A key is selected when it is exactly ``{prefix}_``, then a camera token ``[1-9][0-9]*`` whose value
is 1..num_ccds, then ``_``. The camera is matched as text, so ``ref_01_5`` and ``ref_10_3`` are not
camera 1. The star token runs from there to the next ``_`` or the end of the key; later tokens
are ignored, so ``ref_1_7_x`` and ``ref_1_007`` are both star 7 (but remain separate keys).

A selected key is bad unless its star token is ASCII ``[+-]?[0-9]+`` valued 0..2147483647. Bad
keys carry a reason: ``no_star`` (empty token), ``negative``, ``overflow`` or ``not_a_number``.
The bucket is ``star_no mod num_buckets``. Placement always comes from the key, never from the
record's own star id or camera field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.params import LoadParams

# A decimal integer token made of ASCII digits only; \z anchors at the very end, so "7\n" fails.
INT_TOKEN_RE = r"^[+-]?[0-9]+\z"


def _java_literal(text: str) -> str:
    """Escape every non-alphanumeric character so the text is matched literally by Java regex."""
    return "".join(ch if ch.isascii() and ch.isalnum() else "\\" + ch for ch in text)


def selection_pattern(prefix: str) -> str:
    """Regex with groups (camera token, star token) for keys under ``prefix``."""
    return "^" + _java_literal(prefix) + "_([1-9][0-9]*)_([^_]*)"


def key_parts(key: Column, params: LoadParams) -> dict[str, Column]:
    """Expressions that place a key: selected, ccd, star_token, star_no, bucket, key_reason.

    ``star_no`` and ``bucket`` are null for bad keys; ``key_reason`` is null for good ones.
    Non-selected keys get ``selected = false`` and nulls elsewhere.
    """
    pattern = selection_pattern(params.prefix)
    matched = key.rlike(pattern)
    cam_token = F.regexp_extract(key, pattern, 1)
    cam = cam_token.try_cast("int")
    selected = F.coalesce(matched & cam.between(1, params.num_ccds), F.lit(False))
    token = F.when(selected, F.regexp_extract(key, pattern, 2))
    value = token.try_cast("int")
    good = token.rlike(INT_TOKEN_RE) & value.isNotNull() & (value >= 0)
    star_no = F.when(selected & good, value)
    reason = (
        F.when(~selected, F.lit(None).cast("string"))
        .when(good, F.lit(None).cast("string"))
        .when(token == "", F.lit("no_star"))
        .when(token.rlike(r"^-[0-9]+\z") & token.rlike(r"^-0*[1-9]"), F.lit("negative"))
        .when(token.rlike(r"^\+?[0-9]+\z"), F.lit("overflow"))
        .otherwise(F.lit("not_a_number"))
    )
    return {
        "selected": selected,
        "ccd": F.when(selected, cam),
        "star_token": token,
        "star_no": star_no,
        "bucket": F.pmod(star_no, F.lit(params.num_buckets)).cast("int"),
        "key_reason": reason,
    }


def with_key_parts(df: DataFrame, params: LoadParams, key: str = "key") -> DataFrame:
    """Add selected, ccd, star_no, bucket and key_reason columns computed from ``key``."""
    parts = key_parts(F.col(key), params)
    return df.select(
        "*",
        parts["selected"].alias("selected"),
        parts["ccd"].alias("ccd"),
        parts["star_no"].alias("star_no"),
        parts["bucket"].alias("bucket"),
        parts["key_reason"].alias("key_reason"),
    )


def selected_keys(df: DataFrame, params: LoadParams, key: str = "key") -> DataFrame:
    """Rows whose key a load selects, good and bad, with their placement columns."""
    pattern = selection_pattern(params.prefix)
    # The anchored prefix test is cheap and lets Parquet skip row groups by min/max statistics.
    prefilter = F.col(key).startswith(params.prefix + "_")
    return with_key_parts(df.where(prefilter & F.col(key).rlike(pattern)), params, key).where("selected")


def good_keys(df: DataFrame, params: LoadParams, key: str = "key") -> DataFrame:
    """Rows of selected keys whose star token is a valid star number."""
    return selected_keys(df, params, key).where(F.col("key_reason").isNull())
