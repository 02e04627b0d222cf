"""Key rules: selection by prefix and camera token, star numbers, buckets and bad-key reasons."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starshelf.functions.keys import with_key_parts
from starshelf.params import LoadParams

P = LoadParams(prefix="ref", num_ccds=3, num_buckets=6)

CASES = [
    ("ref_1_7", (True, 1, 7, 1, None)),
    ("ref_3_0", (True, 3, 0, 0, None)),
    ("ref_1_007", (True, 1, 7, 1, None)),
    ("ref_1_+7", (True, 1, 7, 1, None)),
    ("ref_1_-0", (True, 1, 0, 0, None)),
    ("ref_1_7_x", (True, 1, 7, 1, None)),
    ("ref_2_2147483647", (True, 2, 2147483647, 1, None)),
    ("ref_0_7", (False, None, None, None, None)),
    ("ref_4_7", (False, None, None, None, None)),
    ("ref_10_3", (False, None, None, None, None)),
    ("ref_01_5", (False, None, None, None, None)),
    ("ref_1", (False, None, None, None, None)),
    ("tmp_1_7", (False, None, None, None, None)),
    ("refX1Y5", (False, None, None, None, None)),
    ("REF_1_7", (False, None, None, None, None)),
    ("ref_99999999999_7", (False, None, None, None, None)),
    ("ref_1_", (True, 1, None, None, "no_star")),
    ("ref_1__7", (True, 1, None, None, "no_star")),
    ("ref_1_abc", (True, 1, None, None, "not_a_number")),
    ("ref_1_7 ", (True, 1, None, None, "not_a_number")),
    ("ref_1_٩٩", (True, 1, None, None, "not_a_number")),
    ("ref_1_7\n", (True, 1, None, None, "not_a_number")),
    ("ref_1_-", (True, 1, None, None, "not_a_number")),
    ("ref_1_2147483648", (True, 1, None, None, "overflow")),
    ("ref_1_+99999999999999999999", (True, 1, None, None, "overflow")),
    ("ref_1_-5", (True, 1, None, None, "negative")),
    ("ref_1_-6", (True, 1, None, None, "negative")),
    ("ref_1_-99999999999", (True, 1, None, None, "negative")),
]


@pytest.fixture(scope="module")
def placed(spark):
    df = spark.createDataFrame([(k,) for k, _ in CASES], "key string")
    rows = with_key_parts(df, P).collect()
    return {r["key"]: (r["selected"], r["ccd"], r["star_no"], r["bucket"], r["key_reason"]) for r in rows}


@pytest.mark.parametrize("key,expected", CASES)
def test_key_placement(placed, key, expected):
    assert placed[key] == expected


def test_like_wildcard_is_not_used(spark):
    df = spark.createDataFrame([("refX1Y5",), ("ref_1_5",)], "key string")
    selected = with_key_parts(df, P).where("selected").select("key").collect()
    assert [r["key"] for r in selected] == ["ref_1_5"]


def test_prefix_with_regex_characters_is_literal(spark):
    params = LoadParams(prefix="a.b", num_ccds=2, num_buckets=3)
    df = spark.createDataFrame([("a.b_1_4",), ("aXb_1_4",)], "key string")
    got = {r["key"]: r["selected"] for r in with_key_parts(df, params).select("key", F.col("selected")).collect()}
    assert got == {"a.b_1_4": True, "aXb_1_4": False}


@pytest.mark.parametrize(
    "kwargs",
    [
        {"prefix": "a_b"},
        {"prefix": ""},
        {"num_ccds": 0},
        {"num_buckets": 0},
        {"chunk_keys": 0},
        {"write_slices": 0},
        {"flush_length": -1},
        {"num_buckets": True},
    ],
)
def test_parameters_are_checked(kwargs):
    with pytest.raises(ValueError):
        LoadParams(**kwargs)
