"""Record rules on made-up elements, and the all-or-nothing strict load."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starshelf.operators.elements import classify, is_valid, parse_valid
from starshelf.params import LoadParams
from starshelf.plans.load import InvalidLoadError, load_lists
from starshelf.plans.storage import path_exists
from starshelf.schema import LISTS_SCHEMA
from starshelf.sources.snapshot import read_archive

# A made-up valid record: star id, three ints, nineteen decimals, two ints.
INTS_HEAD = ["1", "100", "3"]
DOUBLES = ["10.5", "-20.25", "15.2", "100.0", "200.0", "0.01", "0.02", "0.1", "0.2", "0.3",
           "1000.0", "10.0", "15.1", "0", "50.0", "3.0", "0.05", "0.1", "0.9"]
INTS_TAIL = ["42", "1700000000"]


def record(star="ref_1_7", head=None, doubles=None, tail=None):
    return " ".join([star, *(head or INTS_HEAD), *(doubles or DOUBLES), *(tail or INTS_TAIL)])


def with_double(i, token):
    doubles = list(DOUBLES)
    doubles[i] = token
    return record(doubles=doubles)


CASES = [
    ("plain", record(), None, None),
    ("trailing spaces", record() + "   ", None, None),
    ("extra tokens ignored", record() + " x y z", None, None),
    ("signed int", record(head=["+1", "-100", "3"]), None, None),
    ("NaN and Infinity", with_double(0, "NaN"), None, None),
    ("signed Infinity", with_double(1, "-Infinity"), None, None),
    ("exponent and suffixes", record(doubles=["1e5", "2.5d", "3f", ".5", "-7.", "+1E-3"] + DOUBLES[6:]), None, None),
    ("one token short", " ".join(record().split(" ")[:24]), 24, "missing"),
    ("double space", record().replace(" 100 ", "  100 ", 1), 2, "bad_int"),
    ("lower-case inf", with_double(2, "inf"), 6, "bad_double"),
    ("lower-case nan", with_double(3, "nan"), 7, "bad_double"),
    ("int with newline", record(head=["1", "7\n", "3"]), 2, "bad_int"),
    ("int over 32 bits", record(tail=["2147483648", "1"]), 23, "bad_int"),
    ("non-ASCII digits", record(head=["٣", "100", "3"]), 1, "bad_int"),
    ("decimal in an int field", record(head=["1.0", "100", "3"]), 1, "bad_int"),
    ("lowest bad field wins", record(head=["x", "y", "3"], tail=["z", "1"]), 1, "bad_int"),
    ("empty line", "", 1, "missing"),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [(name, line) for name, line, _, _ in CASES]
    df = classify(spark.createDataFrame(rows, "name string, line string"))
    return {r.name: r for r in df.select("name", "bad_field", "reason").collect()}


@pytest.mark.parametrize("name,line,field,reason", CASES, ids=[c[0] for c in CASES])
def test_record_rules(classified, name, line, field, reason):
    got = classified[name]
    assert (got.bad_field, got.reason) == (field, reason)


def test_parsed_values_keep_nan_and_infinity(spark):
    line = record(doubles=["NaN", "-Infinity", "2.5d"] + DOUBLES[3:])
    df = classify(spark.createDataFrame([("ref_1_7", 0, line, 1, 1)], "key string, pos int, line string, ccd int, bucket int"))
    row = parse_valid(df.where(is_valid())).collect()[0]
    assert math.isnan(row.ra) and row.dec == float("-inf") and row.mag == 2.5
    assert (row.star_id, row.ccd_num, row.timestamp, row.ccd, row.bucket) == ("ref_1_7", 1, 1700000000, 1, 1)


PARAMS = LoadParams(prefix="ref", num_ccds=2, num_buckets=3, chunk_keys=2, write_slices=1)


def lists_frame(spark, lists):
    return spark.createDataFrame(list(lists.items()), LISTS_SCHEMA)


def test_strict_load_writes_every_element(spark, workdir):
    lists = {
        "ref_1_7": [record("ref_1_7"), record("ref_1_7")],
        "ref_2_9": [record("ref_2_9")],
        "ref_1_007": [record("ref_1_007")],
        "ref_3_1": ["not loaded: camera 3 is outside 1..2"],
        "other_1_1": ["not loaded: other prefix"],
    }
    path = workdir + "/archive"
    load_lists(lists_frame(spark, lists), path, PARAMS, on_error="raise")
    got = sorted((r.star_id, r.ccd, r.bucket) for r in read_archive(spark, path).collect())
    # Star 7 and 007 both land in bucket 7 mod 3 = 1; repeats are kept.
    assert got == [("ref_1_007", 1, 1), ("ref_1_7", 1, 1), ("ref_1_7", 1, 1), ("ref_2_9", 2, 0)]


@pytest.mark.parametrize(
    "bad",
    [{"ref_1_-5": [record("ref_1_-5")]}, {"ref_2_9": [record("ref_2_9"), with_double(0, "inf")]}],
    ids=["bad key", "invalid record"],
)
def test_strict_load_refuses_and_writes_nothing(spark, workdir, bad):
    lists = {"ref_1_7": [record("ref_1_7")], **bad}
    path = workdir + "/archive"
    with pytest.raises(InvalidLoadError):
        load_lists(lists_frame(spark, lists), path, PARAMS, on_error="raise")
    assert not path_exists(spark, path) or read_archive(spark, path).count() == 0


def test_rerun_doubles_rows(spark, workdir):
    path = workdir + "/archive"
    frame = lists_frame(spark, {"ref_1_4": [record("ref_1_4")]})
    load_lists(frame, path, PARAMS, on_error="raise")
    load_lists(frame, path, PARAMS, on_error="raise")
    assert read_archive(spark, path).where(F.col("star_id") == "ref_1_4").count() == 2
