"""Rejects tables and repeated loads, on small rows made up for the tests."""

from __future__ import annotations

import pytest

from starshelf.params import LoadParams
from starshelf.plans import load, maintenance, merge, resume
from starshelf.plans.storage import path_exists
from starshelf.sources.snapshot import read_archive

PARAMS = LoadParams(prefix="ref", num_ccds=4, num_buckets=6, chunk_keys=100, write_slices=2)


def record(star, image=5):
    return " ".join([star, "1", str(image), "1", *["1.5"] * 19, "7", "1736200000"])


LISTS = [
    ("ref_1_6", [record("ref_1_6"), "ref_1_6 1 x", None]),
    ("ref_1_bad", [record("ref_1_bad"), "junk"]),
    ("ref_2_", []),
    ("other_1_6", ["junk"]),
]
REJECTED = [
    ("ref_1_6", 1, 2, "bad_int", "ref_1_6 1 x", 1, 0),
    ("ref_1_6", 2, None, "null_line", None, 1, 0),
    ("ref_1_bad", 0, None, "bad_key", record("ref_1_bad"), 1, None),
    ("ref_1_bad", 1, None, "bad_key", "junk", 1, None),
    ("ref_2_", None, None, "bad_key", None, 2, None),
]


def rejects(spark, path):
    rows = spark.read.parquet(path).select("key", "pos", "bad_field", "reason", "line", "ccd", "bucket").collect()
    return sorted(map(tuple, rows), key=str)


def test_list_loads_reject_every_record_of_bad_keys(spark, workdir):
    lists = spark.createDataFrame(LISTS, "key string, lines array<string>")
    load.load_lists(lists, workdir + "/a", PARAMS, on_error="quarantine", rejects_path=workdir + "/r")
    assert rejects(spark, workdir + "/r") == sorted(REJECTED, key=str)
    assert read_archive(spark, workdir + "/a").count() == 1


def test_resumed_load_keeps_earlier_rejects(spark, workdir):
    lists = spark.createDataFrame(LISTS, "key string, lines array<string>")
    load.load_lists(lists, workdir + "/a", PARAMS, on_error="quarantine", rejects_path=workdir + "/r")
    for _ in range(2):
        resume.resume_load(spark, lists, workdir + "/a", workdir + "/s", PARAMS, rejects_path=workdir + "/r")
        assert rejects(spark, workdir + "/r") == sorted(REJECTED * 2, key=str)


def test_bare_loads_reject_records_of_bad_keys_with_their_text(spark, workdir):
    bare = spark.createDataFrame([("ref_1_x", ["1 2"]), ("ref_1_6", [record("ref_1_6").split(" ", 1)[1]])], "key string, lines array<string>")
    load.load_bare_lists(bare, workdir + "/a", PARAMS, rejects_path=workdir + "/r")
    assert rejects(spark, workdir + "/r") == [("ref_1_x", 0, None, "bad_key", "ref_1_x 1 2", 1, None)]
    assert read_archive(spark, workdir + "/a").count() == 1


def feed(spark, rows):
    return spark.createDataFrame(rows, "key string, pos int, line string, at string").selectExpr(
        "key", "pos", "line", "CAST(at AS timestamp) AS pushed_at"
    )


def test_feed_loads_resolve_positions_of_bad_keys_and_continue_from_the_mark(spark, workdir):
    first = [
        ("ref_1_bad", 0, "old", "2025-01-08 18:00:00"),
        ("ref_1_bad", 0, "new", "2025-01-08 18:01:00"),
        ("ref_1_6", 0, record("ref_1_6"), "2025-01-08 18:02:00"),
    ]
    later = [*first, ("ref_1_6", 1, record("ref_1_6", 6), "2025-01-08 18:03:00")]

    def run(rows):
        return load.load_feed_since(spark, feed(spark, rows), workdir + "/a", PARAMS, rejects_path=workdir + "/r", state_path=workdir + "/s")

    marks = [run(first), run(first), run(later), run(later)]
    assert [m.minute for m in marks] == [2, 2, 3, 3]
    assert rejects(spark, workdir + "/r") == [("ref_1_bad", 0, None, "bad_key", "new", 1, None)]
    assert sorted(r.imageid for r in read_archive(spark, workdir + "/a").collect()) == [5, 6]


@pytest.mark.parametrize("rewrite", [maintenance.dedupe_archive, maintenance.compact_cells])
def test_second_rewrite_touches_no_file(spark, workdir, rewrite):
    path = workdir + "/a"
    for _ in range(3):
        lists = spark.createDataFrame([LISTS[0], ("ref_1_7", [record("ref_1_7")])], "key string, lines array<string>")
        load.load_lists(lists, path, PARAMS, on_error="quarantine", rejects_path=None)
    files = lambda: {r[0] for r in read_archive(spark, path).select("_metadata.file_path").collect()}
    before = files()
    rewrite(spark, path)
    after = files()
    assert path_exists(spark, path) and not before & after
    assert read_archive(spark, path).count() == (2 if rewrite is maintenance.dedupe_archive else 6)
    rewrite(spark, path)
    assert files() == after


def test_repaired_records_leave_the_rejects(spark, workdir):
    """The damaged records are made up for the test."""
    broken = "\t" + record("ref_1_6", 9).replace(" ", "  ", 1) + "\r\n"
    lists = spark.createDataFrame([*LISTS[1:], ("ref_1_6", [*LISTS[0][1], broken, broken])], "key string, lines array<string>")
    load.load_lists(lists, workdir + "/a", PARAMS, on_error="quarantine", rejects_path=workdir + "/r")
    for added in (2, 0):
        assert merge.repair_rejects(spark, workdir + "/a", workdir + "/r").count() == added
        assert rejects(spark, workdir + "/r") == sorted(REJECTED, key=str)
        assert sorted(r.imageid for r in read_archive(spark, workdir + "/a").collect()) == [5, 9, 9]


def test_consolidating_again_changes_nothing(spark, workdir):
    lists = spark.createDataFrame(LISTS, "key string, lines array<string>")
    load.load_lists(lists, workdir + "/old", PARAMS, on_error="quarantine", rejects_path=None)
    pushed = feed(spark, [("ref_1_6", 0, record("ref_1_6", 8), None), ("ref_1_6", 1, record("ref_1_6"), None), ("ref_3_x", 0, "junk", None)])
    for _ in range(2):
        old = read_archive(spark, workdir + "/old")
        merge.consolidate_archive(spark, old, lists, lists.limit(0), pushed, workdir + "/new", PARAMS, rejects_path=workdir + "/r")
        assert sorted(r.imageid for r in read_archive(spark, workdir + "/new").collect()) == [5, 8]
        assert rejects(spark, workdir + "/r") == sorted([*REJECTED, ("ref_3_x", 0, None, "bad_key", "junk", 3, None)], key=str)
