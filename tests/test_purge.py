"""Purging a small made-up store after loads that brought some of its lists into the archive."""

from __future__ import annotations

from starshelf.params import LoadParams
from starshelf.plans.load import valid_list_rows
from starshelf.plans.purge import purge_store
from starshelf.schema import ARCHIVE_NAMES, LISTS_SCHEMA

PARAMS = LoadParams(prefix="ref", num_ccds=4, num_buckets=6, chunk_keys=100, write_slices=2)


def record(key, image, mag="12.5"):
    return " ".join([key, "1", str(image), "3", "1.0", "2.0", mag, *["0.5"] * 16, "7", str(1_700_000_000 + image)])


def test_only_lists_that_are_archived_whole_go(spark, workdir):
    whole, part, twice, bad = "ref_1_1", "ref_1_2", "ref_1_3", "ref_2_4"
    archived = [(whole, [record(whole, 1), record(whole, 2, "NaN")]), (part, [record(part, 1)]), (twice, [record(twice, 1)]), (bad, [record(bad, 1)])]
    store = [
        archived[0],
        (part, [record(part, 1), record(part, 2)]),
        (twice, [record(twice, 1), record(twice, 1)]),
        (bad, [record(bad, 1), "cut off", None]),
        ("tmp_1_1", [record(whole, 1)]),
        ("ref_1_9", []),
    ]
    lists = spark.createDataFrame(store, LISTS_SCHEMA)
    archive = valid_list_rows(spark.createDataFrame(archived, LISTS_SCHEMA), PARAMS).select(*ARCHIVE_NAMES)
    report = purge_store(lists, archive, workdir, PARAMS).collect()
    assert {r.key: (r.n_lines, r.n_unsafe, r.purged) for r in report} == {
        whole: (2, 0, True), part: (2, 1, False), twice: (2, 1, False), bad: (3, 2, False), "tmp_1_1": (1, 1, False), "ref_1_9": (0, 0, True)
    }
    assert {r.key: r.lines for r in spark.read.parquet(workdir).collect()} == dict(store[1:5])


def test_nothing_goes_without_an_archive(spark, workdir):
    lists = spark.createDataFrame([("ref_1_1", [record("ref_1_1", 1)])], LISTS_SCHEMA)
    archive = valid_list_rows(lists, PARAMS).select(*ARCHIVE_NAMES).limit(0)
    assert [r.purged for r in purge_store(lists, archive, workdir + "/a", PARAMS).collect()] == [False]
    assert purge_store(lists.limit(0), archive, workdir + "/b", PARAMS).count() == 0
    assert spark.read.parquet(workdir + "/a").count() == 1
