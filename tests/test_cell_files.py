"""The cell file report agrees with a plain listing of the archive folders, before and after compaction."""

from __future__ import annotations

import os

from starshelf import jobs
from starshelf.compare import bag_difference
from starshelf.plans.maintenance import cell_file_report, compact_cells
from starshelf.plans.writes import WRITE_PARTITIONED_SQL
from starshelf.sources.snapshot import read_archive

COLUMNS = ["ccd", "bucket", "n_files", "n_rows", "total_bytes", "min_file_bytes", "max_file_bytes", "needs_compaction"]


def listed_cells(path):
    """(ccd, bucket) -> sizes of the data files found by walking the local archive folder."""
    root = path.removeprefix("file:")
    cells = {}
    for folder, _, names in os.walk(root):
        parts = dict(p.split("=", 1) for p in os.path.relpath(folder, root).split(os.sep) if "=" in p)
        if "ccd" not in parts or "bucket" not in parts:
            continue
        sizes = [os.path.getsize(os.path.join(folder, n)) for n in names if n.endswith(".parquet")]
        if sizes:
            cells[(int(parts["ccd"]), int(parts["bucket"]))] = sizes
    return cells


def check_against_listing(spark, path, max_files):
    report = cell_file_report(read_archive(spark, path), max_files=max_files)
    assert report.columns == COLUMNS
    got = {(r.ccd, r.bucket): r for r in report.collect()}
    listing = listed_cells(path)
    assert set(got) == set(listing)
    rows_per_cell = {(r.ccd, r.bucket): r[2] for r in read_archive(spark, path).groupBy("ccd", "bucket").count().collect()}
    for cell, sizes in listing.items():
        r = got[cell]
        assert (r.n_files, r.total_bytes, r.min_file_bytes, r.max_file_bytes) == (len(sizes), sum(sizes), min(sizes), max(sizes))
        assert r.n_rows == rows_per_cell[cell]
        assert r.needs_compaction == (len(sizes) > max_files)
    return got


def test_report_matches_listing_and_compaction_clears_it(spark, sf001, workdir):
    path = workdir + "/archive"
    jobs.measurements_of(spark, sf001).repartition(8).write.partitionBy("ccd", "bucket").parquet(path)
    before = check_against_listing(spark, path, max_files=2)
    assert any(r.needs_compaction for r in before.values())
    compact_cells(spark, path, max_files=2)
    after = check_against_listing(spark, path, max_files=2)
    assert not any(r.needs_compaction for r in after.values())
    assert {c: r.n_rows for c, r in after.items()} == {c: r.n_rows for c, r in before.items()}


def test_report_counts_a_split_file_once(spark, sf01, workdir):
    path = workdir + "/archive"
    jobs.measurements_of(spark, sf01).coalesce(1).write.partitionBy("ccd", "bucket").parquet(path)
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        check_against_listing(spark, path, max_files=1)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)


def test_job_rows_match_sql(spark, sf001, duck001):
    df = jobs.cell_file_report(spark, sf001)
    assert df.columns == COLUMNS
    got = [(r.ccd, r.bucket, r.n_rows) for r in df.collect()]
    want = duck001.execute(f"SELECT ccd, bucket, n_rows FROM ({WRITE_PARTITIONED_SQL})").fetchall()
    assert bag_difference(got, want)[:2] == (0, 0)
