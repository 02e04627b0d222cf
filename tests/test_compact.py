"""Compaction keeps its file bound even when staged files hold many row groups, and keeps every row."""

from __future__ import annotations

import collections

from starshelf import jobs
from starshelf.compare import bag_difference
from starshelf.plans.maintenance import compact_cells
from starshelf.sources.snapshot import read_archive


def files_per_cell(spark, path):
    files = read_archive(spark, path).select("ccd", "bucket", "_metadata.file_path").distinct().collect()
    return collections.Counter((r.ccd, r.bucket) for r in files)


def test_compact_bound_holds_with_split_files(spark, sf01, workdir):
    path = workdir + "/archive"
    rows = jobs.measurements_of(spark, sf01)
    rows.repartition(8).write.partitionBy("ccd", "bucket").parquet(path)
    before = [tuple(r) for r in read_archive(spark, path).collect()]
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    old_block = hadoop.get("parquet.block.size")
    # Small row groups make Spark split each staged file into several read tasks, as large files
    # are split on a cluster.
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    hadoop.setInt("parquet.block.size", 16384)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        compact_cells(spark, path, max_files=2)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
        if old_block is None:
            hadoop.unset("parquet.block.size")
        else:
            hadoop.set("parquet.block.size", old_block)
    counts = files_per_cell(spark, path)
    assert counts and max(counts.values()) <= 2
    after = [tuple(r) for r in read_archive(spark, path).collect()]
    assert bag_difference(after, before)[:2] == (0, 0)


def test_upsert_rewrites_cells_within_the_load_bound(spark, sf001, workdir):
    from starshelf.operators.planning import cell_key_counts
    from starshelf.plans.load import upsert_lists

    path = workdir + "/archive"
    jobs.measurements_of(spark, sf001).repartition(8).write.partitionBy("ccd", "bucket").parquet(path)
    lists = jobs.lists_of(spark, sf001)
    # Without coalescing, every shuffle partition writes its own files, as on a large input.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old_value = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        upsert_lists(spark, lists, path, jobs.STANDARD, rejects_path=workdir + "/rejects")
    finally:
        spark.conf.set(key, old_value)
    counts = files_per_cell(spark, path)
    params = jobs.STANDARD
    for r in cell_key_counts(lists, params).collect():
        bound = max(r.n_keys // params.chunk_keys, 1) * params.write_slices
        assert counts[(r.ccd, r.bucket)] <= bound, (r.ccd, r.bucket, counts[(r.ccd, r.bucket)], bound)
