"""Archive rewrites on small made-up tables: replaced rows go, untouched rows stay, reruns change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starshelf.params import LoadParams
from starshelf.plans import resume
from starshelf.plans.load import upsert_lists
from starshelf.plans.maintenance import migrate_bare_archive
from starshelf.schema import ARCHIVE_NAMES, ARCHIVE_SCHEMA, RECORD_NAMES
from starshelf.sources.snapshot import read_archive

PARAMS = LoadParams(prefix="ref", num_ccds=4, num_buckets=6, chunk_keys=100, write_slices=2)


def record(star, image, ccd=1):
    return " ".join([star, str(ccd), str(image), "1", *["1.5"] * 19, "7", "1736200000"])


def lists(spark, rows):
    return spark.createDataFrame(rows, "key string, lines array<string>")


def archived(spark, path, rows):
    """Write (star_id, imageid, ccd, bucket) rows whose other fields do not matter."""
    made = spark.createDataFrame(rows, "star_id string, imageid int, ccd int, bucket int")
    fields = {f.name: f.dataType for f in ARCHIVE_SCHEMA.fields}
    full = made.select(*(F.col(c) if c in made.columns else F.lit(1).cast(fields[c]).alias(c) for c in ARCHIVE_NAMES))
    full.write.mode("append").partitionBy("ccd", "bucket").parquet(path)


def held(spark, path):
    return sorted((r.star_id, r.imageid, r.ccd, r.bucket) for r in read_archive(spark, path).collect())


def test_upsert_clears_a_cell_whose_only_row_moved(spark, workdir):
    archived(spark, workdir + "/a", [("ref_1_6", 5, 2, 3), ("ref_2_1", 5, 2, 1)])
    new = lists(spark, [("ref_1_6", [record("ref_1_6", 5)])])
    for _ in range(2):
        upsert_lists(spark, new, workdir + "/a", PARAMS, rejects_path=workdir + "/r")
        assert held(spark, workdir + "/a") == [("ref_1_6", 5, 1, 0), ("ref_2_1", 5, 2, 1)]


def test_resume_after_a_stop_right_after_the_swap(spark, workdir, monkeypatch):
    archive, state, rejects = (workdir + p for p in ("/a", "/s", "/r"))
    archived(spark, archive, [("old", i, 1, 0) for i in range(4)])
    new = lists(spark, [("ref_1_6", [record("ref_1_6", i) for i in range(5)])])
    resume.prepare_load(spark, new, archive, state, PARAMS, rejects_path=rejects)
    archived(spark, archive, [("ref_1_6", 0, 1, 0)])  # a load that stopped part way
    with monkeypatch.context() as patch:
        swap = resume.replace_partitions

        def stop_after_swap(*args):
            swap(*args)
            raise RuntimeError("stopped")

        patch.setattr(resume, "replace_partitions", stop_after_swap)
        with pytest.raises(RuntimeError):
            resume.resume_load(spark, new, archive, state, PARAMS, rejects_path=rejects)
    for _ in range(2):
        resume.resume_load(spark, new, archive, state, PARAMS, rejects_path=rejects)
        assert held(spark, archive) == sorted([("old", i, 1, 0) for i in range(4)] + [("ref_1_6", i, 1, 0) for i in range(5)])


def test_migration_ignores_stray_files_under_a_numeric_root(spark, workdir):
    archived(spark, workdir + "/made", [("ref_1_6", 5, 1, 0)])
    rows = read_archive(spark, workdir + "/made").select(*RECORD_NAMES)
    for folder in ("/2025/3/4", "/2025/5"):
        rows.write.parquet(workdir + folder)
    for _ in range(2):
        migrate_bare_archive(spark, workdir + "/2025", workdir + "/new")
        assert held(spark, workdir + "/new") == [("ref_1_6", 5, 3, 4)]
