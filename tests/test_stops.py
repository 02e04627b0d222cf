"""Jobs that are stopped after any of their writes and then run again end like ones that never stopped."""

from __future__ import annotations

import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from starshelf.params import LoadParams
from starshelf.plans import storage
from starshelf.plans.follow import follow_store
from starshelf.plans.maintenance import rebucket_archive
from starshelf.schema import ARCHIVE_NAMES, ARCHIVE_SCHEMA
from starshelf.sources.snapshot import read_archive

PARAMS = LoadParams(prefix="ref", num_ccds=4, num_buckets=6, chunk_keys=100, write_slices=2)


# Spark's Python workers rebuild the client below from its pickled code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Stop(Exception):
    pass


class Growing:
    """A made-up store: list i holds so many elements at a time, every fifth of them invalid."""

    def __init__(self, options):
        self.pushed = int(options["pushed"])

    def scan_keys(self):
        return [f"ref_1_{i}" for i in range(8)] + ["ref_1_bad", "other"]

    def list_length(self, key):
        return self.pushed if key != "ref_1_3" else 2

    def read_range(self, key, start, end):
        return ["junk" if i % 5 == 4 else " ".join([key, "1", str(i // 2), "1", *["1.5"] * 19, "7", "1736200000"]) for i in range(start, end)]


def growing(options):
    return Growing(options)


def stopped_everywhere(monkeypatch, start, run, result, after=1):
    """Stop ``run`` after each write from number ``after`` on, repeat it, and compare with a run without a stop."""
    write = DataFrameWriter.parquet
    start("whole")
    run("whole")
    wanted = result("whole")
    while True:
        done = [0]

        def stopping(self, *args, **kwargs):
            write(self, *args, **kwargs)
            done[0] += 1
            if done[0] == after:
                raise Stop

        start(f"stop{after}")
        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        try:
            run(f"stop{after}")
        except Stop:
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
            run(f"stop{after}")
            assert result(f"stop{after}") == wanted, f"stopped after write {after}"
            after += 1
            continue
        finally:
            monkeypatch.setattr(DataFrameWriter, "parquet", write)
        return after - 1


def archived(spark, path, rows):
    made = spark.createDataFrame(rows, "star_id string, imageid int, ccd int, bucket int")
    fields = {f.name: f.dataType for f in ARCHIVE_SCHEMA.fields}
    full = made.select(*(F.col(c) if c in made.columns else F.lit(1).cast(fields[c]).alias(c) for c in ARCHIVE_NAMES))
    full.write.mode("append").partitionBy("ccd", "bucket").parquet(path)


def held(spark, path):
    return sorted((r.star_id, r.imageid, r.ccd, r.bucket) for r in read_archive(spark, path).collect())


def test_rebucket(spark, workdir, monkeypatch):
    rows = [(f"ref_1_{s}", i, 1, s % 6) for s in range(24) for i in range(2)]
    writes = stopped_everywhere(
        monkeypatch,
        lambda name: archived(spark, f"{workdir}/{name}", rows),
        lambda name: rebucket_archive(spark, f"{workdir}/{name}", 6, 12),
        lambda name: held(spark, f"{workdir}/{name}"),
    )
    assert writes >= 2


def test_rebucket_finishes_after_a_stop_between_cells(spark, workdir, monkeypatch):
    """The swap is stopped when half of the cells are replaced."""
    from starshelf.plans import maintenance

    path = f"{workdir}/cells"
    archived(spark, path, [(f"ref_1_{s}", 1, 1, s % 6) for s in range(24)])
    swap = maintenance.replace_partitions

    def half(staged, path, columns, names, touched):
        swap(staged.where("bucket < 6"), path, columns, names, None)
        raise Stop

    monkeypatch.setattr(maintenance, "replace_partitions", half)
    with pytest.raises(Stop):
        rebucket_archive(spark, path, 6, 12)
    monkeypatch.setattr(maintenance, "replace_partitions", swap)
    assert len(held(spark, path)) == 12
    rebucket_archive(spark, path, 6, 12)
    assert held(spark, path) == sorted((f"ref_1_{s}", 1, 1, s % 12) for s in range(24))


def test_following_a_store(spark, workdir, monkeypatch):
    """Stops after the last staging writes, and between the tables that get their files."""

    def follow(name, pushed):
        paths = [f"{workdir}/{name}/{part}" for part in ("archive", "rejects", "state")]
        follow_store(spark, growing, paths[0], PARAMS, rejects_path=paths[1], state_path=paths[2], slices=2, pushed=str(pushed))

    def result(name):
        return held(spark, f"{workdir}/{name}/archive"), spark.read.parquet(f"{workdir}/{name}/rejects").count()

    stopped_everywhere(monkeypatch, lambda name: follow(name, 3), lambda name: follow(name, 11), result, after=4)
    wanted = result("whole")
    assert len(wanted[0]) == 7 * 9 + 2 and wanted[1] == 7 * 2 + 11

    follow("moves", 3)
    move, moved = storage.move_files, []

    def stopping(spark, stage, path):
        move(spark, stage, path)
        moved.append(path)
        if len(moved) == 1:
            raise Stop

    monkeypatch.setattr(storage, "move_files", stopping)
    with pytest.raises(Stop):
        follow("moves", 11)
    follow("moves", 11)
    assert result("moves") == wanted
