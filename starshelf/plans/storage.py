"""File-system helpers through Spark's own Hadoop file system layer (works for any Hadoop URI)."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.workspace import shared_root


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def path_of(spark: SparkSession, path: str) -> str:
    """The path without file system and host, as absolute as its file system makes it."""
    fs, hpath = _fs_and_path(spark, path)
    return fs.makeQualified(hpath).toUri().getPath()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this library created earlier in the same run."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _empty_partitions(staged: DataFrame, path: str, touched: DataFrame, partition_cols: Sequence[str], columns: Sequence[str]) -> None:
    """Leave the touched partitions that have no staged rows without rows in ``path`` either."""
    spark = staged.sparkSession
    filled = staged.select(*partition_cols).distinct()
    nothing = staged.select(*(c for c in columns if c not in partition_cols)).limit(0)
    for row in touched.select(*partition_cols).distinct().join(filled, list(partition_cols), "left_anti").collect():
        folder = "/".join([path.rstrip("/"), *(f"{c}={row[c]}" for c in partition_cols)])
        if path_exists(spark, folder):
            nothing.write.mode("overwrite").parquet(folder)


def replace_partitions(
    staged: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    columns: Sequence[str] | None = None,
    touched: DataFrame | None = None,
) -> None:
    """Overwrite the partitions of ``path`` that a staged copy holds, file for file.

    ``staged`` must be a plain read of a staged Parquet folder; ``columns`` picks and orders its
    columns. Rows are shuffled on the partition columns and their source file, so every staged
    file is copied by one task and a partition never ends with more data files than its staged
    copy had, however Spark splits large files when reading them. Partitions absent from the
    staged copy are left as they are, and each is swapped only after its new files are complete
    (dynamic partition overwrite). ``touched`` names all partitions whose rows the staged copy
    replaces; those for which it has no rows end up empty. It is bounded by the partitions of one
    change, and must not depend on the files that are replaced.
    """
    with_source = staged.withColumn("_source_file", F.col("_metadata.file_path"))
    keep = list(columns) if columns is not None else list(staged.columns)
    (
        with_source.select(*keep, "_source_file")
        .repartition(*partition_cols, "_source_file")
        .drop("_source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    if touched is not None:
        _empty_partitions(staged, path, touched, partition_cols, keep)


def _swap_note(spark: SparkSession, path: str) -> str:
    """Where the unfinished swap of a table is noted: the same place for every session over its folder."""
    fs, hpath = _fs_and_path(spark, path.rstrip("/"))
    name = hashlib.sha256(fs.makeQualified(hpath).toString().encode()).hexdigest()[:32]
    return f"{shared_root(spark)}/starshelf/swaps/{name}.json"


def note_swap(spark: SparkSession, path: str, name: str, stage: str, details: object) -> None:
    """Note that ``stage`` is complete and goes to ``path`` next. The note appears at once or not at all."""
    note = _swap_note(spark, path)
    fs, hpath = _fs_and_path(spark, note)
    _, draft = _fs_and_path(spark, stage.rstrip("/") + ".note")
    out = fs.create(draft, True)
    out.write(bytearray(json.dumps({"name": name, "stage": stage, "details": details}).encode()))
    out.close()
    fs.mkdirs(hpath.getParent())
    if not fs.rename(draft, hpath):
        raise RuntimeError(f"another rewrite of {path} is unfinished")


def noted_swap(spark: SparkSession, path: str) -> dict | None:
    """The unfinished swap of ``path``, if there is one."""
    note = _swap_note(spark, path)
    if not path_exists(spark, note):
        return None
    return json.loads("".join(r.value for r in spark.read.text(note, wholetext=True).collect()))


def forget_swap(spark: SparkSession, path: str) -> None:
    """Remove the note of a swap that is now complete."""
    remove_own_folder(spark, _swap_note(spark, path))


def move_files(spark: SparkSession, stage: str, path: str) -> None:
    """Move the data files of a complete staged folder into the same folders below ``path``.

    A file is in one place or the other, so the move can be repeated after a stop until none is left.
    """
    fs, source = _fs_and_path(spark, stage)
    if not fs.exists(source):
        return
    root = path_of(spark, stage).rstrip("/") + "/"
    found, files = fs.listFiles(source, True), []
    while found.hasNext():
        file = found.next().getPath()
        inner = file.toUri().getPath().removeprefix(root)
        if not any(part[0] in "_." for part in inner.split("/")):
            files.append((file, inner))
    for file, inner in files:
        _, target = _fs_and_path(spark, f"{path.rstrip('/')}/{inner}")
        fs.mkdirs(target.getParent())
        if not fs.rename(file, target):
            raise RuntimeError(f"could not move {file} to {target}")


def deliver(spark: SparkSession, owner: str, stage: str, added: dict[str, str], replaced: dict[str, str] | None = None) -> None:
    """Bring the folders of a complete staged outcome to their tables, each row once even if this stops anywhere.

    ``added`` maps folders of ``stage`` to the tables that get their files, ``replaced`` to those they replace. The
    outcome is noted under ``owner``; the next run calls ``finish_delivery`` with it before it does anything else.
    """
    note_swap(spark, owner, "delivery", stage, {"added": added, "replaced": replaced or {}})
    finish_delivery(spark, owner)


def finish_delivery(spark: SparkSession, owner: str) -> bool:
    """Finish a delivery that stopped; returns whether there was one."""
    left = noted_swap(spark, owner)
    if left is None:
        return False
    for folder, path in left["details"]["added"].items():
        move_files(spark, f"{left['stage']}/{folder}", path)
    for folder, path in left["details"]["replaced"].items():
        spark.read.parquet(f"{left['stage']}/{folder}").write.mode("overwrite").parquet(path)
    forget_swap(spark, owner)
    return True
