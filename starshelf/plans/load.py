"""Loads: store snapshot, older store or push feed into the archive partitioned by ccd and bucket.

A load is one DataFrame plan: select keys, place them in cells, explode and classify elements,
parse the valid ones, and write them with one ``partitionBy("ccd", "bucket")`` job. Nothing about
keys or records passes through the driver; the driver only sees per-cell counts, at most
``num_ccds * num_buckets`` rows.

File bound. A cell of n keys has k = max(n div chunk_keys, 1) chunks and may receive at most
``k * write_slices`` data files from one load. Rows are shuffled on (ccd, bucket, slot) with
``slot = hash(key, pos) mod (k * write_slices)``, so each slot is written by exactly one task and
one file, while the rows of a single hot key still spread over all slots of its cell.

Two error modes. ``on_error="raise"`` validates every selected key and record in a first pass and
raises before anything is written. ``on_error="quarantine"`` writes bad keys and invalid records
to a rejects table and loads the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starshelf.functions import sql_rules as R
from starshelf.functions.keys import selected_keys
from starshelf.operators.common import bounded_broadcast
from starshelf.operators.elements import classify, is_valid, parse_valid
from starshelf.operators.feed import current_positions
from starshelf.params import LoadParams
from starshelf.plans.storage import deliver, finish_delivery, path_exists, remove_own_folder, replace_partitions
from starshelf.schema import ARCHIVE_NAMES, REJECTS_SCHEMA
from starshelf.sources.snapshot import read_archive
from starshelf.workspace import new_run_dir

CELL_KEYS_SCHEMA = T.StructType(
    [T.StructField("ccd", T.IntegerType()), T.StructField("bucket", T.IntegerType()), T.StructField("n_keys", T.LongType())]
)


class InvalidLoadError(RuntimeError):
    """A strict load found bad keys or invalid records and wrote nothing."""


def _check_mode(on_error: str) -> None:
    if on_error not in ("raise", "quarantine"):
        raise ValueError(f"on_error must be 'raise' or 'quarantine', got {on_error!r}")


def _elements_of_selected(selected: DataFrame) -> DataFrame:
    """Long form of the selected lists, keeping empty lists as one row with null pos."""
    return selected.select(
        "key", "ccd", "bucket", "key_reason", F.posexplode_outer("lines").alias("pos", "line")
    )


def slot_column(params: LoadParams, spread: F.Column | None = None) -> F.Column:
    """Write slot of a row inside its cell; needs the cell's good-key count ``n_keys`` (a null
    count means one chunk). ``spread`` is the value rows are spread by, ``xxhash64(key, pos)``
    unless given."""
    if params.chunk_keys is None:
        chunks = F.lit(1)
    else:
        chunks = F.greatest(F.floor(F.col("n_keys") / F.lit(params.chunk_keys)), F.lit(1))
    value = F.xxhash64("key", "pos") if spread is None else spread
    return F.pmod(value, chunks * F.lit(params.write_slices))


def write_cells(rows: DataFrame, cell_keys: DataFrame, path: str, params: LoadParams, replace_cells: bool = False) -> None:
    """Write archive rows (archive columns plus ``key`` and ``pos``) under the file bound.

    ``replace_cells`` replaces exactly the cells that receive rows (dynamic partition overwrite)
    instead of appending; other cells are left as they are. Files are sorted by star, so that a
    lookup of one star skips most of their row groups.
    """
    placed = rows.join(bounded_broadcast(cell_keys.select("ccd", "bucket", "n_keys"), params.grid_cells), ["ccd", "bucket"])
    out = placed.withColumn("slot", slot_column(params)).repartition("ccd", "bucket", "slot").select(*ARCHIVE_NAMES)
    writer = out.sortWithinPartitions("ccd", "bucket", "star_id").write.partitionBy("ccd", "bucket")
    if replace_cells:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def append_sized(rows: DataFrame, path: str) -> None:
    """Append archive rows with as many writer tasks per cell as its bytes ask for.

    The rebalance hint lets adaptive execution split large cells and join small ones.
    """
    sized = rows.select(*ARCHIVE_NAMES).hint("rebalance", "ccd", "bucket").sortWithinPartitions("ccd", "bucket", "star_id")
    sized.write.mode("append").partitionBy("ccd", "bucket").parquet(path)


def bad_key_elements(selected: DataFrame) -> DataFrame:
    """Every element of the lists under bad keys; an empty list leaves one row without a position."""
    return selected.where(F.col("key_reason").isNotNull()).select("key", "ccd", F.posexplode_outer("lines").alias("pos", "line"))


def reject_rows(classified: DataFrame, bad_key_rows: DataFrame) -> DataFrame:
    """Rejects: every record under a bad key (reason ``bad_key``) and every invalid record of a good key."""
    invalid = classified.where(~is_valid()).select(
        "key", F.col("pos").cast("int"), "bad_field", "reason", "line", "ccd", "bucket"
    )
    keys = bad_key_rows.select(
        "key",
        F.col("pos").cast("int"),
        F.lit(None).cast("int").alias("bad_field"),
        F.lit("bad_key").alias("reason"),
        F.col("line"),
        "ccd",
        F.lit(None).cast("int").alias("bucket"),
    )
    return invalid.unionByName(keys)


def write_rejects(rejects: DataFrame, path: str | None) -> None:
    if path is not None:
        rejects.select([F.col(f.name).cast(f.dataType) for f in REJECTS_SCHEMA.fields]).write.mode("append").parquet(path)


def _precheck(selected: DataFrame, params: LoadParams) -> DataFrame:
    """Validate every selected key and record; raise before writing. Returns per-cell key counts."""
    c = classify(_elements_of_selected(selected))
    good = F.col("key_reason").isNull()
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    present = F.col("pos").isNotNull()
    stats = (
        c.groupBy("ccd", "bucket")
        .agg(
            F.count_if(good & first).alias("n_keys"),
            F.count_if(~good & first).alias("n_bad_keys"),
            F.count_if(good & present & ~is_valid()).alias("n_invalid"),
        )
        .collect()
    )
    n_bad = sum(r["n_bad_keys"] for r in stats)
    n_invalid = sum(r["n_invalid"] for r in stats)
    if n_bad or n_invalid:
        raise InvalidLoadError(f"load refused: {n_bad} bad selected keys and {n_invalid} invalid records; nothing written")
    cells = [(r["ccd"], r["bucket"], r["n_keys"]) for r in stats if r["bucket"] is not None]
    return selected.sparkSession.createDataFrame(cells, CELL_KEYS_SCHEMA)


def load_lists(
    lists: DataFrame,
    archive_path: str,
    params: LoadParams,
    *,
    on_error: str = "raise",
    rejects_path: str | None = None,
    ccd: int | None = None,
    replace_cells: bool = False,
) -> None:
    """Load a snapshot ``key, lines`` into the archive.

    ``ccd`` restricts the load to one camera; other cameras' cells are not touched.
    """
    _check_mode(on_error)
    params.validate()
    if ccd is not None and not 1 <= ccd <= params.num_ccds:
        raise ValueError(f"ccd must be within 1..{params.num_ccds}, got {ccd}")
    selected = selected_keys(lists.select("key", "lines"), params)
    if ccd is not None:
        selected = selected.where(F.col("ccd") == ccd)
    good = selected.where(F.col("key_reason").isNull())
    if on_error == "raise":
        cell_keys = _precheck(selected, params)
    else:
        cell_keys = good.groupBy("ccd", "bucket").agg(F.count("*").alias("n_keys"))
    classified = classify(good.select("key", "ccd", "bucket", F.posexplode("lines").alias("pos", "line")))
    if on_error == "quarantine":
        write_rejects(reject_rows(classified, bad_key_elements(selected)), rejects_path)
    write_cells(parse_valid(classified, "key", "pos"), cell_keys, archive_path, params, replace_cells)


def valid_list_rows(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Archive rows, with ``key`` and ``pos``, of every valid element of the good selected keys."""
    good = selected_keys(lists.select("key", "lines"), params).where(F.col("key_reason").isNull())
    classified = classify(good.select("key", "ccd", "bucket", F.posexplode("lines").alias("pos", "line")))
    return parse_valid(classified, "key", "pos")


def prefix_with_key(bare_lists: DataFrame) -> DataFrame:
    """Turn the older store's 24-field elements into full records: key, one space, element."""
    return bare_lists.select("key", F.transform("lines", lambda e: F.concat(F.col("key"), F.lit(" "), e)).alias("lines"))


def load_bare_lists(bare_lists: DataFrame, archive_path: str, params: LoadParams, *, rejects_path: str | None) -> None:
    """Load the older store; an element that already starts with a star id becomes invalid."""
    load_lists(prefix_with_key(bare_lists), archive_path, params, on_error="quarantine", rejects_path=rejects_path)


def load_feed(
    spark: SparkSession,
    feed: DataFrame,
    archive_path: str,
    params: LoadParams,
    *,
    rejects_path: str | None,
    since: dt.datetime | None = None,
    high_water_path: str | None = None,
) -> None:
    """Load the current record of every position of the push feed (quarantine mode).

    With ``since``, only rows pushed strictly after it count. With ``high_water_path``, the largest
    push time loaded is added there for the next incremental run. Then rows, rejects and mark are
    staged first and delivered together, so a stop neither loses nor repeats any of them.

    The current positions, of bad keys too, are resolved once (a shuffle on ``(key, pos)``, so a hot
    key spreads over all tasks) and staged as a table in the shared work folder; rejects and the
    archive write both read that table.
    """
    params.validate()
    rows = feed.select("key", "pos", "line", "pushed_at")
    if since is not None:
        rows = rows.where(F.col("pushed_at") > F.lit(since))
    selected = selected_keys(rows, params)
    stage = new_run_dir(spark, "feed-positions")
    current_positions(selected.select("key", "pos", "line", "pushed_at", "ccd", "bucket", "key_reason")).write.parquet(stage)
    try:
        current = spark.read.parquet(stage)
        classified = classify(current.where("key_reason IS NULL"))
        rejects = reject_rows(classified, current.where("key_reason IS NOT NULL"))
        if high_water_path is None:
            write_rejects(rejects, rejects_path)
            append_sized(parse_valid(classified), archive_path)
            return
        outcome = new_run_dir(spark, "feed-outcome")
        targets = {"rows": archive_path, "marks": high_water_path} | ({"rejects": rejects_path} if rejects_path else {})
        write_rejects(rejects, f"{outcome}/rejects" if rejects_path else None)
        append_sized(parse_valid(classified), f"{outcome}/rows")
        parse_valid(classified, "pushed_at").agg(F.max("pushed_at").alias("high_water")).write.parquet(f"{outcome}/marks")
        deliver(spark, high_water_path, outcome, targets)
    finally:
        remove_own_folder(spark, stage)


def read_high_water(spark: SparkSession, high_water_path: str) -> dt.datetime | None:
    """The latest push time that incremental runs have stored, if any."""
    if not path_exists(spark, high_water_path):
        return None
    return spark.read.schema("high_water timestamp").parquet(high_water_path).agg(F.max("high_water")).first()[0]


def load_feed_since(
    spark: SparkSession,
    feed: DataFrame,
    archive_path: str,
    params: LoadParams,
    *,
    rejects_path: str | None,
    state_path: str,
    since: dt.datetime | None = None,
) -> dt.datetime | None:
    """Incremental feed load: rows pushed after ``since`` (default: the stored high-water mark).

    Returns the new high-water mark, which is also stored under ``state_path``.
    """
    mark_path = state_path.rstrip("/") + "/high_water"
    finish_delivery(spark, mark_path)
    start = since if since is not None else read_high_water(spark, mark_path)
    load_feed(spark, feed, archive_path, params, rejects_path=rejects_path, since=start, high_water_path=mark_path)
    return read_high_water(spark, mark_path) or start


def upsert_lists(
    spark: SparkSession, lists: DataFrame, archive_path: str, params: LoadParams, *, rejects_path: str | None
) -> None:
    """Merge the snapshot's valid records into the archive by (star_id, imageid).

    Each merge key present among the new rows ends with exactly one row: the new one from the
    greatest key, last position. Old rows of other merge keys stay, repeats included. Only the
    cells that gain or lose rows are rewritten, each as at most ``k * write_slices`` data files
    (k from the cell's new good keys, as in a load); their new content is staged in the shared
    work folder first, because a job cannot overwrite the files it is reading.
    """
    params.validate()
    selected = selected_keys(lists.select("key", "lines"), params)
    good = selected.where(F.col("key_reason").isNull())
    classified = classify(good.select("key", "ccd", "bucket", F.posexplode("lines").alias("pos", "line")))
    write_rejects(reject_rows(classified, bad_key_elements(selected)), rejects_path)

    new = parse_valid(classified, "key", "pos")
    winners = (
        new.groupBy("star_id", "imageid")
        .agg(F.max(F.struct("key", "pos", *[c for c in ARCHIVE_NAMES if c not in ("star_id", "imageid")])).alias("w"))
        .select("star_id", "imageid", "w.*")
        .select(*ARCHIVE_NAMES)
    )
    winners = winners.withColumn("spread", F.xxhash64("star_id", "imageid"))
    stage = new_run_dir(spark, "upsert")
    winners.write.parquet(stage + "/winners")
    winners = spark.read.parquet(stage + "/winners")
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("spread")
    old = read_archive(spark, archive_path).select("*", place) if path_exists(spark, archive_path) else None
    merge_keys = winners.select("star_id", "imageid").distinct()
    touched = None
    if old is None:
        content = winners
    else:
        replaced = old.join(merge_keys, ["star_id", "imageid"], "left_semi")
        touched = replaced.select("ccd", "bucket").union(winners.select("ccd", "bucket")).distinct()
        touched.write.parquet(stage + "/touched")
        touched = spark.read.parquet(stage + "/touched")
        kept = old.join(bounded_broadcast(touched, params.grid_cells), ["ccd", "bucket"], "left_semi").join(
            merge_keys, ["star_id", "imageid"], "left_anti"
        )
        content = kept.select(*ARCHIVE_NAMES, "spread").unionByName(winners)
    # A rewritten cell keeps a load's file bound. Old rows take their slots by their place in the
    # old files, which spreads even many identical rows and is the same when a task is retried.
    cell_keys = good.groupBy("ccd", "bucket").agg(F.count("*").alias("n_keys"))
    placed = content.join(bounded_broadcast(cell_keys, params.grid_cells), ["ccd", "bucket"], "left")
    slot = slot_column(params, F.col("spread"))
    placed.withColumn("slot", slot).repartition("ccd", "bucket", "slot").select(*ARCHIVE_NAMES).write.partitionBy(
        "ccd", "bucket"
    ).parquet(stage + "/cells")
    replace_partitions(read_archive(spark, stage + "/cells"), archive_path, ["ccd", "bucket"], ARCHIVE_NAMES, touched)
    remove_own_folder(spark, stage)


# Reference SQL (DuckDB, tables as views under their own names), standard parameters.

_NEW_ROWS = R.valid_rows(R.good_list_elements("star_lists"), "key", "pos")

INGEST_QUARANTINE_SQL = f"SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {_NEW_ROWS} n"

INGEST_SQL = f"""
SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {_NEW_ROWS} n
WHERE NOT EXISTS (SELECT 1 FROM {R.keyed("star_lists")} k WHERE selected AND key_reason IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM {R.good_list_elements("star_lists")} e WHERE line IS NULL OR bad_field IS NOT NULL)
"""

INGEST_CCD_SQL = f"SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {_NEW_ROWS} n WHERE ccd = 2"

INGEST_FEED_SQL = f"""
SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {R.valid_rows(R.classified(R.good_keyed(R.current_feed())))} v
"""

INGEST_FEED_SINCE_SQL = f"""
SELECT {R.ARCHIVE_COLUMNS_SQL}
FROM {R.valid_rows(R.classified(R.good_keyed(R.current_feed(where="pushed_at > TIMESTAMPTZ '2025-01-08 18:00:00+00'"))))} v
"""

_BARE_AS_FULL = "(SELECT key, list_transform(lines, lambda e: key || ' ' || e) AS lines FROM bare_lists)"

INGEST_BARE_SQL = f"""
SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {R.valid_rows(R.good_list_elements(_BARE_AS_FULL))} v
"""
