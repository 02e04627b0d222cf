"""Bring records from several places into one archive: whole stores, or rejects worth repairing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.functions.keys import selected_keys
from starshelf.operators.elements import classify, parse_valid
from starshelf.operators.feed import current_positions
from starshelf.params import LoadParams
from starshelf.plans.load import append_sized, prefix_with_key, reject_rows
from starshelf.plans.storage import deliver, finish_delivery, remove_own_folder
from starshelf.schema import ARCHIVE_NAMES, REJECTS_SCHEMA
from starshelf.workspace import new_run_dir

ELEMENT_COLUMNS = ["key", "ccd", "bucket", "key_reason", "pos", "line"]


def _list_elements(lists: DataFrame, params: LoadParams) -> DataFrame:
    selected = selected_keys(lists.select("key", "lines"), params)
    elements = selected.select("key", "ccd", "bucket", "key_reason", F.posexplode_outer("lines").alias("pos", "line"))
    # An empty list leaves a trace only under a bad key, which is rejected even without records.
    return elements.where("pos IS NOT NULL OR key_reason IS NOT NULL")


def consolidate_archive(
    spark: SparkSession, archive: DataFrame, lists: DataFrame, bare_lists: DataFrame, feed: DataFrame, new_path: str, params: LoadParams, *, rejects_path: str
) -> None:
    """Write ``archive`` and the valid records of all three stores to ``new_path``, each distinct row once.

    Rejects carry the ``store`` they came from. ``new_path`` must not be where ``archive`` is read from.
    Its cells and the stores' rejects are replaced, so a rerun changes nothing.
    """
    params.validate()
    stage = new_run_dir(spark, "consolidate")
    pushed = current_positions(selected_keys(feed.select("key", "pos", "line", "pushed_at"), params).drop("selected", "star_no"))
    stores = {
        "snapshot": _list_elements(lists, params),
        "older": _list_elements(prefix_with_key(bare_lists), params),
        "feed": pushed,
    }
    for store, elements in stores.items():
        elements.select(*ELEMENT_COLUMNS).write.parquet(f"{stage}/store={store}")
    elements = spark.read.parquet(stage)
    records = classify(elements.where("key_reason IS NULL"))

    def replace(rows: DataFrame, path: str, *folders: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)

    fields = [F.col(f.name).cast(f.dataType) for f in REJECTS_SCHEMA.fields]
    for store in stores:
        here = F.col("store") == store
        rejects = reject_rows(records.where(here), elements.where(here & F.col("key_reason").isNotNull()))
        replace(rejects.select(*fields, F.lit(store).alias("store")), rejects_path, "store")
    rows = archive.select(*ARCHIVE_NAMES).unionByName(parse_valid(records)).dropDuplicates(ARCHIVE_NAMES)
    replace(rows.hint("rebalance", "ccd", "bucket").sortWithinPartitions("ccd", "bucket", "star_id"), new_path, "ccd", "bucket")
    remove_own_folder(spark, stage)


def repair_rejects(spark: SparkSession, archive_path: str, rejects_path: str) -> DataFrame:
    """Load the rejected records that only white space damaged; returns the rows added to the archive.

    Every run of blanks, tabs and line ends becomes one blank, and none stays at either end. Records
    that are valid then go to the archive and leave the rejects, so a second run adds nothing; all
    other rejects stay as they are. Both outcomes are staged before either table changes, and a run after
    a stop between the two finishes them first.
    """
    finish_delivery(spark, rejects_path)
    stage = new_run_dir(spark, "repair")
    rejects = spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path)
    clean = F.trim(F.regexp_replace("line", r"[ \t\n\r]+", " "))
    tried = classify(rejects.where("bucket IS NOT NULL AND line IS NOT NULL").select("ccd", "bucket", clean.alias("line")))
    parse_valid(tried).write.parquet(stage + "/repaired")
    judged = classify(rejects.select(F.struct(*rejects.columns).alias("old"), clean.alias("line")))
    kept = judged.where("old.bucket IS NULL OR line IS NULL OR bad_field IS NOT NULL").select("old.*")
    kept.write.parquet(stage + "/kept")
    repaired = spark.read.parquet(stage + "/repaired")
    append_sized(repaired, stage + "/rows")
    deliver(spark, rejects_path, stage, {"rows": archive_path}, {"kept": rejects_path})
    return repaired


# Reference SQL (DuckDB, tables as views under their own names).

_BARE_AS_FULL = "(SELECT key, list_transform(lines, lambda e: key || ' ' || e) AS lines FROM bare_lists)"

CONSOLIDATE_ARCHIVE_SQL = f"""
SELECT {R.ARCHIVE_COLUMNS_SQL} FROM measurements
UNION SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {R.valid_rows(R.good_list_elements("star_lists"))} a
UNION SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {R.valid_rows(R.good_list_elements(_BARE_AS_FULL))} b
UNION SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {R.valid_rows(R.classified(R.good_keyed(R.current_feed())))} c
"""

REPAIR_REJECTS_SQL = f"""
SELECT {R.ARCHIVE_COLUMNS_SQL} FROM {R.valid_rows(R.classified(f'''(
  SELECT ccd, bucket, trim(regexp_replace(line, '[ \\t\\n\\r]+', ' ', 'g'), ' ') AS line
  FROM {R.good_list_elements("star_lists")} e WHERE bad_field IS NOT NULL
)'''))} r
"""
