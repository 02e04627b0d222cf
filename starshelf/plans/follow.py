"""Keep the archive up to date from a live store whose lists grow at their ends."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.functions.keys import selected_keys
from starshelf.operators.elements import classify, parse_valid
from starshelf.params import LoadParams
from starshelf.plans.load import append_sized, reject_rows, write_rejects
from starshelf.plans.storage import deliver, finish_delivery, path_exists
from starshelf.sources.kvstore import ClientFactory, read_store
from starshelf.workspace import new_run_dir

# Elements of a list that are fetched at once.
RANGE_ELEMENTS = 10_000


PLACE = {"ccd": pa.int32(), "bucket": pa.int32(), "key_reason": pa.string()}


def new_elements(added: DataFrame, factory: ClientFactory, options: dict[str, str]) -> DataFrame:
    """Fetch the elements from ``loaded`` up to ``n_lines`` of each list, a range at a time, with their list's place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = factory(options)
        for batch in batches:
            for row in batch.to_pylist():
                lines = list(client.read_range(row["key"], row["first"], row["last"]))
                arrays = [pa.array([row["key"]] * len(lines), pa.string()), pa.array(range(row["first"], row["first"] + len(lines)), pa.int32())]
                arrays += [pa.array(lines, pa.string()), *(pa.array([row[c]] * len(lines), kind) for c, kind in PLACE.items())]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "pos", "line", *PLACE])

    # A list that gained many elements is read in ranges, so a hot one is spread over the tasks.
    first = F.explode(F.sequence("loaded", F.col("n_lines") - 1, F.lit(RANGE_ELEMENTS))).alias("first")
    ranges = added.select("key", "n_lines", *PLACE, first).withColumn("last", F.least("n_lines", F.col("first") + RANGE_ELEMENTS))
    schema = "key string, pos int, line string, ccd int, bucket int, key_reason string"
    # In key order, a task reads neighbouring lists together.
    return ranges.orderBy("key", "first").mapInArrow(run, schema)


def follow_store(
    spark: SparkSession, factory: ClientFactory, archive_path: str, params: LoadParams, *, rejects_path: str, state_path: str, slices: int = 4, **options: str
) -> None:
    """Load the list elements that were added to the store since the run before.

    How much of each list is loaded is kept in ``state_path``. The lengths are read once per run and only elements up to
    them, so what is added meanwhile waits for the next run. New rows, rejects and lengths are staged and then delivered
    together: a stop loses nothing, and a restart first finishes what was staged, which repeats nothing. The client
    needs ``list_length`` and ``read_range``.
    """
    params.validate()
    marks_path = state_path.rstrip("/") + "/loaded"
    finish_delivery(spark, marks_path)
    stage = new_run_dir(spark, "follow")
    lengths = read_store(spark, factory, slices, content="lengths", prefix=f"{params.prefix}_", **options)
    if path_exists(spark, marks_path):
        marks = spark.read.schema("key string, n_lines long").parquet(marks_path)
    else:
        marks = spark.createDataFrame([], "key string, n_lines long")
    loaded = marks.groupBy("key").agg(F.max("n_lines").alias("loaded"))
    grown = lengths.join(loaded, "key", "left").withColumn("loaded", F.coalesce("loaded", F.lit(0))).where("n_lines > loaded")
    placed = selected_keys(grown, params)
    placed.select("key", "n_lines", "loaded", "ccd", "bucket", "key_reason").write.parquet(stage + "/grown")
    placed = spark.read.parquet(stage + "/grown")
    new_elements(placed, factory, {**options, "slices": str(slices)}).write.parquet(stage + "/elements")
    elements = spark.read.parquet(stage + "/elements")
    classified = classify(elements.where("key_reason IS NULL"))
    write_rejects(reject_rows(classified, elements.where("key_reason IS NOT NULL")), stage + "/rejects")
    append_sized(parse_valid(classified), stage + "/rows")
    placed.select("key", "n_lines").write.parquet(stage + "/loaded")
    deliver(spark, marks_path, stage, {"rows": archive_path, "rejects": rejects_path, "loaded": marks_path})
