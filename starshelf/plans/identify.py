"""Give records the star at their sky position: those that name no star, and those that name the wrong one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starshelf.operators.elements import classify, parse_valid
from starshelf.operators.feed import current_positions
from starshelf.operators.sky import AXES, crossmatch, has_direction, known_stars, separation, with_unit
from starshelf.plans.load import append_sized, reject_rows, write_rejects
from starshelf.plans.maintenance import finish_rewrite, rewrite_archive
from starshelf.schema import ARCHIVE_NAMES
from starshelf.sources.snapshot import read_archive
from starshelf.workspace import new_run_dir


def home_cells(archive: DataFrame) -> DataFrame:
    """The cell that holds most of each star's rows with a direction; of equal ones the smallest."""
    counts = archive.where(has_direction()).groupBy("star_id", "ccd", "bucket").agg(F.count("*").alias("n"))
    home = F.min(F.struct((-F.col("n")).alias("n"), "ccd", "bucket")).alias("home")
    return counts.groupBy("star_id").agg(home).select("star_id", "home.ccd", "home.bucket")


def load_catch_all(
    spark: SparkSession, feed: DataFrame, archive_path: str, catch_all: str, *, rejects_path: str, unknown_path: str, radius_arcsec: float = 3.0
) -> DataFrame:
    """Append the records of the feed's catch-all list to the archive under the stars at their positions.

    Of each list position the current record counts. One with a known star within the radius gets that star's id and
    the cell that holds most of its rows. Records without a known star go to ``unknown_path`` as archive rows without a
    cell, for later identification, and invalid ones to the rejects. Returns the rows added. The list may hold a large
    part of the feed, so it is never grouped by its key. All outcomes are staged before the archive changes.
    """
    stage = new_run_dir(spark, "catch-all")
    rows = feed.where(F.col("key") == catch_all).select("key", "pos", "line", "pushed_at")
    nowhere = [F.lit(None).cast("int").alias(c) for c in ("ccd", "bucket")]
    current_positions(rows).select("*", *nowhere).write.parquet(stage + "/current")
    classified = classify(spark.read.parquet(stage + "/current"))
    archive = read_archive(spark, archive_path).where(F.col("star_id") != catch_all)
    parse_valid(classified, "key", "pos").write.parquet(stage + "/records")
    records = spark.read.parquet(stage + "/records")
    found = crossmatch(records.where(has_direction()), known_stars(archive), radius_arcsec).where("match IS NOT NULL")
    homes = home_cells(archive).withColumnRenamed("star_id", "match")
    named = records.drop("ccd", "bucket").join(found.select("key", "pos", "match").join(homes, "match"), ["key", "pos"], "left")
    named.write.parquet(stage + "/named")
    named = spark.read.parquet(stage + "/named")
    write_rejects(reject_rows(classified, classified.where("false")), rejects_path)
    named.where("match IS NULL").select(*ARCHIVE_NAMES).write.mode("append").parquet(unknown_path)
    added = named.where("match IS NOT NULL").withColumn("star_id", F.col("match")).select(*ARCHIVE_NAMES)
    append_sized(added, archive_path)
    return added


def repair_star_ids(spark: SparkSession, archive_path: str, changes_path: str, radius_arcsec: float = 3.0) -> None:
    """Give archived rows that stand away from the star they name the id of the nearest known star.

    A row keeps its ``star_id`` if that is a known star within the radius, if no known star is, or if it has no
    direction. All stars are taken before any change, and no other column changes. The old and new ids of changed rows,
    with their cell and image, are written to ``changes_path`` before the archive changes. Only cells with changed rows
    are rewritten; a run after a stop finishes the rewrite that it finds.
    """
    if finish_rewrite(spark, archive_path) == "star-ids":
        return
    archive = read_archive(spark, archive_path)
    stars = known_stars(archive)
    own = with_unit(stars).select("star_id", *(F.col("u" + a).alias("v" + a) for a in AXES))
    compared = with_unit(archive.where(has_direction())).join(own, "star_id", "left")
    apart = separation([F.col("u" + a) - F.col("v" + a) for a in AXES])
    stage = new_run_dir(spark, "star-ids-found")
    # Rows of one place are looked up once; the place is all that decides.
    astray = compared.where(F.col("vx").isNull() | (apart > radius_arcsec)).select("star_id", *AXES).distinct()
    found = crossmatch(astray.select(*AXES).distinct(), stars, radius_arcsec, ids=AXES).where("match IS NOT NULL")
    renamed = astray.join(found, list(AXES)).where("star_id <> match").select("star_id", *AXES, "match")
    renamed.write.parquet(stage)
    renamed = spark.read.parquet(stage)
    changed = archive.join(renamed, ["star_id", *AXES])
    changed.select(F.col("star_id").alias("old_star_id"), F.col("match").alias("new_star_id"), "ccd", "bucket", "imageid").write.mode("overwrite").parquet(changes_path)
    cells = [[r["ccd"], r["bucket"]] for r in spark.read.parquet(changes_path).select("ccd", "bucket").distinct().collect()]
    if not cells:
        return
    touched = F.broadcast(spark.createDataFrame(cells, "ccd int, bucket int"))
    rows = archive.join(touched, ["ccd", "bucket"], "left_semi").join(renamed, ["star_id", *AXES], "left")
    content = rows.withColumn("star_id", F.coalesce("match", "star_id")).select(*ARCHIVE_NAMES).hint("rebalance", "ccd", "bucket")
    rewrite_archive(spark, content.sortWithinPartitions("ccd", "bucket", "star_id"), archive_path, "star-ids", cells)
