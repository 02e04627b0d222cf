"""Search the push feed for objects where the archive knows no star.

Detections belong to one source when a chain of them leads from one to the other in steps of at most the search radius.
The unit cube is cut into cells so small that everything within one is within the radius. So only cells are linked, by
any two detections near enough, and a source seen in every frame of a night costs no more links than one seen twice.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.operators.linked import components
from starshelf.operators.sky import AXES, chord_of, crossmatch, feed_directions, known_stars, separation, with_unit
from starshelf.workspace import staged

# A cell is one number: its place along each axis takes so many bits.
AXIS_BITS = 21


def unknown_detections(feed: DataFrame, archive: DataFrame, radius_arcsec: float = 3.0) -> DataFrame:
    """The feed's current valid records that stand further than the radius from every known star."""
    found = staged(feed_directions(feed), "detections")
    nowhere = crossmatch(found, known_stars(archive), radius_arcsec).where("match IS NULL").select("key", "pos")
    return found.join(nowhere, ["key", "pos"], "left_semi")


def sources_of(detections: DataFrame, radius_arcsec: float = 3.0) -> DataFrame:
    """Add ``source`` to detections with ``x, y, z``: one number for all that hang together."""
    width = chord_of(radius_arcsec) / 3**0.5 * (1 - 1e-9)
    if 2 / width > 2 ** (AXIS_BITS - 1):
        raise ValueError("radius_arcsec is too small to number the cells")
    places = [(F.floor(F.col("u" + a) / width) + (1 << AXIS_BITS - 1)) * (1 << AXIS_BITS * i) for i, a in enumerate(AXES)]
    placed = staged(with_unit(detections).withColumn("cell", sum(places[1:], places[0])), "placed")
    points = placed.select("cell", "ux", "uy", "uz").distinct()
    # Two cells at most apart in each direction can hold detections within the radius; half of them suffice, as links are mutual.
    steps = [sum(s << AXIS_BITS * i for i, s in enumerate(step)) for step in product(range(-2, 3), repeat=3)]
    around = F.explode(F.array(*(F.col("cell") + s for s in steps if s > 0)))
    cells = points.select("cell").distinct()
    near = cells.select(F.col("cell").alias("a"), around.alias("b")).join(cells.withColumnRenamed("cell", "b"), "b", "left_semi")
    left = points.select(F.col("cell").alias("a"), *(F.col("u" + a) for a in AXES))
    right = points.select(F.col("cell").alias("b"), *(F.col("u" + a).alias("v" + a) for a in AXES))
    apart = separation([F.col("u" + a) - F.col("v" + a) for a in AXES])
    links = near.join(left, "a").join(right, "b").where(apart <= radius_arcsec).select("a", "b").distinct()
    groups = components(links).withColumnRenamed("node", "cell")
    return placed.join(groups, "cell", "left").withColumn("source", F.coalesce("component", "cell")).select(*detections.columns, "source")


def find_new_sources(feed: DataFrame, archive: DataFrame, radius_arcsec: float = 3.0, min_images: int = 2) -> DataFrame:
    """One row per object that the feed shows in at least ``min_images`` exposures where the archive has no star.

    ``first_key`` and ``first_pos`` name its smallest record; ``x, y, z`` are means over its ``n_records`` records.
    """
    sources = sources_of(unknown_detections(feed, archive, radius_arcsec), radius_arcsec).groupBy("source").agg(
        F.min(F.struct("key", "pos")).alias("first"),
        F.count("*").alias("n_records"),
        F.count_distinct("imageid").alias("n_images"),
        *(F.avg(a).alias(a) for a in AXES),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return sources.where(F.col("n_images") >= min_images).select(
        F.col("first.key").alias("first_key"), F.col("first.pos").alias("first_pos"), "n_records", "n_images", *AXES, "first_seen", "last_seen"
    )
