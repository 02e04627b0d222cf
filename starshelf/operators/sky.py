"""Identify feed measurements with archived stars by their direction on the sky.

Directions are the ``x, y, z`` fields; only finite ones that are not all zero count. The unit
cube is cut into cells as wide as the search radius, so a measurement and every star within the
radius lie in the same or in adjacent cells. Each star is listed under its 27 cells and joined to
the measurements on the cell, an equality join that Spark can shuffle and split when one is hot.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.operators.elements import classify, parse_valid
from starshelf.operators.feed import current_positions

AXES = ("x", "y", "z")
CELL = ("cell_x", "cell_y", "cell_z")


def has_direction() -> Column:
    """Whether ``x, y, z`` are finite and not all zero."""
    finite = reduce(Column.__and__, (F.abs(F.col(a)) < float("inf") for a in AXES))
    return finite & (F.greatest(*(F.abs(F.col(a)) for a in AXES)) > 0)


def with_unit(df: DataFrame) -> DataFrame:
    """Add the unit vector ``ux, uy, uz`` of ``x, y, z``, scaled first so that no square overflows."""
    largest = F.greatest(*(F.abs(F.col(a)) for a in AXES))
    scaled = df.select("*", *((F.col(a) / largest).alias("s" + a) for a in AXES))
    norm = F.sqrt(F.col("sx") * F.col("sx") + F.col("sy") * F.col("sy") + F.col("sz") * F.col("sz"))
    return scaled.select("*", *((F.col("s" + a) / norm).alias("u" + a) for a in AXES)).drop("sx", "sy", "sz")


def known_stars(archive: DataFrame, min_rows: int = 5) -> DataFrame:
    """Stars with at least ``min_rows`` archived directions, at the medians of their coordinates."""
    medians = archive.where(has_direction()).groupBy("star_id").agg(F.count("*").alias("n"), *(F.median(a).alias(a) for a in AXES))
    return medians.where(F.col("n") >= min_rows).where(has_direction()).select("star_id", *AXES)


def feed_directions(feed: DataFrame) -> DataFrame:
    """The current valid record of every feed position, under any key, that has a direction."""
    current = current_positions(feed.select("key", "pos", "line", "pushed_at"))
    nowhere = F.lit(None).cast("int")
    rows = parse_valid(classify(current.select("*", nowhere.alias("ccd"), nowhere.alias("bucket"))), "key", "pos")
    return rows.where(has_direction())


def chord_of(arcsec: float) -> float:
    """The distance between two unit vectors that stand ``arcsec`` apart."""
    return 2 * math.sin(math.radians(arcsec / 3600) / 2)


def separation(gaps: list[Column]) -> Column:
    """The angle in arcseconds between two unit vectors, from their differences along each axis."""
    chord = F.sqrt(gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2])
    return F.degrees(2 * F.asin(F.least(chord / 2, F.lit(1.0)))) * 3600


def crossmatch(detections: DataFrame, stars: DataFrame, radius_arcsec: float = 3.0, ids: tuple[str, ...] = ("key", "pos")) -> DataFrame:
    """The nearest star within ``radius_arcsec`` of each detection: its ``ids``, ``match`` and ``sep_arcsec``.

    Both inputs carry ``x, y, z``. Of equally near stars the smallest ``star_id`` wins; detections
    with no star in reach have nulls.
    """
    width = chord_of(radius_arcsec) * (1 + 1e-9)
    cells = [F.floor(F.col("u" + a) / width).alias(c) for a, c in zip(AXES, CELL)]
    found = with_unit(detections).select(*ids, "ux", "uy", "uz", *cells)
    near = with_unit(stars).select("star_id", *(F.col("u" + a).alias("v" + a) for a in AXES), *cells)
    for c in CELL:
        near = near.withColumn(c, F.explode(F.array(*(F.col(c) + step for step in (-1, 0, 1)))))
    angle = separation([F.col("u" + a) - F.col("v" + a) for a in AXES])
    pairs = found.join(near, list(CELL), "left").select(*ids, "star_id", angle.alias("sep"))
    best = F.min(F.when(F.col("sep") <= radius_arcsec, F.struct("sep", "star_id"))).alias("best")
    return pairs.groupBy(*ids).agg(best).select(*ids, F.col("best.star_id").alias("match"), F.col("best.sep").alias("sep_arcsec"))


# Reference SQL (DuckDB, tables as views under their own names): every measurement against every star.

CROSSMATCH_FEED_SQL = f"""
WITH stars AS (
  SELECT star_id, median(x) AS x, median(y) AS y, median(z) AS z FROM measurements
  WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND (x <> 0 OR y <> 0 OR z <> 0)
  GROUP BY star_id HAVING count(*) >= 5
),
units AS (SELECT star_id, x / n AS x, y / n AS y, z / n AS z FROM (SELECT *, sqrt(x*x + y*y + z*z) AS n FROM stars)),
found AS (
  SELECT key, pos, x / n AS x, y / n AS y, z / n AS z FROM (
    SELECT *, sqrt(x*x + y*y + z*z) AS n
    FROM {R.valid_rows(R.classified(f"(SELECT *, 0 AS ccd, 0 AS bucket FROM {R.current_feed()} c)"), "key", "pos")} v
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND (x <> 0 OR y <> 0 OR z <> 0))
),
pairs AS (
  SELECT key, pos, star_id,
    degrees(2 * asin(least(1, sqrt((f.x - s.x)**2 + (f.y - s.y)**2 + (f.z - s.z)**2) / 2))) * 3600 AS sep
  FROM found f JOIN units s ON abs(f.x - s.x) < 2e-5 AND abs(f.y - s.y) < 2e-5 AND abs(f.z - s.z) < 2e-5
),
best AS (SELECT key, pos, min({{'sep': sep, 'star_id': star_id}}) AS b FROM pairs WHERE sep <= 3 GROUP BY key, pos)
SELECT f.key, f.pos, b.star_id AS match, b.sep AS sep_arcsec
FROM found f LEFT JOIN best ON best.key IS NOT DISTINCT FROM f.key AND best.pos IS NOT DISTINCT FROM f.pos
"""
