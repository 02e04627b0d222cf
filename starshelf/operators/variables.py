"""Find variable stars: those whose brightness scatters more than that of equally bright stars of their camera."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stars are peers if their magnitudes differ by less.
PEER_WIDTH = 0.2502
MIN_POINTS = 10
# No star is that bright or faint; wilder magnitudes share the outermost cells.
MAG_LIMIT = 1e6
RESULT = "ccd int, star_id string, n_points long, mag double, scatter double, expected double"


def middle(ordered: Column) -> Column:
    """The median of a sorted array: its middle value, or the mean of the middle two."""
    size = F.size(ordered)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def range_ranked(values: np.ndarray, first: np.ndarray, last: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For many ranges ``first:last`` of ``values`` at once, the value with the given rank (from 0) in each.

    The values' places in sorted order are split bit by bit, from the highest. Counts of zeros before every position tell
    how many of a range's values have the bit unset, so which half holds the wanted one and where the range lies there.
    """
    order = np.argsort(values, kind="stable")
    places = np.empty(len(values), dtype=np.int64)
    places[order] = np.arange(len(values))
    found = np.zeros(len(rank), dtype=np.int64)
    for bit in range(len(values).bit_length() - 1, -1, -1):
        is_set = (places >> bit) & 1 == 1
        unset_before = np.concatenate([[0], np.cumsum(~is_set)])
        low, high = unset_before[first], unset_before[last]
        upper = rank >= high - low
        rank = np.where(upper, rank - (high - low), rank)
        first = np.where(upper, unset_before[-1] + first - low, low)
        last = np.where(upper, unset_before[-1] + last - high, high)
        found |= upper.astype(np.int64) << bit
        places = np.concatenate([places[~is_set], places[is_set]])
    return values[order[found]]


def expected_scatter(stars: pd.DataFrame) -> pd.DataFrame:
    """The median scatter of the peers of every star that is ``own`` to a cell, among the stars of it and its neighbours."""
    stars = stars.sort_values("mag", kind="stable")
    mags, scatter = stars["mag"].to_numpy(), stars["scatter"].to_numpy()
    own = stars[stars["own"]]
    first = np.searchsorted(mags, own["mag"].to_numpy() - PEER_WIDTH, side="right")
    last = np.searchsorted(mags, own["mag"].to_numpy() + PEER_WIDTH, side="left")
    # A magnitude so large that the width vanishes beside it still has itself as a peer.
    first = np.minimum(first, np.searchsorted(mags, own["mag"].to_numpy(), side="left"))
    last = np.maximum(last, np.searchsorted(mags, own["mag"].to_numpy(), side="right"))
    middles = [range_ranked(scatter, first, last, rank) for rank in ((last - first - 1) // 2, (last - first) // 2)]
    return own[["ccd", "star_id", "n_points", "mag", "scatter"]].assign(expected=(middles[0] + middles[1]) / 2)


def find_variables(archive: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """The scatter of every star against that of its peers: ``ccd, star_id, n_points, mag, scatter, expected, excess``.

    Points are a star's distinct pairs of exposure time and finite magnitude; stars with fewer than ``min_points`` are
    left out. ``mag`` is their median and ``scatter`` the median distance from it. ``expected`` is the median scatter of
    the stars of the same camera that are about as bright, and ``excess`` the ratio of both, null if nothing is expected.

    A light curve is bounded by the number of exposures. Peers are found in cells of magnitude: one task sees a few
    numbers for each star of a camera within three cells, which grows with the stars on the sky but not with the nights.
    """
    points = archive.where(F.abs("mag") < float("inf")).select("ccd", "star_id", "timestamp", "mag").distinct()
    curves = points.groupBy("ccd", "star_id").agg(F.count("*").alias("n_points"), F.array_sort(F.collect_list("mag")).alias("mags"))
    centred = curves.where(F.col("n_points") >= min_points).select("*", middle(F.col("mags")).alias("mag"))
    distances = F.array_sort(F.transform("mags", lambda m: F.abs(m - F.col("mag"))))
    stars = centred.select("ccd", "star_id", "n_points", "mag", distances.alias("distances"))
    stars = stars.select("ccd", "star_id", "n_points", "mag", middle(F.col("distances")).alias("scatter"))
    cell = F.floor(F.greatest(F.least("mag", F.lit(MAG_LIMIT)), F.lit(-MAG_LIMIT)) / PEER_WIDTH)
    near = stars.select("*", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("step"))
    near = near.select(*stars.columns, (cell + F.col("step")).alias("cell"), (F.col("step") == 0).alias("own"))
    found = near.groupBy("ccd", "cell").applyInPandas(expected_scatter, RESULT)
    return found.select("*", F.when(F.col("expected") != 0, F.col("scatter") / F.col("expected")).alias("excess"))


# Reference SQL (DuckDB, tables as views under their own names). Medians of two values may differ in the last digit.

FIND_VARIABLES_SQL = """
WITH points AS (SELECT DISTINCT ccd, star_id, "timestamp", mag FROM measurements WHERE isfinite(mag)),
centres AS (SELECT ccd, star_id, count(*) AS n_points, median(mag) AS mag FROM points GROUP BY ccd, star_id HAVING count(*) >= 10),
stars AS (
  SELECT c.ccd, c.star_id, any_value(n_points) AS n_points, any_value(c.mag) AS mag, median(abs(p.mag - c.mag)) AS scatter
  FROM centres c JOIN points p USING (ccd, star_id) GROUP BY c.ccd, c.star_id
)
SELECT s.ccd, s.star_id, any_value(s.n_points) AS n_points, any_value(s.mag) AS mag, any_value(s.scatter) AS scatter,
  median(p.scatter) AS expected, any_value(s.scatter) / nullif(median(p.scatter), 0) AS excess
FROM stars s JOIN stars p ON s.ccd = p.ccd AND abs(s.mag - p.mag) < 0.2502
GROUP BY s.ccd, s.star_id
"""
