"""Connected components of a large undirected graph, without gathering links or members anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.workspace import staged


def _to_smallest(pairs: DataFrame, include_self: bool) -> DataFrame:
    """Point the listed neighbours ``v`` of each ``u`` (and ``u`` itself) at the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = pairs.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    if include_self:
        moved = moved.unionByName(smallest.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every node of ``links(a, b)`` to the smallest node reachable from it: ``node, component``.

    Each pass hangs the larger neighbours of a node below its smallest neighbour, then the smaller
    ones, and stops when no link moves any more; the number of passes grows with the logarithm of
    the longest chain. A pass writes its links to the session's shared folder, so a lost executor
    costs only the current pass. Links from a node to itself are ignored; an empty input gives an
    empty result.
    """
    current = staged(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(),
        "components",
    )
    mark = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (
            both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        current = staged(_to_smallest(larger, include_self=True), "components")
        row = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == tuple(row):
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        mark = tuple(row)
