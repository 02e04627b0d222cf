"""New sources against a comparison of all detections, over the tables and over made-up chains that cross sky cells."""

from __future__ import annotations

import numpy as np
import pytest

from starshelf import jobs
from starshelf.operators.sky import CROSSMATCH_FEED_SQL, feed_directions
from starshelf.operators.transients import sources_of

RADIUS = 3.0


def chained(points):
    """Group numbers of unit vectors by comparing all pairs: the smallest index reachable."""
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    group = np.arange(len(unit))
    near = 2 * np.sin(np.radians(RADIUS / 3600) / 2)
    for i in range(len(unit)):
        for j in np.flatnonzero(np.linalg.norm(unit[i + 1 :] - unit[i], axis=1) <= near) + i + 1:
            a, b = group[i], group[j]
            if a != b:
                group[group == max(a, b)] = min(a, b)
    return group


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_sources_of_the_tables(spark, request, tables):
    folder = request.getfixturevalue(tables)
    con = request.getfixturevalue({"sf001": "duck001", "odd": "duck_odd"}[tables])
    unknown = {(r[0], r[1]) for r in con.execute(CROSSMATCH_FEED_SQL).fetchall() if r[2] is None}
    rows = sorted((r for r in feed_directions(jobs.feed_of(spark, folder)).collect() if (r.key, r.pos) in unknown), key=lambda r: (r.key, r.pos))
    groups = chained(np.array([[r.x, r.y, r.z] for r in rows]))
    wanted = {}
    for g in set(groups):
        members = [r for r, own in zip(rows, groups) if own == g]
        images = {r.imageid for r in members}
        if len(images) > 1:
            times = [r.timestamp for r in members]
            means = [np.mean([r[a] for r in members]) for a in "xyz"]
            wanted[members[0].key, members[0].pos] = (len(members), len(images), *means, min(times), max(times))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.find_new_sources(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert found[key] == pytest.approx(values, rel=1e-12)


def test_chains_cross_cells_and_poles(spark):
    """Made-up trails with gaps just below and just above the radius."""
    rng, second = np.random.default_rng(6), np.radians(1 / 3600)
    points = []
    for start in ([0, 0, 1.0], [0, 0, -1.0], [1.0, 0, 0], [0.6, -0.48, 0.64]):
        side = np.cross(start, [0.3, 0.5, 0.8])
        side /= np.linalg.norm(side)
        at = 0.0
        for step in rng.choice([0.01, 1.0, 2.99, 3.01], 60, p=[0.4, 0.2, 0.3, 0.1]):
            at += step * second
            points.append((np.array(start) * np.cos(at) + side * np.sin(at)) * rng.uniform(0.1, 1e6))
    points += [points[3]] * 40
    table = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "pos int, x double, y double, z double")
    groups, first = chained(np.array(points)), {}
    found = {r.pos: r.source for r in sources_of(table).collect()}
    assert [first.setdefault(found[i], i) for i in range(len(points))] == groups.tolist()
    assert 8 < len(first) < 60
