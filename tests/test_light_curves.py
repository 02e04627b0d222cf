"""Per-star magnitude statistics: exact counts and extremes, means and deviations within 1e-9."""

from __future__ import annotations

import math

import duckdb

from starshelf import jobs
from starshelf.operators.archive import STAR_LIGHT_CURVES_SQL, star_light_curves
from starshelf.schema import ARCHIVE_SCHEMA

FLOATS = {"mean_mag", "sd_mag"}


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def assert_same(columns, got, want):
    key = lambda r: (r[0], r[1], r[2])  # ccd, bucket, star_id
    got, want = sorted(got, key=key), sorted(want, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        for name, a, b in zip(columns, g, w):
            assert close(a, b) if name in FLOATS else a == b, (name, g, w)


def test_light_curves_match_sql(spark, sf001, duck001):
    df = jobs.star_light_curves(spark, sf001)
    want = duck001.execute(STAR_LIGHT_CURVES_SQL).fetchall()
    assert df.columns == [d[0] for d in duck001.description]
    assert_same(df.columns, [tuple(r) for r in df.collect()], want)


def archive_row(star, imageid, mag, ts, ccd=1, bucket=3):
    fields = {f.name: None for f in ARCHIVE_SCHEMA.fields}
    fields.update(star_id=star, imageid=imageid, mag=mag, timestamp=ts, ccd=ccd, bucket=bucket)
    return tuple(fields[f.name] for f in ARCHIVE_SCHEMA.fields)


def test_light_curves_skip_non_finite_and_count_repeats(spark):
    # Made-up measurements: NaN, infinities and a null magnitude, and one image measured twice.
    rows = [
        archive_row("a", 1, 10.0, 100),
        archive_row("a", 2, 12.0, 300),
        archive_row("a", 2, 12.0, 300),
        archive_row("a", 3, float("nan"), 50),
        archive_row("a", 4, float("inf"), 400),
        archive_row("a", 5, float("-inf"), 200),
        archive_row("a", 6, None, 250),
        archive_row("b", 7, float("nan"), 10, bucket=4),
        archive_row("c", 8, 15.5, 20, ccd=2, bucket=0),
    ]
    archive = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    df = star_light_curves(archive)
    con = duckdb.connect()
    con.register("measurements", archive.toPandas())
    want = con.execute(STAR_LIGHT_CURVES_SQL).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same(df.columns, got, want)
    a = next(r for r in df.collect() if r.star_id == "a")
    assert (a.n_obs, a.n_images, a.n_finite, a.min_mag, a.max_mag, a.first_ts, a.last_ts) == (7, 6, 3, 10.0, 12.0, 50, 400)
    assert close(a.mean_mag, 34.0 / 3)
    b = next(r for r in df.collect() if r.star_id == "b")
    assert (b.n_finite, b.mean_mag, b.sd_mag, b.min_mag) == (0, None, None, None)
    c = next(r for r in df.collect() if r.star_id == "c")
    assert c.sd_mag is None


def test_light_curves_over_odd_rows(spark, odd, duck_odd):
    df = jobs.star_light_curves(spark, odd)
    want = duck_odd.execute(STAR_LIGHT_CURVES_SQL).fetchall()
    assert_same(df.columns, [tuple(r) for r in df.collect()], want)
