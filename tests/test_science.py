"""Sky matches, flare alerts and periods, against SQL over the tables and direct computation on made-up light curves."""

from __future__ import annotations

import numpy as np
import pytest

from starshelf import jobs
from starshelf.operators.periods import find_periods, fit_powers
from starshelf.operators.sky import CROSSMATCH_FEED_SQL, crossmatch


@pytest.mark.parametrize("name, sql", [("crossmatch_feed", CROSSMATCH_FEED_SQL)])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_report_matches_sql_within_rounding(spark, request, name, sql, tables):
    con = request.getfixturevalue({"sf001": "duck001", "odd": "duck_odd"}[tables])
    got = {tuple(r)[:2]: tuple(r)[2:4] for r in getattr(jobs, name)(spark, request.getfixturevalue(tables)).collect()}
    rows = con.execute(sql).fetchall()
    want = {r[:2]: r[2:4] for r in rows}
    assert len(want) == len(rows) and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == tuple(v if v is None or isinstance(v, str) else pytest.approx(v, abs=1e-4) for v in values)


def test_crossmatch_takes_the_nearest_then_the_smallest_id(spark):
    second = float(np.radians(1 / 3600))
    stars = spark.createDataFrame([("b", 1.0, second, 0.0), ("a", 1.0, -second, 0.0), ("c", 2.0, 20 * second, 0.0)], "star_id string, x double, y double, z double")
    seen = [("k", 0, 1e300, 0.0, 0.0), ("k", 1, 1.0, 2 * second, 0.0), ("k", 2, 1.0, 0.0, 1.0), ("k", 3, 1.0, 12.9 * second, 0.0)]
    rows = crossmatch(spark.createDataFrame(seen, "key string, pos int, x double, y double, z double"), stars).collect()
    found = {r.pos: (r.match, r.sep_arcsec and round(r.sep_arcsec, 3)) for r in rows}
    assert found == {0: ("a", 1.0), 1: ("b", 1.0), 2: (None, None), 3: ("c", 2.9)}


def direct_power(times, mags, f):
    angle = 2 * np.pi * f * (times - times.mean()) / 86400
    waves = np.c_[np.ones(len(times)), np.cos(angle), np.sin(angle)]
    rest = mags - waves @ np.linalg.lstsq(waves, mags, rcond=1e-13)[0]
    return 1 - rest @ rest / ((mags - mags.mean()) @ (mags - mags.mean()))


def test_powers_equal_direct_least_squares():
    rng = np.random.default_rng(7)
    times = 1_736_200_000 + rng.integers(0, 40 * 86400, 60)
    mags = 12 + np.sin(times / 86400 * 2 * np.pi * 1.24) + rng.normal(0, 0.1, 60)
    powers = fit_powers(times, mags)
    assert powers == pytest.approx([direct_power(times, mags, k / 50) for k in range(1, 1001)], abs=1e-8)
    assert powers.argmax() == 61


def test_periods_of_made_up_stars(spark):
    hours = range(0, 24 * 20, 2)
    wave = [("wave", 3600 * h, float(10 + np.cos(2 * np.pi * h / 24 * 0.5))) for h in hours]
    rows = wave * 2 + [("flat", t, 10.0) for _, t, _ in wave] + [("few", t, m) for _, t, m in wave[:9]] + [("wave", 1, float("nan"))]
    found = find_periods(spark.createDataFrame(rows, "star_id string, timestamp int, mag double")).collect()
    # Exposures every two hours cannot tell 0.5 cycles a day from 11.5 or 12.5; the slowest counts.
    assert [(r.star_id, r.n_points, r.period_days, round(r.power, 9)) for r in found] == [("wave", len(wave), 2.0, 1.0)]
