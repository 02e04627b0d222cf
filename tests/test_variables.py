"""Variable stars against SQL, and medians of many ranges against sorting each."""

from __future__ import annotations

import numpy as np
import pytest

from starshelf import jobs
from starshelf.operators.variables import FIND_VARIABLES_SQL, find_variables, range_ranked


def test_ranked_values_of_ranges():
    rng = np.random.default_rng(1)
    for size in (1, 2, 7, 64, 501):
        values = rng.integers(0, 20, size).astype(float)
        first = rng.integers(0, size, 200)
        last = first + 1 + rng.integers(0, size - first)
        rank = rng.integers(0, last - first)
        want = [np.sort(values[a:b])[k] for a, b, k in zip(first, last, rank)]
        assert range_ranked(values, first, last, rank).tolist() == want


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_all_stars_match_sql(spark, request, tables):
    duck = request.getfixturevalue({"sf01": "duck01", "odd": "duck_odd"}[tables])
    folder = request.getfixturevalue(tables)
    got = {(r.ccd, r.star_id): tuple(r)[2:] for r in jobs.find_variables(spark, folder).collect()}
    want = {r[:2]: r[2:] for r in duck.execute(FIND_VARIABLES_SQL).fetchall()}
    assert got.keys() == want.keys()
    for star, values in want.items():
        assert got[star] == pytest.approx(values, rel=1e-9, abs=1e-12)


def test_a_star_that_varies_stands_out(spark):
    shape = "ccd int, star_id string, timestamp int, mag double"
    rows = [(1, f"s{s}", t, 12.0 + s / 100 + (t % 5 - 2) * (0.5 if s == 3 else 0.01)) for s in range(9) for t in range(20)]
    odd = [(1, "s0", 99, float("nan")), (1, "s0", 99, None), (1, "few", 1, 12.0), *[(2, "steady", t, 1e300) for t in range(10)]]
    found = {r.star_id: r for r in find_variables(spark.createDataFrame(rows * 2 + odd, shape)).collect()}
    assert set(found) == {*(f"s{s}" for s in range(9)), "steady"}
    assert found["steady"].excess is None and found["s0"].n_points == 20
    assert found["s3"].excess == pytest.approx(50) and found["s4"].excess == pytest.approx(1)
    assert find_variables(spark.createDataFrame([], shape)).collect() == []
