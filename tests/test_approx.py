"""Approximate reports stay within their error bounds of the exact values.

Distinct stars: within 5% relative per camera. Quantiles: the estimate is a value that occurs,
and its rank range [count below it, count at or below it] meets q*n within 0.01*n, which is the
rank error of the sketch when values repeat.
"""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from starshelf import jobs
from starshelf.operators.archive import DISTINCT_STARS_EXACT_SQL, LIST_LENGTHS_SQL


def per_camera(rows):
    values = defaultdict(list)
    for ccd, v in rows:
        values[ccd].append(v)
    return {ccd: sorted(vs) for ccd, vs in values.items()}


def rank_ok(sorted_values, estimate, q, tol=0.01):
    n = len(sorted_values)
    below = bisect.bisect_left(sorted_values, estimate)
    at_or_below = bisect.bisect_right(sorted_values, estimate)
    return below < at_or_below and below <= q * n + tol * n and at_or_below >= q * n - tol * n


@pytest.fixture(params=["sf0.01", "odd"])
def folder_and_duck(request, sf001, duck001, odd, duck_odd):
    return (sf001, duck001) if request.param == "sf0.01" else (odd, duck_odd)


def test_distinct_stars_within_five_percent(spark, folder_and_duck):
    folder, duck = folder_and_duck
    exact = dict(duck.execute(DISTINCT_STARS_EXACT_SQL).fetchall())
    got = {r.ccd: r.n_stars for r in jobs.approx_distinct_stars(spark, folder).collect()}
    assert set(got) == set(exact)
    for ccd, n in exact.items():
        assert abs(got[ccd] - n) <= 0.05 * n, (ccd, got[ccd], n)


def test_list_length_quantiles_within_rank_error(spark, folder_and_duck):
    folder, duck = folder_and_duck
    lengths = per_camera(duck.execute(LIST_LENGTHS_SQL).fetchall())
    rows = jobs.approx_list_length_quantiles(spark, folder).collect()
    assert {r.ccd for r in rows} == set(lengths)
    for r in rows:
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(lengths[r.ccd], est, q), (r.ccd, q, est)
