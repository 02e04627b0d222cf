"""Chunk planning ranks keys exactly, whether a cell is ranked whole or cut into star-number bins."""

from __future__ import annotations

import pytest

from starshelf import jobs
from starshelf.compare import bag_difference
from starshelf.operators.planning import CHUNK_BUCKETS_SQL, chunk_buckets
from starshelf.params import LoadParams
from starshelf.schema import LISTS_SCHEMA


@pytest.mark.parametrize("keys_per_bin", [1, 3, 7])
def test_binned_ranking_matches_sql(spark, sf001, duck001, keys_per_bin):
    got = [tuple(r) for r in chunk_buckets(jobs.lists_of(spark, sf001), jobs.STANDARD, keys_per_bin=keys_per_bin).collect()]
    want = duck001.execute(CHUNK_BUCKETS_SQL).fetchall()
    assert bag_difference(got, want)[:2] == (0, 0)


def test_binned_ranking_keeps_equal_star_numbers_together(spark):
    # Made-up keys: many spellings of star 12 (leading zeros, sign, suffixes) among other stars.
    keys = [f"ref_1_{'0' * i}12" for i in range(6)] + ["ref_1_+12", "ref_1_12_a", "ref_1_12_b"]
    keys += [f"ref_1_{n}" for n in range(0, 60, 3) if n != 12]
    lists = spark.createDataFrame([(k, ["x"]) for k in keys], LISTS_SCHEMA)
    params = LoadParams(prefix="ref", num_ccds=1, num_buckets=1, chunk_keys=4, write_slices=1)
    whole = {tuple(r) for r in chunk_buckets(lists, params).collect()}
    for keys_per_bin in (1, 2, 5):
        assert {tuple(r) for r in chunk_buckets(lists, params, keys_per_bin=keys_per_bin).collect()} == whole
