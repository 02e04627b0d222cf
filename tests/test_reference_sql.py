"""Every report with reference SQL returns exactly the rows DuckDB computes over the same tables."""

from __future__ import annotations

import pytest

from starshelf import jobs
from starshelf.compare import bag_difference
from starshelf.reference_sql import REFERENCE_SQL

# Reports whose starting archive is built from the tables are covered by the entry-point tests.
JOB_REPORTS = sorted(name for name in REFERENCE_SQL if hasattr(jobs, name))


@pytest.mark.parametrize("name", JOB_REPORTS)
def test_report_matches_reference_sql(spark, sf001, duck001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = [tuple(r) for r in df.collect()]
    want = duck001.execute(REFERENCE_SQL[name]).fetchall()
    columns = [d[0] for d in duck001.description]
    assert df.columns == columns
    only_spark, only_sql, ex_spark, ex_sql = bag_difference(got, want)
    assert (only_spark, only_sql) == (0, 0), f"spark-only {ex_spark} sql-only {ex_sql}"


@pytest.mark.parametrize("name", JOB_REPORTS)
def test_report_matches_reference_sql_over_odd_rows(spark, odd, duck_odd, name):
    df = getattr(jobs, name)(spark, odd)
    got = [tuple(r) for r in df.collect()]
    want = duck_odd.execute(REFERENCE_SQL[name]).fetchall()
    only_spark, only_sql, ex_spark, ex_sql = bag_difference(got, want)
    assert (only_spark, only_sql) == (0, 0), f"spark-only {ex_spark} sql-only {ex_sql}"
