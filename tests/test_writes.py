"""Write steps: the per-cell file bound of a load holds, and its row counts match the SQL."""

from __future__ import annotations

from starshelf import jobs
from starshelf.compare import bag_difference
from starshelf.plans.writes import LIMIT_OUTPUT_FILES_ROWS_SQL


def test_limit_output_files_within_bound(spark, sf001, duck001):
    df = jobs.limit_output_files(spark, sf001)
    assert df.columns == ["ccd", "bucket", "n_rows", "n_files", "max_files", "within_limit"]
    rows = df.collect()
    assert rows
    assert all(r.within_limit and r.n_files >= 1 for r in rows)
    got = [(r.ccd, r.bucket, r.n_rows, r.max_files) for r in rows]
    want = duck001.execute(LIMIT_OUTPUT_FILES_ROWS_SQL).fetchall()
    only_spark, only_sql, ex_spark, ex_sql = bag_difference(got, want)
    assert (only_spark, only_sql) == (0, 0), f"spark-only {ex_spark} sql-only {ex_sql}"
