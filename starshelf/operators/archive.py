"""Reports over the archive (25 record fields plus the ``ccd`` and ``bucket`` partition columns).

Cells are always the archive's own ``ccd`` and ``bucket`` columns, never the records' fields.
Grouping on them after a partitioned read only touches the partition values, and all counts
use partial aggregation before the shuffle, so a hot cell or star never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.operators.inspection import valid_element_counts
from starshelf.functions.keys import good_keys
from starshelf.params import LoadParams
from starshelf.schema import ARCHIVE_NAMES

SECONDS_PER_DAY = 86400
NIGHT_SHIFT_SECONDS = 12 * 3600


def archive_summary(archive: DataFrame) -> DataFrame:
    """Distinct stars and rows per cell."""
    return archive.groupBy("ccd", "bucket").agg(
        F.count_distinct("star_id").alias("n_stars"), F.count("*").alias("n_rows")
    )


def star_history(archive: DataFrame, star_id: str) -> DataFrame:
    """Every archived row of one star, in whatever cell it is stored.

    The equality filter reaches the Parquet scan, where row-group statistics skip data.
    """
    return archive.where(F.col("star_id") == F.lit(star_id)).select(*ARCHIVE_NAMES)


def archive_duplicates(archive: DataFrame) -> DataFrame:
    """(star_id, imageid) groups with two or more rows, and how many distinct versions they hold.

    Distinct rows compare all 27 columns; Spark normalises NaN in grouping keys, so NaN equals NaN.
    """
    return (
        archive.groupBy("star_id", "imageid")
        .agg(F.count("*").alias("n_rows"), F.count_distinct(F.struct(*ARCHIVE_NAMES)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def rows_per_image(archive: DataFrame) -> DataFrame:
    """Rows and distinct stars per camera cell and exposure."""
    return archive.groupBy("ccd", "imageid").agg(F.count("*").alias("n_rows"), F.count_distinct("star_id").alias("n_stars"))


def night_of(timestamp) -> F.Column:
    """Observing night: the UTC date of ``timestamp - 12 h``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor((timestamp - F.lit(NIGHT_SHIFT_SECONDS)) / SECONDS_PER_DAY).cast("int"))


def rows_per_night(archive: DataFrame) -> DataFrame:
    """Rows, distinct stars and distinct images per camera cell and observing night."""
    return archive.groupBy("ccd", night_of(F.col("timestamp")).alias("night")).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("star_id").alias("n_stars"),
        F.count_distinct("imageid").alias("n_images"),
    )


def approx_distinct_stars(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct stars per camera cell (relative standard deviation ``rsd``)."""
    return archive.groupBy("ccd").agg(F.approx_count_distinct("star_id", rsd).cast("double").alias("n_stars"))


def approx_list_length_quantiles(lists: DataFrame, params: LoadParams, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of list lengths of good keys per camera."""
    lengths = good_keys(lists.select("key", F.size("lines").alias("n_lines")), params)
    q = F.percentile_approx(F.col("n_lines").cast("bigint"), [0.5, 0.9, 0.99], accuracy)
    return lengths.groupBy("ccd").agg(q.alias("q")).select(
        "ccd", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def new_stars(lists: DataFrame, archive: DataFrame, params: LoadParams) -> DataFrame:
    """Good keys with valid elements whose exact text is no archived star id."""
    seen = archive.select(F.col("star_id").alias("key")).distinct()
    return valid_element_counts(lists, params).join(seen, "key", "left_anti").select("key", "ccd", "n_valid")


def star_light_curves(archive: DataFrame) -> DataFrame:
    """Magnitude statistics of every star in every cell: the light curve in summary.

    ``n_obs`` counts all of the star's rows and ``n_images`` its distinct images. Statistics use
    finite magnitudes only (NaN, infinities and nulls are left out, and ``n_finite`` says how
    many remain); ``sd_mag`` is the sample standard deviation, null below two values. Every
    aggregate is partial before the shuffle, so a star holding a third of all rows still spreads
    over every task until the final merge of one small row per task.
    """
    mag = F.col("mag")
    finite = F.when(~F.isnan(mag) & (F.abs(mag) != F.lit(float("inf"))), mag)
    return archive.groupBy("ccd", "bucket", "star_id").agg(
        F.count("*").alias("n_obs"),
        F.count_distinct("imageid").alias("n_images"),
        F.count(finite).alias("n_finite"),
        F.avg(finite).alias("mean_mag"),
        F.stddev_samp(finite).alias("sd_mag"),
        F.min(finite).alias("min_mag"),
        F.max(finite).alias("max_mag"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


# Reference SQL (DuckDB, tables as views under their own names).

ARCHIVE_SUMMARY_SQL = """
SELECT CAST(ccd AS INTEGER) AS ccd, CAST(bucket AS INTEGER) AS bucket,
       count(DISTINCT star_id) AS n_stars, count(*) AS n_rows
FROM measurements GROUP BY ccd, bucket
"""

STAR_HISTORY_SQL = """
WITH s AS (
  SELECT coalesce(min(star_id) FILTER (WHERE regexp_matches(star_id, '^[^_]*_[^_]*_0[0-9]')), min(star_id)) AS star
  FROM measurements
)
SELECT m.* FROM measurements m, s WHERE m.star_id = s.star
"""

ARCHIVE_DUPLICATES_SQL = """
SELECT star_id, imageid, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM (SELECT *, count(*) AS copies FROM measurements GROUP BY ALL) v
GROUP BY star_id, imageid HAVING sum(copies) >= 2
"""

ROWS_PER_IMAGE_SQL = """
SELECT ccd, imageid, count(*) AS n_rows, count(DISTINCT star_id) AS n_stars
FROM measurements GROUP BY ccd, imageid
"""

ROWS_PER_NIGHT_SQL = """
SELECT ccd, DATE '1970-01-01' + CAST(floor(("timestamp" - 43200) / 86400) AS INTEGER) AS night,
       count(*) AS n_rows, count(DISTINCT star_id) AS n_stars, count(DISTINCT imageid) AS n_images
FROM measurements GROUP BY ALL
"""

NEW_STARS_SQL = f"""
SELECT key, ccd, count(*) AS n_valid
FROM {R.good_list_elements()} e
WHERE line IS NOT NULL AND bad_field IS NULL
  AND key NOT IN (SELECT star_id FROM measurements)
GROUP BY key, ccd
"""

# Means and deviations depend on summation order, so the tests hold this statement against
# ``star_light_curves`` with a relative tolerance on those two columns.
STAR_LIGHT_CURVES_SQL = """
SELECT CAST(ccd AS INTEGER) AS ccd, CAST(bucket AS INTEGER) AS bucket, star_id,
       count(*) AS n_obs, count(DISTINCT imageid) AS n_images,
       count(fm) AS n_finite, avg(fm) AS mean_mag, stddev_samp(fm) AS sd_mag,
       min(fm) AS min_mag, max(fm) AS max_mag, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT *, CASE WHEN isfinite(mag) THEN mag END AS fm FROM measurements) m
GROUP BY ccd, bucket, star_id
"""

# Exact counterparts of the approximate reports; the tests hold each estimate to its error bound
# against these.

DISTINCT_STARS_EXACT_SQL = "SELECT CAST(ccd AS INTEGER) AS ccd, count(DISTINCT star_id) AS n_stars FROM measurements GROUP BY ccd"

LIST_LENGTHS_SQL = f"SELECT ccd, CAST(len(lines) AS BIGINT) AS n_lines FROM {R.good_keyed('star_lists')} g"
