"""Checks on a store snapshot before loading: invalid records, bad keys, mismatches, repeats.

Where a list is already one row (``lines`` of a snapshot), per-list questions are answered with
array functions inside that row, so they need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starshelf.functions import sql_rules as R
from starshelf.functions.keys import good_keys, selected_keys, with_key_parts
from starshelf.functions.records import bad_field, token, tokenize
from starshelf.operators.elements import classify, is_valid, parse_valid
from starshelf.params import LoadParams
from starshelf.sources.snapshot import explode_lists


def validate_records(lists: DataFrame) -> DataFrame:
    """Every invalid element of every list, whatever its key, with its first bad field."""
    return (
        classify(explode_lists(lists))
        .where(F.col("bad_field").isNotNull())
        .select("key", F.col("pos").cast("int"), "bad_field", "reason")
    )


def bad_keys(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Selected keys whose star token is not a valid star number, with the reason."""
    return selected_keys(lists.select("key"), params).where(F.col("key_reason").isNotNull()).select(
        "key", "ccd", F.col("key_reason").alias("reason")
    )


KEY_CLASSES = ("loaded", "bad", "ignored")


def key_census(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Keys and records per class: loaded (selected, good), bad (selected, bad), ignored."""
    parts = with_key_parts(lists.select("key", F.size("lines").alias("n_lines")), params)
    klass = F.when(~F.col("selected"), "ignored").when(F.col("key_reason").isNotNull(), "bad").otherwise("loaded")
    counts = parts.groupBy(klass.alias("class")).agg(
        F.count("*").alias("n_keys"), F.sum(F.greatest(F.col("n_lines"), F.lit(0))).alias("n_records")
    )
    classes = lists.sparkSession.createDataFrame([(c,) for c in KEY_CLASSES], "class string")
    return classes.join(F.broadcast(counts), "class", "left").select(
        "class",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("n_records", F.lit(0)).cast("bigint").alias("n_records"),
    )


def good_elements(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Classified elements of the good selected keys: key, ccd, bucket, star_no, pos, line, tokens, ..."""
    return classify(explode_lists(good_keys(lists, params), "ccd", "bucket", "star_no"))


def key_record_mismatch(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Valid records whose own star id or camera disagrees with the key they are stored under."""
    rows = parse_valid(good_elements(lists, params), "key", "pos")
    star_mismatch = F.col("star_id") != F.col("key")
    ccd_mismatch = F.col("ccd_num") != F.col("ccd")
    return rows.where(star_mismatch | ccd_mismatch).select(
        "key",
        F.col("pos").cast("int"),
        "star_id",
        "ccd",
        "ccd_num",
        star_mismatch.alias("star_mismatch"),
        ccd_mismatch.alias("ccd_mismatch"),
    )


def reject_summary(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Invalid records of good keys per cell and reason."""
    return (
        good_elements(lists, params)
        .where(F.col("bad_field").isNotNull())
        .groupBy("ccd", "bucket", "reason")
        .agg(F.count("*").alias("n_records"))
    )


def same_star_keys(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Distinct keys naming the same (camera, star number), such as leading-zero variants."""
    return (
        good_keys(lists.select("key"), params)
        .groupBy("ccd", "star_no")
        .agg(F.count("*").alias("n_keys"), F.array_join(F.array_sort(F.collect_list("key")), ",").alias("keys"))
        .where(F.col("n_keys") >= 2)
    )


def repeated_records(lists: DataFrame) -> DataFrame:
    """Lists holding the same text more than once; each extra copy is one repeat. No shuffle."""
    n_lines = F.size("lines")
    n_repeats = n_lines - F.size(F.array_distinct("lines"))
    return lists.select("key", n_lines.cast("bigint").alias("n_lines"), n_repeats.cast("bigint").alias("n_repeats")).where(
        F.col("n_repeats") > 0
    )


def _valid_timestamps(lines):
    """Timestamps of the valid elements of a list, in list order, computed inside the row."""
    parsed = F.transform(lines, lambda l: F.struct(l.alias("line"), tokenize(l).alias("tokens")))
    stamps = F.transform(
        parsed,
        lambda s: F.when(
            s["line"].isNotNull() & bad_field(s["line"], s["tokens"]).isNull(), token(s["tokens"], 24).try_cast("int")
        ),
    )
    return F.filter(stamps, lambda t: t.isNotNull())


def out_of_order_records(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Lists whose valid records step back in time: an element is out of order when an earlier
    valid element has a strictly larger timestamp. A running maximum over the list, in the row."""
    stamps = _valid_timestamps(F.col("lines"))
    start = F.struct(F.lit(None).cast("int").alias("mx"), F.lit(0).cast("bigint").alias("n_out"))
    scan = F.aggregate(
        stamps,
        start,
        lambda acc, t: F.struct(
            F.greatest(acc["mx"], t).alias("mx"),
            (acc["n_out"] + F.when(acc["mx"] > t, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("n_out"),
        ),
    )
    return (
        good_keys(lists, params)
        .select("key", F.size(stamps).cast("bigint").alias("n_valid"), scan["n_out"].alias("n_out_of_order"))
        .where(F.col("n_out_of_order") > 0)
    )


def scan_keys(lists: DataFrame, literal_prefix: str) -> DataFrame:
    """Distinct keys starting with ``literal_prefix`` byte for byte (``_`` is not a wildcard)."""
    return lists.select("key").where(F.col("key").startswith(literal_prefix)).distinct()


def scan_single_list(lists: DataFrame, key: str) -> DataFrame:
    """One list as ordered records: key, 0-based pos, line."""
    return explode_lists(lists.where(F.col("key") == F.lit(key))).select("key", F.col("pos").cast("int"), "line")


def tag_with_key(bare_lists: DataFrame) -> DataFrame:
    """Records of the older store, which lack the star id, with the list key put in front."""
    return explode_lists(bare_lists).select(
        "key", F.col("pos").cast("int"), F.concat(F.col("key"), F.lit(" "), F.col("line")).alias("line")
    )


def union_star_lists(lists: DataFrame, feed: DataFrame, params: LoadParams) -> DataFrame:
    """Bag union of the records of good keys from the snapshot and the feed, duplicates kept."""
    from_lists = explode_lists(good_keys(lists, params)).select("key", "line")
    from_feed = good_keys(feed.select("key", "line"), params).where(F.col("line").isNotNull()).select("key", "line")
    return from_lists.unionByName(from_feed)


def valid_element_counts(lists: DataFrame, params: LoadParams) -> DataFrame:
    """Valid elements per good key (keys with none are absent)."""
    return good_elements(lists, params).where(is_valid()).groupBy("key", "ccd").agg(F.count("*").alias("n_valid"))


# Reference SQL (DuckDB, tables as views under their own names), standard parameters.

_GOOD_ELEMENTS = R.good_list_elements("star_lists")

VALIDATE_RECORDS_SQL = f"""
SELECT key, pos, bad_field, reason FROM {R.classified(R.list_elements("star_lists"))} c WHERE bad_field IS NOT NULL
"""

BAD_KEYS_SQL = f"""
SELECT key, ccd, key_reason AS reason FROM {R.keyed("star_lists")} k WHERE selected AND key_reason IS NOT NULL
"""

KEY_CENSUS_SQL = f"""
SELECT c.class, coalesce(k.n_keys, 0) AS n_keys, coalesce(k.n_records, 0) AS n_records
FROM (VALUES ('loaded'), ('bad'), ('ignored')) c(class)
LEFT JOIN (
  SELECT CASE WHEN NOT selected THEN 'ignored' WHEN key_reason IS NOT NULL THEN 'bad' ELSE 'loaded' END AS class,
         count(*) AS n_keys, CAST(sum(len(lines)) AS BIGINT) AS n_records
  FROM {R.keyed("star_lists")} s GROUP BY 1
) k ON k.class = c.class
"""

KEY_RECORD_MISMATCH_SQL = f"""
SELECT key, pos, star_id, ccd, ccd_num, star_id <> key AS star_mismatch, ccd_num <> ccd AS ccd_mismatch
FROM {R.valid_rows(_GOOD_ELEMENTS, "key", "pos")} v
WHERE star_id <> key OR ccd_num <> ccd
"""

REJECT_SUMMARY_SQL = f"""
SELECT ccd, bucket, reason, count(*) AS n_records FROM {_GOOD_ELEMENTS} e WHERE bad_field IS NOT NULL GROUP BY ALL
"""

SAME_STAR_KEYS_SQL = f"""
SELECT ccd, star_no, count(*) AS n_keys, string_agg(key, ',' ORDER BY key) AS keys
FROM {R.good_keyed("star_lists")} g GROUP BY ccd, star_no HAVING count(*) >= 2
"""

REPEATED_RECORDS_SQL = f"""
SELECT key, count(*) AS n_lines, count(*) - count(DISTINCT line) AS n_repeats
FROM {R.list_elements("star_lists")} e GROUP BY key HAVING count(*) - count(DISTINCT line) > 0
"""

OUT_OF_ORDER_RECORDS_SQL = f"""
SELECT key, count(*) AS n_valid, count(*) FILTER (WHERE prior_max > "timestamp") AS n_out_of_order
FROM (
  SELECT key, "timestamp", max("timestamp") OVER (
    PARTITION BY key ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM {R.valid_rows(_GOOD_ELEMENTS, "key", "pos")} v
) t GROUP BY key HAVING count(*) FILTER (WHERE prior_max > "timestamp") > 0
"""

SCAN_KEYS_SQL = "SELECT DISTINCT key FROM star_lists WHERE starts_with(key, 'ref_2_')"

SCAN_SINGLE_LIST_SQL = f"""
SELECT key, pos, line FROM {R.list_elements("(SELECT * FROM star_lists ORDER BY len(lines) DESC, key LIMIT 1)")} e
"""

TAG_WITH_KEY_SQL = f"""
SELECT key, pos, key || ' ' || line AS line FROM {R.list_elements("bare_lists")} e
"""

UNION_STAR_LISTS_SQL = f"""
SELECT key, line FROM {R.list_elements(R.good_keyed("star_lists"))} e
UNION ALL
SELECT key, line FROM {R.good_keyed("star_lines")} f WHERE line IS NOT NULL
"""
