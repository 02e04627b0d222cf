"""Fixed schemas: the 25-field measurement record, the archive, and the store's table forms."""

from __future__ import annotations

from pyspark.sql import types as T

# The measurement record: token i of a line becomes field i, in this order and with these types.
RECORD_FIELDS: list[tuple[str, T.DataType]] = [
    ("star_id", T.StringType()),
    ("ccd_num", T.IntegerType()),
    ("imageid", T.IntegerType()),
    ("zone", T.IntegerType()),
    ("ra", T.DoubleType()),
    ("dec", T.DoubleType()),
    ("mag", T.DoubleType()),
    ("x_pix", T.DoubleType()),
    ("y_pix", T.DoubleType()),
    ("ra_err", T.DoubleType()),
    ("dec_err", T.DoubleType()),
    ("x", T.DoubleType()),
    ("y", T.DoubleType()),
    ("z", T.DoubleType()),
    ("flux", T.DoubleType()),
    ("flux_err", T.DoubleType()),
    ("normmag", T.DoubleType()),
    ("flag", T.DoubleType()),
    ("background", T.DoubleType()),
    ("threshold", T.DoubleType()),
    ("mag_err", T.DoubleType()),
    ("ellipticity", T.DoubleType()),
    ("class_star", T.DoubleType()),
    ("orig_catid", T.IntegerType()),
    ("timestamp", T.IntegerType()),
]

RECORD_NAMES: list[str] = [name for name, _ in RECORD_FIELDS]
N_FIELDS = len(RECORD_FIELDS)

# Token positions checked as 32-bit integers and as doubles (token 0, the star id, is free text).
INT_FIELDS: list[int] = [i for i, (_, t) in enumerate(RECORD_FIELDS) if isinstance(t, T.IntegerType)]
DOUBLE_FIELDS: list[int] = [i for i, (_, t) in enumerate(RECORD_FIELDS) if isinstance(t, T.DoubleType)]

PARTITION_COLUMNS = ["ccd", "bucket"]

RECORD_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RECORD_FIELDS])

ARCHIVE_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [T.StructField("ccd", T.IntegerType(), True), T.StructField("bucket", T.IntegerType(), True)]
)
ARCHIVE_NAMES: list[str] = [f.name for f in ARCHIVE_SCHEMA.fields]

# A snapshot of the store: one row per key with its whole list.
LISTS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("lines", T.ArrayType(T.StringType(), True), True),
    ]
)

# The long-form push feed: one row per pushed element.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("pushed_at", T.TimestampType(), True),
    ]
)

# Rows set aside by a load instead of being archived.
REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType(), True),
        T.StructField("pos", T.IntegerType(), True),
        T.StructField("bad_field", T.IntegerType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("ccd", T.IntegerType(), True),
        T.StructField("bucket", T.IntegerType(), True),
    ]
)
