"""The key and record rules restated in DuckDB SQL, for the reference SQL of each report.

The reference SQL is an independent statement of what a report returns, evaluated by another
engine over the same tables. Every fragment below is plain SQL text; the reports combine them.
DuckDB's casts are more lenient than the rules (``TRY_CAST('1.5' AS INTEGER)`` is 2 and
``'1_000'`` is 1000), so each cast is guarded by an anchored pattern, as in the Spark code.
"""

from __future__ import annotations

from starshelf.schema import INT_FIELDS, N_FIELDS, RECORD_FIELDS
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|NaN|Infinity)\z"


def keyed(source: str, prefix: str = "ref", num_ccds: int = 4, num_buckets: int = 6) -> str:
    """A subquery over ``source`` (which has a ``key`` column) adding
    selected, ccd, star_no, bucket and key_reason."""
    head = f"^{prefix}_([1-9][0-9]*)_"
    return f"""(
  SELECT k2.* EXCLUDE (cam, tok, good),
    CASE WHEN selected AND good THEN TRY_CAST(tok AS INTEGER) END AS star_no,
    CASE WHEN selected AND good THEN TRY_CAST(tok AS INTEGER) % {num_buckets} END AS bucket,
    CASE WHEN NOT selected OR good THEN NULL
         WHEN tok = '' THEN 'no_star'
         WHEN regexp_matches(tok, '^-[0-9]+\\z') AND regexp_matches(tok, '^-0*[1-9]') THEN 'negative'
         WHEN regexp_matches(tok, '^[+]?[0-9]+\\z') THEN 'overflow'
         ELSE 'not_a_number' END AS key_reason
  FROM (
    SELECT k1.*,
      coalesce(regexp_matches(key, '{head}') AND cam BETWEEN 1 AND {num_ccds}, false) AS selected,
      CASE WHEN coalesce(regexp_matches(key, '{head}') AND cam BETWEEN 1 AND {num_ccds}, false) THEN cam END AS ccd,
      coalesce(regexp_matches(tok, '{INT_PATTERN}') AND TRY_CAST(tok AS INTEGER) >= 0, false) AS good
    FROM (
      SELECT s.*,
        TRY_CAST(regexp_extract(key, '{head}', 1) AS INTEGER) AS cam,
        regexp_extract(key, '^{prefix}_[1-9][0-9]*_([^_]*)', 1) AS tok
      FROM {source} s
    ) k1
  ) k2
)"""


def good_keyed(source: str) -> str:
    return f"(SELECT * FROM {keyed(source)} g WHERE selected AND key_reason IS NULL)"


def list_elements(source: str, *keep: str) -> str:
    """One row per element of ``lines``: key, kept columns, pos (from 0), line."""
    extra = "".join(f", l.{c}" for c in keep)
    return f"""(
  SELECT l.key{extra}, CAST(u.i - 1 AS INTEGER) AS pos, l.lines[u.i] AS line
  FROM {source} l, unnest(generate_series(1, len(l.lines))) AS u(i)
)"""


def _tok(i: int) -> str:
    return f"toks[{i + 1}]"


def _field_ok(i: int) -> str:
    t = _tok(i)
    if i in INT_FIELDS:
        return f"(regexp_matches({t}, '{INT_PATTERN}') AND TRY_CAST({t} AS INTEGER) IS NOT NULL)"
    return f"regexp_matches({t}, '{DOUBLE_PATTERN}')"


def bad_field_expr() -> str:
    """Lowest failing field of ``toks`` (the split record), or NULL."""
    whens = []
    for i in range(1, N_FIELDS):
        whens.append(f"WHEN len(toks) <= {i} THEN {i} WHEN NOT {_field_ok(i)} THEN {i}")
    return "CASE WHEN line IS NULL THEN NULL " + " ".join(whens) + " END"


def reason_expr() -> str:
    ints = ", ".join(str(i) for i in INT_FIELDS)
    return (
        "CASE WHEN line IS NULL THEN 'null_line' WHEN bad_field IS NULL THEN NULL "
        "WHEN len(toks) <= bad_field THEN 'missing' "
        f"WHEN bad_field IN ({ints}) THEN 'bad_int' ELSE 'bad_double' END"
    )


def classified(source: str) -> str:
    """Rows of ``source`` (with a ``line`` column) plus toks, bad_field and reason."""
    return f"""(
  SELECT c2.*, {reason_expr()} AS reason FROM (
    SELECT c1.*, CAST({bad_field_expr()} AS INTEGER) AS bad_field FROM (
      SELECT s.*, string_split(rtrim(line, ' '), ' ') AS toks FROM {source} s
    ) c1
  ) c2
)"""


def record_select() -> str:
    """The 25 typed fields from ``toks``; a d/f suffix is dropped before DuckDB's double cast."""
    cols = []
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        t = _tok(i)
        if i == 0:
            cols.append(f"{t} AS {name}")
        elif isinstance(dtype, T.IntegerType):
            cols.append(f"TRY_CAST({t} AS INTEGER) AS \"{name}\"")
        else:
            cols.append(f"TRY_CAST(regexp_replace({t}, '[dDfF]$', '') AS DOUBLE) AS \"{name}\"")
    return ", ".join(cols)


def valid_rows(classified_source: str, *keep: str) -> str:
    """Archive rows (25 fields, ccd, bucket, and ``keep``) of the valid classified elements."""
    extra = "".join(f", {c}" for c in keep)
    return f"(SELECT {record_select()}, ccd, bucket{extra} FROM {classified_source} v WHERE line IS NOT NULL AND bad_field IS NULL)"


def good_list_elements(lists: str = "star_lists") -> str:
    """Classified elements of the good selected keys of a snapshot."""
    return classified(list_elements(good_keyed(lists), "ccd", "bucket", "star_no"))


def current_feed(feed: str = "star_lines", where: str = "TRUE") -> str:
    """The current row of every (key, pos) of the feed: latest pushed_at (NULL earliest), then greatest line."""
    return f"""(
  SELECT key, pos, line, pushed_at FROM (
    SELECT f.*, row_number() OVER (
      PARTITION BY key, pos ORDER BY pushed_at DESC NULLS LAST, line DESC NULLS LAST) AS rn
    FROM {feed} f WHERE {where}
  ) r WHERE rn = 1
)"""


ARCHIVE_COLUMNS_SQL = ", ".join(f'"{n}"' for n, _ in RECORD_FIELDS) + ", ccd, bucket"


def ranked_keys(lists: str = "star_lists") -> str:
    """Good keys with n_lines, their 0-based rank by (star_no, key) in the cell and the cell's key count n."""
    return f"""(
  SELECT key, ccd, star_no, bucket, len(lines) AS n_lines,
    row_number() OVER (PARTITION BY ccd, bucket ORDER BY star_no, key) - 1 AS rnk,
    count(*) OVER (PARTITION BY ccd, bucket) AS n
  FROM {good_keyed(lists)} g
)"""


def chunked_keys(lists: str = "star_lists", chunk_keys: int = 100) -> str:
    """Ranked good keys plus their write chunk: k = max(n // M, 1), chunk = min(rnk // (n // k), k - 1)."""
    k = f"greatest(n // {chunk_keys}, 1)"
    return f"""(
  SELECT *, CAST(least(rnk // (n // {k}), {k} - 1) AS INTEGER) AS chunk
  FROM {ranked_keys(lists)} r
)"""
