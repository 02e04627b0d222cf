"""Record rules: tokenising, validating and parsing one text record.

A record is the 25 measurement fields joined by single spaces. Trailing spaces are removed, then
the text is split on every single space, so two spaces make an empty token and a leading space
makes token 0 empty. Tokens after the 25th are ignored; fewer than 25 is an error.

Field checks, evaluated left to right; the lowest failing index is the record's ``bad_field``:

* token 0 (star id) never fails;
* tokens 1-3, 23, 24 must be ASCII ``[+-]?[0-9]+`` within 32 bits (``bad_int``);
* tokens 4-22 must be a decimal with optional sign, point, exponent and d/f suffix, or an
  optionally signed ``NaN`` / ``Infinity`` (``bad_double``);
* an absent token is ``missing``.

Spark's own casts are more lenient (they accept ``inf``, ``nan`` and ``"7\\n"``), so each cast is
guarded by an anchored pattern. All of this stays in built-in expressions: no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starshelf.schema import INT_FIELDS, N_FIELDS, RECORD_FIELDS

INT_TOKEN = r"[+-]?[0-9]+"
DOUBLE_TOKEN = r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?|NaN|Infinity)"

INT_RE = "^" + INT_TOKEN + r"\z"
DOUBLE_RE = "^" + DOUBLE_TOKEN + r"\z"


def _full_record_pattern() -> str:
    """One pattern for a whole well-formed record, used as a fast path before per-field checks."""
    parts = ["(?s)^[^ ]*"]
    for i in range(1, N_FIELDS):
        parts.append(" " + (INT_TOKEN if i in INT_FIELDS else DOUBLE_TOKEN))
    parts.append(r"(?: .*)?\z")
    return "".join(parts)


FULL_RECORD_RE = _full_record_pattern()


def tokenize(line: Column) -> Column:
    """Split a record on single spaces after removing trailing spaces (only U+0020)."""
    return F.split(F.rtrim(line), " ", -1)


def token(tokens: Column, i: int) -> Column:
    return F.get(tokens, i)


def field_ok(tokens: Column, i: int) -> Column:
    """True when token i is present and has its field's type."""
    t = token(tokens, i)
    if i == 0:
        return t.isNotNull()
    if i in INT_FIELDS:
        return t.rlike(INT_RE) & t.try_cast("int").isNotNull()
    return t.rlike(DOUBLE_RE)


def ints_in_range(tokens: Column) -> Column:
    cond = F.lit(True)
    for i in INT_FIELDS:
        cond = cond & token(tokens, i).try_cast("int").isNotNull()
    return cond


def bad_field(line: Column, tokens: Column) -> Column:
    """Lowest failing field index, or null for a valid record (and for a null line)."""
    first_bad = F.coalesce(*[F.when(~F.coalesce(field_ok(tokens, i), F.lit(False)), F.lit(i)) for i in range(1, N_FIELDS)])
    fast_ok = F.rtrim(line).rlike(FULL_RECORD_RE) & ints_in_range(tokens)
    return F.when(line.isNull(), F.lit(None).cast("int")).when(fast_ok, F.lit(None).cast("int")).otherwise(first_bad)


def bad_reason(line: Column, tokens: Column, bad: Column) -> Column:
    """Reason of a failed record: missing, bad_int, bad_double, or null_line for a null element."""
    ints = F.array(*[F.lit(i) for i in INT_FIELDS])
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(bad.isNull(), F.lit(None).cast("string"))
        .when(F.size(tokens) <= bad, F.lit("missing"))
        .when(F.array_contains(ints, bad), F.lit("bad_int"))
        .otherwise(F.lit("bad_double"))
    )


def record_columns(tokens: Column) -> list[Column]:
    """The 25 typed measurement fields of a (valid) tokenised record."""
    cols = []
    for i, (name, dtype) in enumerate(RECORD_FIELDS):
        t = token(tokens, i)
        cols.append((t if i == 0 else t.try_cast(dtype)).alias(name))
    return cols
