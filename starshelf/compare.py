"""Order-insensitive comparison of a Spark result with rows from another engine.

Used by the test suite to hold each report against its reference SQL. Values are normalised so
that both engines' natural Python values compare equal: NaN equals NaN, timestamps are compared
as UTC instants, dates as dates, and arrays element by element.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from typing import Any


def normalise(value: Any) -> Any:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def bag_difference(left_rows, right_rows, limit: int = 5) -> tuple[int, int, list, list]:
    """Counts and examples of rows only on the left and only on the right."""
    left, right = as_bag(left_rows), as_bag(right_rows)
    only_left = left - right
    only_right = right - left
    return (
        sum(only_left.values()),
        sum(only_right.values()),
        list(only_left.elements())[:limit],
        list(only_right.elements())[:limit],
    )
