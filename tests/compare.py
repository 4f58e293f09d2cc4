"""Row-set comparison between Spark results and reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    actual = list(actual)
    expected = list(expected)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual]
        e = [tuple(_norm(v) for v in r) for r in expected]
        assert a == e, f"ordered rows differ:\n got {a[:10]}\nwant {e[:10]}"
        return
    a, e = normalise(actual), normalise(expected)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"row sets differ: {sum(a.values())} rows vs {sum(e.values())} expected\n"
            f" missing: {missing}\n extra: {extra}"
        )
