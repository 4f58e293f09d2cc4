"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, stripped from both ends of a typed cart item.
EDGE_CONTROL_OR_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def strip_edges(col: Column) -> Column:
    """Remove every character U+0000..U+0020 from both ends; inner characters stay."""
    return F.regexp_replace(col, EDGE_CONTROL_OR_SPACE, "")


def parse_item_list(text: Column) -> Column:
    """Comma-separated text -> array of distinct trimmed non-empty tokens, first occurrence first.

    A null text gives an empty array.
    """
    tokens = F.transform(F.split(text, ","), strip_edges)
    kept = F.array_distinct(F.filter(tokens, lambda t: t != F.lit("")))
    return F.coalesce(kept, F.array().cast("array<string>"))


def items_key(items: Column) -> Column:
    """Sorted names joined with '|': the text key used to order and compare name sets."""
    return F.array_join(F.array_sort(items), "|")


def count_where(cond: Column) -> Column:
    """Number of rows in the group where ``cond`` holds (0, never null)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds (0, never null)."""
    return F.coalesce(F.sum(F.when(cond, value).otherwise(0)), F.lit(0)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
