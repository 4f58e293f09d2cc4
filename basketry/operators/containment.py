"""Set-containment join: which sets (baskets, carts) hold every name of a pattern.

Joining every set item to every pattern item would pair each popular name's
sets with each of its patterns and then count, which is quadratic on the hot
name. Instead each pattern is joined on one *pivot*: its name held by the
fewest sets. Only sets holding the pivot become candidates, and the remaining
names are checked inside the row with ``forall``/``array_contains``. The join
output is then bounded by the true matches of the rarest name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pattern_pivots(sets: DataFrame, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Distinct patterns with ``_pivot``: their name held by the fewest sets (ties by name)."""
    held = sets.select(F.explode("items").alias("_pivot")).groupBy("_pivot").agg(F.count(F.lit(1)).alias("_held"))
    exploded = patterns.select(pattern_col).distinct().select(pattern_col, F.explode(pattern_col).alias("_pivot"))
    return (
        exploded.join(held, "_pivot", "left")
        .withColumn("_held", F.coalesce("_held", F.lit(0)))
        .groupBy(pattern_col)
        .agg(F.min(F.struct("_held", "_pivot")).alias("_p"))
        .select(pattern_col, F.col("_p._pivot").alias("_pivot"))
    )


def sets_containing(sets: DataFrame, set_id: str, patterns: DataFrame, pattern_col: str) -> DataFrame:
    """Rows (``set_id``, ``items``, ``pattern_col``) for every set holding the whole pattern.

    ``sets`` has ``set_id`` and ``items`` (distinct names); ``patterns`` has an
    array column ``pattern_col`` of distinct, non-empty name lists.
    """
    pivots = pattern_pivots(sets, patterns, pattern_col)
    candidates = sets.select(set_id, "items", F.explode("items").alias("_pivot"))
    return (
        candidates.join(pivots, "_pivot")
        .where(F.forall(F.col(pattern_col), lambda name: F.array_contains(F.col("items"), name)))
        .select(set_id, "items", pattern_col)
    )
