"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A row's fold, 0 to ``folds`` - 1, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def class_sample(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every label value, chosen by a hash of doc_id.

    Only the number of rows of each label value, a short list, goes to the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r[label], per_class / r["count"])])
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.try_element_at(share, F.col(label)) * 1_000_000)
