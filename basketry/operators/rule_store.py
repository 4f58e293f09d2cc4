"""A stored rule model shared by later jobs: fit once, reuse while its settings hold.

Each fit is published as a new version holding the frequent itemsets (what the
rules are derived from), the derived rules and, in the version log,
the thresholds, the basket count and the name of the input. A load reuses the
latest version only when the thresholds and input match; otherwise, or when a
refresh is asked, the rules are fitted again and a new version replaces it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.operators.itemsets import NumberedBaskets
from basketry.operators.mining import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from basketry.sources.snapshots import LOG_SCHEMA, _exists


class RuleStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = self.path + "/_log"

    def latest(self) -> tuple[int, dict] | None:
        """(version, settings) of the latest stored model, or None."""
        if not _exists(self.spark, self.log_path):
            return None
        row = self.spark.read.schema(LOG_SCHEMA).json(self.log_path).orderBy(F.desc("version")).first()
        return (row["version"], json.loads(row["note"])) if row else None

    def rules(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/v={version}/rules")

    def itemsets(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/v={version}/itemsets")

    def save(self, itemsets: DataFrame | None, rules: DataFrame, settings: dict) -> int:
        current = self.latest()
        version = (current[0] if current else 0) + 1
        if itemsets is not None:
            itemsets.write.mode("overwrite").parquet(f"{self.path}/v={version}/itemsets")
        rules.write.mode("overwrite").parquet(f"{self.path}/v={version}/rules")
        entry = self.spark.createDataFrame([(version, json.dumps(settings, sort_keys=True))], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").json(self.log_path)
        return version


def stored_rules(spark: SparkSession, path: str, settings: dict, fit: Callable[[], DataFrame]) -> DataFrame:
    """The rules stored at ``path`` if they were fitted with equal ``settings``, else those of ``fit``, stored there."""
    store = RuleStore(spark, path)
    current = store.latest()
    return store.rules(current[0] if current and current[1] == settings else store.save(None, fit(), settings))


def fit_or_load_rules(
    baskets: DataFrame | NumberedBaskets,
    path: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    refresh: bool = False,
    source: str = "",
) -> DataFrame:
    """Rules of ``baskets`` at the thresholds, from the store at ``path`` when it is current.

    ``source`` names the input (for example its folder); a stored model of
    another input counts as stale.
    """
    store = RuleStore((baskets.names if isinstance(baskets, NumberedBaskets) else baskets).sparkSession, path)
    wanted = {"min_support": float(min_support), "min_confidence": float(min_confidence), "source": source}
    current = store.latest()
    if current and not refresh:
        version, settings = current
        if all(settings.get(k) == v for k, v in wanted.items()):
            return store.rules(version)
    itemsets, n = mining.frequent_itemsets_with_n(baskets, min_support)
    rules = mining.rules_from_itemsets(itemsets, F.lit(n).cast("long"), min_confidence)
    version = store.save(itemsets, rules, {**wanted, "n_baskets": n})
    return store.rules(version)
