"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """(id, component) of every linked id, the component being its smallest id.

    ``links`` has the long columns left_id and right_id. Each round an id takes the
    smallest component among its neighbours, then that component's own one, so that labels
    travel ever longer ways; it ends when no label changes.
    """
    there = links.select(F.col("left_id").alias("id"), F.col("right_id").alias("other"))
    edges = stored(there.union(there.select(F.col("other"), F.col("id"))).where("id != other").distinct())
    labels = stored(edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    before = None
    while True:
        total = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if total == before or total is None:
            return labels
        before = total
        heard = edges.join(labels.withColumnRenamed("id", "other"), "other").groupBy("id").agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, "id").select("id", F.least("component", "heard").alias("component"))
        roots = labels.select(F.col("id").alias("component"), F.col("component").alias("root"))
        labels = stored(nearer.join(roots, "component", "left").select("id", F.least("component", "root").alias("component")))
