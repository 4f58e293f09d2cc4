"""Customer segments: k-means over the shares of each customer's purchases per department."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.sales import distinct_orders
from basketry.session import ensure_checkpoint_dir

STARTS = 8
MOST_STEPS = 50
CUSTOMERS_PER_TASK = 20_000


def department_profiles(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, one column of shares per department): repeated lines count, copies of orders don't.

    The departments are those of the catalogue, so the columns don't depend on who bought what.
    Lines are counted per customer and department before customers are put together.
    """
    shelved = products.where("department_id is not null")
    departments = [r[0] for r in shelved.select("department_id").distinct().orderBy("department_id").collect()]
    counts = (
        lines.where("product_id is not null").select("order_id", "product_id")
        .join(distinct_orders(orders).select("order_id", "user_id"), "order_id")
        .groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
        .join(shelved.select("product_id", "department_id"), "product_id")
    )
    share = [(F.sum(F.when(F.col("department_id") == d, F.col("n")).otherwise(0)) / F.sum("n")).alias(f"department_{d}") for d in departments]
    return counts.groupBy("user_id").agg(*share)


def customer_segments(profiles: DataFrame, k: int = 5, starts: int = STARTS) -> tuple[DataFrame, DataFrame]:
    """((user_id, segment), (segment, n_customers, mean shares)): segments 1 to k, the largest first.

    k-means ends in different places for different starts; of ``starts`` runs the one with the
    least sum of squared distances is kept. Fewer than k different profiles give fewer segments.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    ensure_checkpoint_dir(profiles.sparkSession)
    profiles = profiles.checkpoint()
    n = profiles.count()
    shares = [c for c in profiles.columns if c != "user_id"]
    vectors = VectorAssembler(inputCols=shares, outputCol="features").transform(profiles)
    if n == 0:
        return profiles.select("user_id", F.lit(1).alias("segment")), profiles.select(F.lit(1).alias("segment"), F.lit(0).cast("long").alias("n_customers"), *shares)
    # A run is many short jobs over few numbers: small tasks would cost more than they compute.
    rows = vectors.select("features").coalesce(math.ceil(n / CUSTOMERS_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    try:
        fit = inheritable_thread_target(rows.sparkSession)(lambda seed: KMeans(k=k, seed=seed, maxIter=MOST_STEPS).fit(rows))
        with ThreadPoolExecutor(starts) as pool:
            models = list(pool.map(fit, range(1, starts + 1)))
        best = min(models, key=lambda m: (-sum(size > 0 for size in m.summary.clusterSizes), m.summary.trainingCost))
        sizes = best.summary.clusterSizes
        rank = {c: i + 1 for i, c in enumerate(sorted(range(len(sizes)), key=lambda c: -sizes[c]))}
    finally:
        rows.unpersist()
    number = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    placed = best.transform(vectors).withColumn("segment", number[F.col("prediction")])
    means = placed.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"), *(F.avg(c).alias(c) for c in shares))
    return placed.select("user_id", "segment"), means
