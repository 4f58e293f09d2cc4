"""Approximate aggregates with stated error bounds, built on Spark's sketches.

* distinct buyers per name: HyperLogLog sketches (``hll_sketch_agg``), one
  small sketch per group merged across tasks, so no group's buyers are ever
  held in one place;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) whose
  ``accuracy`` is chosen from the allowed rank error;
* top names: counts partially aggregated in every task before the shuffle;
  per-task memory is bounded by Spark's spilling hash aggregation, and the
  counts are exact, which meets any error bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import seconds_between
from basketry.operators.quality import dedupe_cart_requests
from basketry.operators.sales import name_order, order_sizes, product_sales

ORDER_SIZE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
DELAY_QUANTILES = (0.5, 0.9, 0.99, 0.999)
# Below this many buyers the estimate is replaced by an exact count.
EXACT_BUYERS_BELOW = 128


def _accuracy(rank_error: float) -> int:
    """``percentile_approx`` accuracy whose rank error 1/accuracy is well inside ``rank_error``."""
    return max(100, int(math.ceil(4.0 / rank_error)))


def approx_top_products(lines: DataFrame, products: DataFrame, n: int = 10, eps: float = 0.0001) -> DataFrame:
    """The ``n`` best-selling names with sales within ``eps`` times the joined line count."""
    if n is None or int(n) < 0 or eps < 0:
        raise ValueError("n and eps must be >= 0")
    return (
        product_sales(lines, products)
        .orderBy(F.desc("sales"), name_order())
        .limit(int(n))
        .select("product_name", F.col("sales").alias("est_sales"))
    )


def approx_buyers_per_product(orders: DataFrame, lines: DataFrame, products: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct buyers per name from HLL sketches (relative standard error ~1.6% at ``lg_k=12``).

    Small groups are answered exactly: every name first gets a sketch, and a
    name whose estimate is small is recounted from its distinct buyers, which
    are few by construction.
    """
    buyers = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id"), "order_id")
        .join(products.select("product_id", "product_name"), "product_id")
        .select("product_name", "user_id")
    )
    sketched = buyers.groupBy("product_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("_est")
    )
    small = sketched.where(F.col("_est") < EXACT_BUYERS_BELOW).select(F.col("product_name").alias("_name"))
    exact_small = (
        buyers.join(small, buyers["product_name"].eqNullSafe(small["_name"]), "left_semi")
        .distinct()
        .groupBy(F.col("product_name").alias("_name"))
        .agg(F.count(F.lit(1)).alias("_exact"))
    )
    return sketched.join(exact_small, sketched["product_name"].eqNullSafe(exact_small["_name"]), "left").select(
        "product_name", F.coalesce("_exact", "_est").cast("long").alias("est_buyers")
    )


def _quantile_rows(values: DataFrame, col: str, qs, rank_error: float, out: str, out_type) -> DataFrame:
    """One row per probability in ``qs`` with its approximate quantile of ``col``."""
    acc = _accuracy(rank_error)
    probs = F.array(*[F.lit(float(q)) for q in qs])
    pairs = F.transform(F.col("_v"), lambda v, i: F.struct(F.element_at(probs, i + 1).alias("q"), v.alias("v")))
    return (
        values.agg(F.percentile_approx(col, list(qs), acc).alias("_v"))
        .select(F.explode(pairs).alias("_z"))
        .select(F.col("_z.q").alias("q"), F.col("_z.v").cast(out_type).alias(out))
    )


def approx_order_size_quantiles(lines: DataFrame, rank_error: float = 0.001, qs=ORDER_SIZE_QUANTILES) -> DataFrame:
    """Quantiles of lines per order within ``rank_error`` of the true rank."""
    return _quantile_rows(order_sizes(lines), "n_items", qs, rank_error, "est_size", T.LongType())


def approx_request_delay_quantiles(requests: DataFrame, rank_error: float = 0.001, qs=DELAY_QUANTILES) -> DataFrame:
    """Quantiles of request delay in seconds, plus the exact largest delay at q = 1.0."""
    delays = dedupe_cart_requests(requests).select(
        seconds_between(F.col("requested_at"), F.col("received_at")).alias("delay")
    )
    quantiles = _quantile_rows(delays, "delay", qs, rank_error, "est_delay_seconds", T.DoubleType())
    largest = delays.agg(F.max("delay").alias("est_delay_seconds")).select(F.lit(1.0).alias("q"), "est_delay_seconds")
    return quantiles.unionByName(largest)
