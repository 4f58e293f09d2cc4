"""Data-quality operators: de-duplication, quarantine of bad lines and per-check counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import seconds_between
from basketry.operators.order_lines import line_tasks, sent, with_order

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id; copies are identical, so any copy is kept."""
    return orders.dropDuplicates(["order_id"])


def dedupe_cart_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id; copies are identical, so any copy is kept."""
    return requests.dropDuplicates(["request_id"])


def _flag_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines with ``_known_product`` and ``_known_order`` flags; only their orders are met by a shuffle."""
    tasks = line_tasks(lines)
    known_products = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    known_orders = orders.select("order_id").withColumn("_known_order", F.lit(True))
    return (
        with_order(lines.repartition(tasks, "order_id"), known_orders, tasks, "left")
        .join(sent(known_products), "product_id", "left")
        .select(*lines.columns, *[F.coalesce(c, F.lit(False)).alias(c) for c in ("_known_product", "_known_order")])
    )


def classify_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line with a ``reason`` column: the first failed check, or null for a clean line."""
    flagged = _flag_lines(lines, products, orders)
    reason = (
        F.when(F.col("product_id").isNull(), "null_product_id")
        .when(~F.col("_known_product"), "unknown_product")
        .when(~F.col("_known_order"), "orphan_line")
    )
    return flagged.withColumn("reason", reason).drop("_known_product", "_known_order")


def quarantine_bad_lines(lines: DataFrame, products: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into (clean lines, quarantined lines with order_id, product_id, reason)."""
    classified = classify_lines(lines, products, orders)
    clean = classified.where(F.col("reason").isNull()).drop("reason")
    bad = classified.where(F.col("reason").isNotNull()).select("order_id", "product_id", "reason")
    return clean, bad


def _copies_after_first(df: DataFrame) -> DataFrame:
    """Number of rows identical to an earlier row (each copy after the first)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k")).agg(
        F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("n_rows")
    )


def line_quality_report(prior: DataFrame, train: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows; all six checks always present."""
    lines = prior.select(*LINE_COLUMNS).unionByName(train.select(*LINE_COLUMNS))
    flagged = _flag_lines(lines, products, orders)
    line_counts = flagged.agg(
        F.count(F.when(F.col("product_id").isNull(), 1)).alias("null_product_id"),
        F.count(F.when(F.col("product_id").isNotNull() & ~F.col("_known_product"), 1)).alias("unknown_product"),
        F.count(F.when(~F.col("_known_order"), 1)).alias("orphan_line"),
    )
    per_line = line_counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("n_rows"))
                  for c in ("null_product_id", "unknown_product", "orphan_line")]
            )
        ).alias("c")
    ).select("c.check", "c.n_rows")
    repeated_line = _copies_after_first(lines).select(F.lit("repeated_line").alias("check"), "n_rows")
    repeated_order = _copies_after_first(orders).select(F.lit("repeated_order").alias("check"), "n_rows")

    ids = orders.where(F.col("eval_set").isin("prior", "train")).select("order_id", "eval_set").distinct()
    has_lines = (
        prior.select("order_id").distinct().withColumn("eval_set", F.lit("prior"))
        .unionByName(train.select("order_id").distinct().withColumn("eval_set", F.lit("train")))
    )
    without = ids.join(has_lines, ["order_id", "eval_set"], "left_anti").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows")
    ).select(F.lit("order_without_lines").alias("check"), "n_rows")
    return per_line.unionByName(repeated_line).unionByName(repeated_order).unionByName(without)


def request_arrival_order(requests: DataFrame, max_delay_seconds: float = 600.0) -> DataFrame:
    """Distinct requests that arrived more than ``max_delay_seconds`` after they were made."""
    distinct = dedupe_cart_requests(requests)
    delay = seconds_between(F.col("requested_at"), F.col("received_at"))
    return distinct.select("request_id", "requested_at", "received_at", delay.alias("delay_seconds")).where(
        F.col("delay_seconds") > F.lit(float(max_delay_seconds))
    )
