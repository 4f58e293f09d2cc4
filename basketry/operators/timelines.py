"""Customers' orders as timelines: how many days pass until a product is bought again.

An order's day is the running sum of days_since_prior_order over the customer's orders, in
order of order_number, then order_id. The days between two orders are the difference of their
sums. A running count of missing values tells whether one lies between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.itemsets import numbered_products
from basketry.operators.order_lines import line_tasks
from basketry.operators.sales import distinct_orders


def order_timeline(orders: DataFrame) -> DataFrame:
    """(user_id, order_id, position, day, gaps, eval_set, n_prior) for every distinct order.

    ``gaps`` counts missing day values so far, ``n_prior`` the prior orders.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number", "order_id").rowsBetween(Window.unboundedPreceding, 0)
    days = F.col("days_since_prior_order")
    return distinct_orders(orders).select(
        "user_id",
        "order_id",
        F.count(F.lit(1)).over(so_far).alias("position"),
        F.coalesce(F.sum(days).over(so_far), F.lit(0.0)).alias("day"),
        F.count_if(days.isNull()).over(so_far).alias("gaps"),
        "eval_set",
        F.count_if(F.col("eval_set") == "prior").over(so_far).alias("n_prior"),
    )


def items_on_timeline(timeline: DataFrame, lines: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row of the timeline for every order and every name it holds, as its number in ``item``.

    Lines travel twice, as numbers: to their order, then to its customer. What is grouped by
    customer afterwards needs no further shuffle.
    """
    tasks = line_tasks(lines)
    ids = lines.select("order_id", "product_id").repartition(tasks, "order_id")
    held = ids.join(numbers.where("item is not null"), "product_id").select("order_id", "item").distinct()
    return timeline.repartition(tasks, "order_id").join(held, "order_id").repartition(tasks, "user_id")


def rebuy_intervals(holdings: DataFrame) -> DataFrame:
    """``holdings`` with ``interval``, the days since the customer's order before that holds the name; null if there is none or a day value is missing."""
    before = Window.partitionBy("user_id", "item").orderBy("position")
    known = F.col("gaps") == F.lag("gaps").over(before)
    return holdings.withColumn("interval", F.when(known, F.col("day") - F.lag("day").over(before)))


def reorder_interval_by_product(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(product_name, n_intervals, median_days): the exact median of all customers' intervals for each name.

    Intervals are counted per name and length first, so a best seller reaches its last
    aggregation as a few hundred rows.
    """
    names, numbers = numbered_products(products)
    intervals = rebuy_intervals(items_on_timeline(order_timeline(orders), lines, numbers)).where("interval is not null")
    lengths = intervals.groupBy("item", "interval").agg(F.count(F.lit(1)).alias("n"))
    medians = lengths.groupBy("item").agg(F.sum("n").alias("n_intervals"), F.percentile("interval", 0.5, F.col("n")).alias("median_days"))
    return medians.join(names, "item").select(F.col("name").alias("product_name"), "n_intervals", "median_days")


def replenishment_reminders(orders: DataFrame, lines: DataFrame, products: DataFrame, min_intervals: int = 2) -> DataFrame:
    """(user_id, product_name, n_intervals, usual_days, days_since) of names that a customer usually has bought again by now.

    ``usual_days`` is the median of at least ``min_intervals`` of the customer's own intervals;
    ``days_since`` runs from their last order with the name to their final order, which lacks it.
    A missing day value in between leaves the name out.
    """
    names, numbers = numbered_products(products)
    timeline = order_timeline(orders)
    final = timeline.groupBy("user_id").agg(F.max(F.struct("position", "day", "gaps")).alias("final"))
    usual = (
        rebuy_intervals(items_on_timeline(timeline, lines, numbers))
        .groupBy("user_id", "item")
        .agg(F.count("interval").alias("n_intervals"), F.median("interval").alias("usual_days"), F.max(F.struct("position", "day", "gaps")).alias("last"))
        .where(F.col("n_intervals") >= min_intervals)
    )
    due = usual.join(final, "user_id").where("last.position < final.position and last.gaps = final.gaps")
    due = due.withColumn("days_since", F.col("final.day") - F.col("last.day")).where("days_since >= usual_days")
    return due.join(names, "item").select(
        "user_id", F.col("name").alias("product_name"), "n_intervals", "usual_days", "days_since"
    )


def reorder_features(orders: DataFrame, prior: DataFrame, train: DataFrame, products: DataFrame) -> DataFrame:
    """What is known before a customer's last train or test order about each name they bought in prior orders.

    Columns: user_id, product_name, n_history (prior orders before that one), n_orders_with
    (those holding the name), n_orders_since (those after the last with it), days_since (from
    then to the target order; null if a day value is missing), mean_position (in the cart) and
    label: whether the target holds the name, null for test orders. Lines travel to their order
    and to its customer, where the target waits with what it holds; names are numbers until then.
    """
    names, numbers = numbered_products(products)
    numbers, tasks = numbers.where("item is not null"), line_tasks(prior)
    timeline = order_timeline(orders)
    at = F.struct("position", "n_prior", "day", "gaps", "order_id", "eval_set")
    targets = timeline.where("eval_set in ('train', 'test')").groupBy("user_id").agg(F.max(at).alias("target"))
    lines = prior.select("order_id", "product_id", "add_to_cart_order").repartition(tasks, "order_id")
    held = lines.join(numbers, "product_id").groupBy("order_id", "item").agg(F.min("add_to_cart_order").alias("place"))
    past = timeline.where("eval_set = 'prior'").join(targets.select("user_id", F.col("target.position").alias("until")), "user_id").where("position < until").drop("until")
    history = past.repartition(tasks, "order_id").join(held, "order_id").repartition(tasks, "user_id")
    bought = history.groupBy("user_id", "item").agg(
        F.count(F.lit(1)).alias("n_orders_with"), F.max(F.struct("position", "n_prior", "day", "gaps")).alias("last"), F.avg("place").alias("mean_position")
    )
    ordered = train.join(numbers, "product_id").groupBy(F.col("order_id").alias("target_id")).agg(F.collect_set("item").alias("again"))
    targets = targets.withColumn("target_id", F.col("target.order_id")).join(ordered, "target_id", "left")
    return bought.join(targets, "user_id").join(names, "item").select(
        "user_id",
        F.col("name").alias("product_name"),
        F.col("target.n_prior").alias("n_history"),
        "n_orders_with",
        (F.col("target.n_prior") - F.col("last.n_prior")).alias("n_orders_since"),
        F.when(F.col("target.gaps") == F.col("last.gaps"), F.col("target.day") - F.col("last.day")).alias("days_since"),
        "mean_position",
        F.when(F.col("target.eval_set") == "train", F.coalesce(F.array_contains("again", F.col("item")).cast("int"), F.lit(0))).alias("label"),
    )
