"""Per-customer views: order summaries, favourite products, repeat buying and order-set checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.itemsets import numbered_products
from basketry.operators.order_lines import line_tasks
from basketry.operators.sales import distinct_orders, numbered_purchases


def user_order_summary(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per user: distinct orders, lines of those orders, distinct product names bought.

    Lines count once per order even when the orders row is repeated, and lines
    with null or unknown product ids still count as lines.
    """
    # Lines travel to their order and on to its user, each time to so many tasks that none gets
    # more as tables grow; lines and names are both counted there.
    tasks = line_tasks(lines)
    owners = orders.select("order_id", "user_id").repartition(tasks, "order_id").dropDuplicates(["order_id"])
    users = owners.select("user_id").repartition(tasks, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_orders"))
    ids = lines.select("order_id", "product_id").repartition(tasks, "order_id").join(owners, "order_id")
    bought = ids.select("user_id", "product_id").repartition(tasks, "user_id").groupBy("user_id", "product_id").agg(F.count(F.lit(1)).alias("_n"))
    n_lines = bought.groupBy("user_id").agg(F.sum("_n").alias("n_lines"))
    _, numbers = numbered_products(products)
    # A left join leaves both counts the same lines to read, so that these travel once.
    items = bought.join(numbers, "product_id", "left").select("user_id", "item").distinct()
    names = items.groupBy("user_id").agg(F.count("item").alias("n_names"))
    return (
        users.join(n_lines, "user_id", "left")
        .join(names, "user_id", "left")
        .select(
            "user_id",
            "n_orders",
            F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce("n_names", F.lit(0)).cast("long").alias("n_names"),
        )
    )


def user_top_product(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each user's most bought names (by purchases), all ties kept."""
    names, purchases = numbered_purchases(orders, lines, products)
    w = Window.partitionBy("user_id").orderBy(F.desc("purchases"))
    return (
        purchases.withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .join(names, "item", "left")
        .select("user_id", F.col("name").alias("product_name"), "purchases")
    )


def consecutive_order_overlap(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """For each order after the first: how many of the previous order's products it repeats.

    The previous order is the user's only order with ``order_number - 1``. Lines travel once,
    to their order; from there it goes to its user as a set of products and meets the one before.
    """
    tasks = line_tasks(lines)
    ids = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition(tasks, "order_id")
    sets = ids.groupBy("order_id").agg(F.collect_set("product_id").alias("_items"))
    meta = orders.select("order_id", "user_id", "order_number").repartition(tasks, "order_id").dropDuplicates(["order_id"])
    held = meta.where("user_id is not null and order_number is not null").join(sets, "order_id", "left").repartition(tasks, "user_id")
    before = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(-1, -1)
    pairs = held.withColumns({"_k": F.count(F.lit(1)).over(before), "_previous": F.first("_items").over(before)})
    sizes = pairs.where("order_number > 1 and _k = 1 and _items is not null and _previous is not null").select(
        "order_id",
        "user_id",
        "order_number",
        F.size("_items").cast("long").alias("n_current"),
        F.size("_previous").cast("long").alias("n_previous"),
        F.size(F.array_intersect("_items", "_previous")).cast("long").alias("n_common"),
    )
    return sizes.withColumn("jaccard", F.col("n_common") / (F.col("n_current") + F.col("n_previous") - F.col("n_common")))


def eval_set_consistency_check(orders: DataFrame, prior: DataFrame, train: DataFrame) -> DataFrame:
    """Orders breaking the order-set rules, one row per (order, problem)."""
    meta = distinct_orders(orders).select("order_id", "user_id", "eval_set", "order_number")
    in_prior = prior.select("order_id").distinct().withColumn("_in_prior", F.lit(True))
    in_train = train.select("order_id").distinct().withColumn("_in_train", F.lit(True))
    last = meta.groupBy("user_id").agg(F.max("order_number").alias("_last"))
    flagged = (
        meta.join(in_prior, "order_id", "left")
        .join(in_train, "order_id", "left")
        .join(last, "user_id", "left")
        .withColumn("_in_prior", F.coalesce("_in_prior", F.lit(False)))
        .withColumn("_in_train", F.coalesce("_in_train", F.lit(False)))
        .withColumn("_is_last", F.col("order_number") == F.col("_last"))
    )
    es = F.col("eval_set")
    checks = [
        ("test_has_lines", (es == "test") & (F.col("_in_prior") | F.col("_in_train"))),
        ("prior_in_train_lines", (es == "prior") & F.col("_in_train")),
        ("train_in_prior_lines", (es == "train") & F.col("_in_prior")),
        ("last_not_final", es.isin("train", "test") & ~F.col("_is_last")),
        ("final_is_prior", (es == "prior") & F.col("_is_last")),
        ("bad_eval_set", ~es.isin("prior", "train", "test")),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    return flagged.select("order_id", "user_id", "eval_set", F.explode(problems).alias("problem"))


def request_sessions(requests: DataFrame, gap_seconds: float = 1800.0, bucket_seconds: int = 3600) -> DataFrame:
    """Per-user sessions of request time: a gap of more than ``gap_seconds`` starts a new one.

    Rows are (user_id, request_id, requested_at), one per distinct request.
    A very active user must not land in one task, so the window runs per
    (user, time bucket): within a bucket each request is compared with the one
    before it, and a bucket's first request with the latest request of the
    user's previous non-empty bucket. Session numbers are offset by a running
    count over the user's buckets, whose number is bounded by the time span,
    not by the number of requests.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    bucket_us = int(bucket_seconds) * 1_000_000
    t = F.unix_micros("requested_at")
    rows = requests.select("user_id", "request_id", "requested_at", t.alias("_t"), F.floor(t / bucket_us).alias("_b"))
    in_bucket = Window.partitionBy("user_id", "_b").orderBy("_t", "request_id")
    over_buckets = Window.partitionBy("user_id").orderBy("_b")
    buckets = (
        rows.groupBy("user_id", "_b")
        .agg(F.max("_t").alias("_last"))
        .withColumn("_before", F.lag("_last").over(over_buckets))
        .drop("_last")
    )
    prev = F.coalesce(F.lag("_t").over(in_bucket), F.col("_before"))
    flagged = rows.join(buckets, ["user_id", "_b"]).withColumn(
        "_new", F.when(prev.isNull() | ((F.col("_t") - prev) > gap_us), 1).otherwise(0)
    )
    offsets = (
        flagged.groupBy("user_id", "_b")
        .agg(F.sum("_new").alias("_k"))
        .withColumn("_off", F.coalesce(F.sum("_k").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .drop("_k")
    )
    numbered = flagged.join(offsets, ["user_id", "_b"]).withColumn(
        "_session", F.col("_off") + F.sum("_new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("user_id", "_session").agg(
        F.min("requested_at").alias("session_start"),
        F.max("requested_at").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"),
    ).drop("_session")
