"""Products that belong together over time: bundles bought in one order, and what customers take up later."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.components import connected_components
from basketry.operators.mining import DEFAULT_MIN_SUPPORT, basket_pairs, item_frequencies, min_count, pair_counts
from basketry.operators.sales import distinct_orders
from basketry.session import ensure_checkpoint_dir


def product_links(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT, min_lift: float = 2.0) -> DataFrame:
    """(a, b) for names that enough baskets hold together, and ``min_lift`` times more often than by chance.

    A pair is no more frequent than its names, so rare names leave the baskets before any pair is made.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must be in (0, 1], got {min_support}")
    ensure_checkpoint_dir(baskets.sparkSession)
    baskets = baskets.select("order_id", "items").checkpoint()
    n = baskets.count()
    bound = max(1, min_count(min_support, n))
    frequent = item_frequencies(baskets).where(F.col("freq") >= bound).checkpoint()
    items = baskets.select("order_id", F.explode("items").alias("item")).join(frequent, "item")
    common = items.groupBy("order_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    together = pair_counts(common, bound)
    for side in ("a", "b"):
        together = together.join(frequent.select(F.col("item").alias(f"item_{side}"), F.col("freq").alias(f"freq_{side}")), f"item_{side}")
    expected = F.lit(float(min_lift)) * F.col("freq_a") * F.col("freq_b")
    return together.where(F.col("n_orders") * F.lit(n) >= expected).select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))


def product_groups(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT, min_lift: float = 2.0) -> DataFrame:
    """(product_name, group_name, n_names): names connected through ``product_links``, called after the group's first name."""
    members = connected_components(product_links(baskets, min_support, min_lift)).withColumnsRenamed({"member": "product_name", "component": "group_name"})
    sizes = members.groupBy("group_name").agg(F.count(F.lit(1)).alias("n_names"))
    return members.join(sizes, "group_name").select("product_name", "group_name", "n_names")


def first_purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(user_id, product_name, first): the lowest order_number of a customer's orders with each name."""
    owned = lines.where("product_id is not null").select("order_id", "product_id").join(distinct_orders(orders).select("order_id", "user_id", "order_number"), "order_id")
    per_id = owned.groupBy("user_id", "product_id").agg(F.min("order_number").alias("first"))
    named = per_id.join(products.where("product_name is not null").select("product_id", "product_name"), "product_id")
    return named.groupBy("user_id", "product_name").agg(F.min("first").alias("first"))


def first_purchase_sequences(orders: DataFrame, lines: DataFrame, products: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(earlier_name, later_name, n_customers, n_reverse, share) of names that customers first buy one after the other.

    ``n_customers`` bought earlier_name first in a lower order_number than later_name, ``n_reverse``
    the other way round; ``share`` is n_customers among all buyers of earlier_name. A pair needs
    ``min_share`` of all customers. Names that fewer have bought drop out before pairs are made;
    the others are numbered, and a customer with very many of them is worked on by several tasks.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be in (0, 1], got {min_share}")
    ensure_checkpoint_dir(orders.sparkSession)
    firsts = first_purchases(orders, lines, products).checkpoint()
    bound = F.lit(float(min_share)) * F.lit(orders.agg(F.count_distinct("user_id")).first()[0])
    buyers = firsts.groupBy("product_name").agg(F.count(F.lit(1)).alias("n_buyers")).where(F.col("n_buyers") >= bound)
    buyers = buyers.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    histories = firsts.join(buyers.select("product_name", "id"), "product_name").groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("id", "first"))).alias("items"))
    a, b = F.col("p.a.first"), F.col("p.b.first")
    counted = (
        basket_pairs(histories)
        .groupBy(F.col("p.a.id").alias("a"), F.col("p.b.id").alias("b"))
        .agg(F.count_if(a < b).alias("n_ab"), F.count_if(b < a).alias("n_ba"))
        .where((F.col("n_ab") >= bound) | (F.col("n_ba") >= bound))
    )
    ways = F.array(F.struct(F.col("a"), F.col("b"), F.col("n_ab").alias("n"), F.col("n_ba").alias("r")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("n_ba").alias("n"), F.col("n_ab").alias("r")))
    return (
        counted.select(F.inline(ways))
        .where(F.col("n") >= bound)
        .join(buyers.select(F.col("id").alias("a"), F.col("product_name").alias("earlier_name"), "n_buyers"), "a")
        .join(buyers.select(F.col("id").alias("b"), F.col("product_name").alias("later_name")), "b")
        .select("earlier_name", "later_name", F.col("n").alias("n_customers"), F.col("r").alias("n_reverse"), (F.col("n") / F.col("n_buyers")).alias("share"))
    )
