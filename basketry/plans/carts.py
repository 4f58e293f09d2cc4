"""Cart jobs over a folder of shop tables: parsing requests, matching rules, suggesting products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import mining as mining_ops
from basketry.operators import recommend, sales, spelling
from basketry.operators.mining import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from basketry.operators.rule_store import stored_rules
from basketry.plans.mining import input_fingerprint, prior_baskets, train_baskets
from basketry.session import job_dir
from basketry.sources.snapshots import VersionedTable
from basketry.sources.tables import ShopTables


def _carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.parse_carts(ShopTables(spark, tables_dir).cart_requests)


def rules_for_carts(spark: SparkSession, tables_dir: str, carts: DataFrame) -> DataFrame:
    """The train rules that matching ``carts`` needs: those whose antecedent lies inside some cart."""
    return mining_ops.rules_inside_carts(train_baskets(spark, tables_dir), carts, DEFAULT_MIN_SUPPORT, DEFAULT_MIN_CONFIDENCE)


def _stored_rules_for(spark: SparkSession, tables_dir: str, carts: DataFrame, name: str, *cart_tables: str) -> DataFrame:
    """``rules_for_carts`` from a store, mined only when absent or when a table they come from has changed."""
    source = input_fingerprint(spark, tables_dir, ("order_products_train", "products", *cart_tables))
    settings = {"min_support": DEFAULT_MIN_SUPPORT, "min_confidence": DEFAULT_MIN_CONFIDENCE, "source": source}
    return stored_rules(spark, job_dir(spark, name, tables_dir), settings, lambda: rules_for_carts(spark, tables_dir, carts))


def request_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored train rules that the cart requests can match."""
    return _stored_rules_for(spark, tables_dir, _carts(spark, tables_dir), "cart_request_rules", "cart_requests")


def parse_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One parsed cart per distinct cart request."""
    return _carts(spark, tables_dir)


def match_rules(spark: SparkSession, tables_dir: str, k: int | None = 5) -> DataFrame:
    """Each cart's ``k`` most confident matching train rules."""
    c = _carts(spark, tables_dir)
    return recommend.match_rules(c, request_rules(spark, tables_dir), k)


def recommend_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` suggestions per cart request."""
    c = _carts(spark, tables_dir)
    return recommend.recommend_products(c, request_rules(spark, tables_dir), k)


def suggest_all_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consequents of every matching rule per cart request."""
    c = _carts(spark, tables_dir)
    return recommend.suggest_all_matching(c, request_rules(spark, tables_dir))


def cart_match_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed size, matching rules and suggestions per cart request."""
    c = _carts(spark, tables_dir)
    return recommend.cart_match_stats(c, request_rules(spark, tables_dir))


def suggestion_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cart requests receive each suggested name."""
    return recommend.suggestion_popularity(recommend_products(spark, tables_dir))


def unknown_cart_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed cart items that match no catalogue name."""
    return recommend.unknown_cart_items(_carts(spark, tables_dir), ShopTables(spark, tables_dir).products)


def recommend_from_text(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Suggestions per request straight from its raw cart text."""
    t = ShopTables(spark, tables_dir)
    rules = request_rules(spark, tables_dir)
    return recommend.recommend_from_text(t.cart_requests, rules, k)


def suggest_for_last_order(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Suggestions per customer from their latest prior order."""
    t = ShopTables(spark, tables_dir)
    carts = recommend.carts_from_last_prior_order(t.orders, t.prior, t.products)
    rules = _stored_rules_for(spark, tables_dir, carts, "last_order_rules", "grocery_orders", "order_products_prior")
    return recommend.suggest_for_last_order(t.orders, t.prior, t.products, rules, k)


def suggestion_hit_rate(
    spark: SparkSession,
    tables_dir: str,
    k: int = 5,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Precision and recall of rule suggestions against what customers bought next.

    Rules are mined from the prior baskets only; each customer's cart is their
    latest prior order, and the suggestions are scored against their train
    order, which comes later. The rules never see the orders they are scored
    on, so the figures hold out by time.
    """
    t = ShopTables(spark, tables_dir)
    rules = mining_ops.association_rules(prior_baskets(spark, tables_dir), min_support, min_confidence)
    suggestions = recommend.suggest_for_last_order(t.orders, t.prior, t.products, rules, k)
    return recommend.suggestion_hit_rate(suggestions, t.orders, t.train, t.products)


def repair_carts_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every cart with its mistyped names corrected; the corrections are stored with their distances."""
    t = ShopTables(spark, tables_dir)
    carts = _carts(spark, tables_dir)
    table = VersionedTable(spark, out_dir or job_dir(spark, "cart_corrections", tables_dir))
    table.write(spelling.cart_corrections(carts, t.products, sales.product_sales(t.lines(), t.products)))
    return spelling.repair_carts(carts, table.read())


# Reference SQL (DuckDB dialect) over views named after the tables.

PARSE_CARTS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, cart_text FROM cart_requests),
t AS (SELECT request_id, u.tok, u.pos
      FROM r, LATERAL (SELECT regexp_replace(unnest(string_split(coalesce(cart_text, ''), ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS tok,
                              generate_subscripts(string_split(coalesce(cart_text, ''), ','), 1) AS pos) u),
f AS (SELECT request_id, tok, min(pos) AS pos FROM t WHERE tok <> '' GROUP BY 1, 2)
SELECT r.request_id AS cart_id, coalesce((SELECT list(tok ORDER BY pos) FROM f WHERE f.request_id = r.request_id), []) AS items
FROM r
"""

UNKNOWN_CART_ITEMS_SQL = r"""
WITH r AS (SELECT DISTINCT request_id, cart_text FROM cart_requests),
t AS (SELECT DISTINCT request_id, regexp_replace(unnest(string_split(cart_text, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
      FROM r WHERE cart_text IS NOT NULL)
SELECT item, count(DISTINCT request_id) AS n_carts FROM t
WHERE item <> '' AND item NOT IN (SELECT product_name FROM products WHERE product_name IS NOT NULL)
GROUP BY 1
"""
