"""Basket-mining jobs over a folder of shop tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import bundles, companions, mining
from basketry.operators.itemsets import NumberedBaskets
from basketry.operators.mining import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from basketry.operators.rule_store import fit_or_load_rules
from basketry.session import job_dir
from basketry.sources.tables import ShopTables, table_path


def train_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets of the train orders: the basket miner's input."""
    t = ShopTables(spark, tables_dir)
    return mining.build_baskets(t.train, t.products)


def all_order_baskets(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame | NumberedBaskets:
    """Baskets of every order, prior and train lines together."""
    t = ShopTables(spark, tables_dir)
    return mining.build_baskets(t.lines(), t.products, numbered=numbered)


def prior_baskets(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame | NumberedBaskets:
    """Baskets of the prior orders."""
    t = ShopTables(spark, tables_dir)
    return mining.build_baskets(t.prior, t.products, numbered=numbered)


def input_fingerprint(spark: SparkSession, tables_dir: str, names=("order_products_train", "products")) -> str:
    """Names the input of a stored model: the folder, and a hash of each table's file paths, sizes and times."""
    parts = [tables_dir]
    for name in names:
        # As binary files they give one row each; what is in them isn't read unless ``content`` is asked for.
        files = spark.read.format("binaryFile").load(table_path(tables_dir, name)).select("path", "length", "modificationTime")
        digest = F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
        parts.append(f"{name}:{files.agg(digest).first()[0]}")
    return "|".join(parts)


def stored_train_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    refresh: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """Train rules from the shared rule model, fitted and stored only when absent or stale."""
    path = store_dir or job_dir(spark, "rule_model", tables_dir)
    source = input_fingerprint(spark, tables_dir)
    return fit_or_load_rules(train_baskets(spark, tables_dir), path, min_support, min_confidence, refresh, source=source)


def train_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Association rules of the train baskets, as later jobs use them: from the shared rule model."""
    return stored_train_rules(spark, tables_dir, min_support, min_confidence)


def build_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted set of distinct product names per train order."""
    return train_baskets(spark, tables_dir)


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Name sets held by enough train baskets."""
    return mining.frequent_itemsets(train_baskets(spark, tables_dir), min_support)


def association_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Single-consequent rules mined afresh from the train baskets."""
    return mining.association_rules(train_baskets(spark, tables_dir), min_support, min_confidence)


def association_rules_all_orders(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Single-consequent rules from the baskets of all orders."""
    return mining.association_rules(all_order_baskets(spark, tables_dir), min_support, min_confidence)


def frequent_itemsets_all_orders(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Name sets held by enough baskets of all orders."""
    return mining.frequent_itemsets(all_order_baskets(spark, tables_dir), min_support)


def stored_rules_all_orders(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    refresh: bool = False,
    store_dir: str | None = None,
) -> DataFrame:
    """The rules of all orders from a stored model, fitted and stored only when absent or stale."""
    path = store_dir or job_dir(spark, "rule_model_all_orders", tables_dir)
    source = input_fingerprint(spark, tables_dir, ("order_products_prior", "order_products_train", "products"))
    return fit_or_load_rules(all_order_baskets(spark, tables_dir), path, min_support, min_confidence, refresh, source=source)


def rule_size_summary_all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and measure ranges per antecedent size, for the rules of all orders."""
    return mining.rule_size_summary(stored_rules_all_orders(spark, tables_dir))


def rules_with_aisles_all_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules of all orders with the aisles that shelve each consequent name."""
    t = ShopTables(spark, tables_dir)
    return mining.rules_with_aisles(stored_rules_all_orders(spark, tables_dir), t.products, t.aisles)


def prior_rules_in_train_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often rules mined from the prior baskets hold in the later train baskets."""
    return mining.holdout_check(mining.association_rules(prior_baskets(spark, tables_dir)), train_baskets(spark, tables_dir))


def rules_per_department(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Rules mined within each department's share of the train baskets."""
    t = ShopTables(spark, tables_dir)
    baskets = mining.department_baskets(t.train, t.products)
    return mining.grouped_association_rules(baskets, "department_id", min_support, min_confidence)


def rule_holdout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the train rules hold in the prior baskets."""
    return mining.holdout_check(train_rules(spark, tables_dir), prior_baskets(spark, tables_dir, numbered=False))


def rule_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and measure ranges per antecedent size."""
    return mining.rule_size_summary(train_rules(spark, tables_dir))


def support_threshold_search(
    spark: SparkSession, tables_dir: str, target_rules: int = 100, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """The highest itemset count that still yields ``target_rules`` rules."""
    return mining.support_threshold_search(train_baskets(spark, tables_dir), target_rules, min_confidence)


def product_pair_counts(spark: SparkSession, tables_dir: str, min_orders: int = 2) -> DataFrame:
    """Orders holding each pair of names, over all orders."""
    return mining.pair_counts(all_order_baskets(spark, tables_dir), min_orders)


def similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each name's ``k`` most co-bought names."""
    return mining.similar_products(all_order_baskets(spark, tables_dir), k)


def rules_with_aisles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train rules with the aisles that shelve each consequent name."""
    t = ShopTables(spark, tables_dir)
    return mining.rules_with_aisles(train_rules(spark, tables_dir), t.products, t.aisles)


def approx_frequent_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT, eps: float = 0.0002
) -> DataFrame:
    """Frequent name sets of all orders with their support, within ``eps``.

    The sets are mined exactly at ``min_support``, which meets any error bound;
    memory is bounded by a block of baskets, not by N.
    """
    if eps < 0:
        raise ValueError("eps must be >= 0")
    itemsets, n = mining.frequent_itemsets_with_n(all_order_baskets(spark, tables_dir), min_support)
    return itemsets.select("items", (F.col("freq") / F.lit(n)).alias("est_support"))


def rules_by_lift(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
) -> DataFrame:
    """Each consequent's ``k`` rules of highest lift, mined from the baskets of all orders."""
    return mining.rules_by_lift(association_rules_all_orders(spark, tables_dir, min_support, min_confidence), k)


def department_basket_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all orders' baskets that hold each department."""
    t = ShopTables(spark, tables_dir)
    return mining.department_basket_share(t.lines(), t.products, t.departments)


def department_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments bought together in one order, with share and lift."""
    t = ShopTables(spark, tables_dir)
    return mining.department_pairs(t.lines(), t.products, t.departments)


def product_groups(spark: SparkSession, tables_dir: str, min_support: float = DEFAULT_MIN_SUPPORT, min_lift: float = 2.0) -> DataFrame:
    """Groups of products that orders hold together far more often than chance, over the baskets of all orders."""
    return bundles.product_groups(all_order_baskets(spark, tables_dir, numbered=False), min_support, min_lift)


def aisle_association_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.02, min_confidence: float = DEFAULT_MIN_CONFIDENCE) -> DataFrame:
    """Rules between aisles that train orders were bought from, to plan which shelves stand near each other."""
    t = ShopTables(spark, tables_dir)
    return mining.association_rules(mining.aisle_baskets(t.train, t.products, t.aisles), min_support, min_confidence)


def next_cart_items(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """What shoppers most often put in the cart right after each product."""
    t = ShopTables(spark, tables_dir)
    return companions.next_cart_items(t.tagged_lines(), t.products, k)


def substitute_products(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Up to ``k`` names of the same aisle to offer when a product is out of stock."""
    t = ShopTables(spark, tables_dir)
    return companions.substitute_products(t.orders, t.lines(), t.products, k)


# Reference SQL (DuckDB dialect) over views named after the tables.

NEXT_CART_ITEMS_SQL = """
WITH l AS (SELECT DISTINCT 'prior' AS s, * FROM order_products_prior UNION ALL SELECT DISTINCT 'train', * FROM order_products_train),
steps AS (SELECT product_name, lead(product_name) OVER (PARTITION BY s, order_id ORDER BY add_to_cart_order, product_id) AS next_name
          FROM l JOIN products USING (product_id) WHERE product_name IS NOT NULL),
n AS (SELECT product_name, next_name, count(*) AS n_followed FROM steps WHERE product_name <> next_name GROUP BY 1, 2)
SELECT product_name, CAST(row_number() OVER (PARTITION BY product_name ORDER BY n_followed DESC, next_name) AS INTEGER) AS rank, next_name,
       n_followed, n_followed / sum(n_followed) OVER (PARTITION BY product_name) AS share
FROM n QUALIFY rank <= 5
"""

SUBSTITUTE_PRODUCTS_SQL = """
WITH l AS (SELECT order_id, product_id FROM order_products_prior UNION ALL SELECT order_id, product_id FROM order_products_train),
h AS (SELECT DISTINCT o.user_id, l.order_id, p.product_name AS name FROM l JOIN products p USING (product_id)
      JOIN (SELECT DISTINCT order_id, user_id FROM grocery_orders) o USING (order_id) WHERE p.product_name IS NOT NULL),
u AS (SELECT DISTINCT user_id, name FROM h),
f AS (SELECT name, count(*) AS n FROM u GROUP BY 1),
shelf AS (SELECT DISTINCT x.product_name AS a, y.product_name AS b FROM products x JOIN products y ON x.aisle_id = y.aisle_id AND x.product_name <> y.product_name),
met AS (SELECT x.user_id, x.name AS a, y.name AS b FROM u x JOIN shelf ON x.name = shelf.a JOIN u y ON y.user_id = x.user_id AND y.name = shelf.b),
together AS (SELECT DISTINCT x.user_id, x.name AS a, y.name AS b, true AS t FROM h x JOIN h y ON x.user_id = y.user_id AND x.order_id = y.order_id AND x.name <> y.name),
c AS (SELECT a, b, count(*) AS n_both, count(*) FILTER (WHERE t IS NULL) AS n_customers FROM met LEFT JOIN together USING (user_id, a, b) GROUP BY 1, 2),
s AS (SELECT a, b, n_customers, n_customers / (fa.n + fb.n - n_both) AS score FROM c JOIN f fa ON fa.name = a JOIN f fb ON fb.name = b WHERE n_customers > 0)
SELECT a AS product_name, CAST(row_number() OVER (PARTITION BY a ORDER BY score DESC, b) AS INTEGER) AS rank, b AS substitute_name, n_customers, score
FROM s QUALIFY rank <= 5
"""

BUILD_BASKETS_SQL = """
SELECT l.order_id, list_sort(list(DISTINCT p.product_name) FILTER (WHERE p.product_name IS NOT NULL)) AS items
FROM order_products_train l JOIN products p USING (product_id) GROUP BY 1
"""

PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, p.product_name AS item
           FROM (SELECT order_id, product_id FROM order_products_prior UNION ALL
                 SELECT order_id, product_id FROM order_products_train) l
           JOIN products p USING (product_id) WHERE p.product_name IS NOT NULL)
SELECT a.item AS item_a, c.item AS item_b, count(*) AS n_orders
FROM b a JOIN b c ON a.order_id = c.order_id AND a.item < c.item
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SIMILAR_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT l.order_id, p.product_name AS item
           FROM (SELECT order_id, product_id FROM order_products_prior UNION ALL
                 SELECT order_id, product_id FROM order_products_train) l
           JOIN products p USING (product_id) WHERE p.product_name IS NOT NULL),
f AS (SELECT item, count(*) AS freq FROM b GROUP BY 1),
pairs AS (SELECT a.item AS product_name, c.item AS similar_name, count(*) AS n_together
          FROM b a JOIN b c ON a.order_id = c.order_id AND a.item <> c.item GROUP BY 1, 2),
scored AS (SELECT pairs.*, n_together / sqrt(fa.freq::DOUBLE * fb.freq::DOUBLE) AS score
           FROM pairs JOIN f fa ON fa.item = product_name JOIN f fb ON fb.item = similar_name),
ranked AS (SELECT product_name, similar_name,
                  CAST(row_number() OVER (PARTITION BY product_name ORDER BY score DESC, similar_name) AS INTEGER) AS rank,
                  n_together, score FROM scored)
SELECT * FROM ranked WHERE rank <= 10
"""

_ORDER_DEPARTMENTS = """
WITH d AS (SELECT DISTINCT l.order_id, p.department_id
           FROM (SELECT order_id, product_id FROM order_products_prior UNION ALL
                 SELECT order_id, product_id FROM order_products_train) l
           JOIN products p USING (product_id)),
n AS (SELECT count(DISTINCT order_id) AS n FROM d),
s AS (SELECT department_id, count(*) AS n_baskets FROM d WHERE department_id IS NOT NULL GROUP BY 1)
"""

DEPARTMENT_BASKET_SHARE_SQL = _ORDER_DEPARTMENTS + """
SELECT s.department_id, x.department, s.n_baskets, s.n_baskets / n.n AS basket_share
FROM s CROSS JOIN n LEFT JOIN departments x ON x.department_id = s.department_id
"""

DEPARTMENT_PAIRS_SQL = _ORDER_DEPARTMENTS + """,
pr AS (SELECT a.department_id AS a, b.department_id AS b, count(*) AS n_ab
       FROM d a JOIN d b ON a.order_id = b.order_id AND a.department_id < b.department_id GROUP BY 1, 2)
SELECT pr.a AS department_id_a, xa.department AS department_a, pr.b AS department_id_b, xb.department AS department_b,
       pr.n_ab AS n_baskets, pr.n_ab / n.n AS basket_share, pr.n_ab * n.n / (sa.n_baskets * sb.n_baskets) AS lift
FROM pr CROSS JOIN n JOIN s sa ON sa.department_id = pr.a JOIN s sb ON sb.department_id = pr.b
LEFT JOIN departments xa ON xa.department_id = pr.a LEFT JOIN departments xb ON xb.department_id = pr.b
"""
