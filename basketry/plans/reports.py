"""Report jobs over a folder of shop tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import customers, quality, sales
from basketry.sources.tables import ShopTables


def top_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` product names on the most order lines, prior and train together."""
    t = ShopTables(spark, tables_dir)
    return sales.top_products(t.lines(), t.products, n)


def orders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per hour of day."""
    return sales.orders_by_hour(ShopTables(spark, tables_dir).orders)


def orders_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per weekday, busiest first."""
    return sales.orders_by_weekday(ShopTables(spark, tables_dir).orders)


def orders_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per (weekday, hour) cell."""
    return sales.orders_by_weekday_hour(ShopTables(spark, tables_dir).orders)


def aisle_product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of every product name in every aisle."""
    t = ShopTables(spark, tables_dir)
    return sales.aisle_product_sales(t.lines(), t.products)


def top_products_per_aisle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each aisle's best-selling names, ties kept."""
    t = ShopTables(spark, tables_dir)
    return sales.top_products_per_aisle(t.lines(), t.products)


def top_product_in_aisle(spark: SparkSession, tables_dir: str, aisle_id: int = 24) -> DataFrame:
    """The single best-selling name of one aisle."""
    t = ShopTables(spark, tables_dir)
    return sales.top_product_in_aisle(t.lines(), t.products, aisle_id)


def basket_size_by_weekday_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average number of distinct names per order for each weekday and hour, to plan picking staff."""
    t = ShopTables(spark, tables_dir)
    return sales.basket_size_by_weekday_hour(t.orders, t.lines(), t.products)


def order_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per order."""
    return sales.order_sizes(ShopTables(spark, tables_dir).lines())


def order_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of order sizes."""
    return sales.order_size_distribution(ShopTables(spark, tables_dir).lines())


def user_purchases(spark: SparkSession, tables_dir: str, user_id="1") -> DataFrame:
    """How often one customer bought each product name."""
    t = ShopTables(spark, tables_dir)
    return sales.user_purchases(t.orders, t.lines(), t.products, user_id)


def department_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per department."""
    t = ShopTables(spark, tables_dir)
    return sales.department_sales(t.lines(), t.products, t.departments)


def aisle_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per aisle."""
    t = ShopTables(spark, tables_dir)
    return sales.aisle_sales(t.lines(), t.products, t.aisles)


def top_products_per_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each department's best-selling names, ties kept."""
    t = ShopTables(spark, tables_dir)
    return sales.top_products_per_department(t.lines(), t.products)


def top_products_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-selling names per hour, ties kept."""
    t = ShopTables(spark, tables_dir)
    return sales.top_products_by_hour(t.orders, t.lines(), t.products)


def top_products_by_weekday(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling names per weekday."""
    t = ShopTables(spark, tables_dir)
    return sales.top_products_by_weekday(t.orders, t.lines(), t.products, n)


def order_size_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average lines per order for each hour."""
    t = ShopTables(spark, tables_dir)
    return sales.order_size_by_hour(t.orders, t.lines())


def sales_by_eval_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per name in prior orders against train orders."""
    t = ShopTables(spark, tables_dir)
    return sales.sales_by_eval_set(t.tagged_lines(), t.products)


def reorder_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each name's lines that are reorders."""
    t = ShopTables(spark, tables_dir)
    return sales.reorder_rate_by_product(t.lines(), t.products)


def reorder_rate_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each department's lines that are reorders."""
    t = ShopTables(spark, tables_dir)
    return sales.reorder_rate_by_department(t.lines(), t.products, t.departments)


def days_between_orders_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of days since the previous order."""
    return sales.days_between_orders_distribution(ShopTables(spark, tables_dir).orders)


def hourly_department_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per hour and department."""
    t = ShopTables(spark, tables_dir)
    return sales.hourly_department_mix(t.orders, t.lines(), t.products, t.departments)


def first_order_top_products(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Names most bought in first orders, with their overall sales."""
    t = ShopTables(spark, tables_dir)
    return sales.first_order_top_products(t.orders, t.lines(), t.products, n)


def products_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue ids sharing each product name."""
    return sales.products_by_name(ShopTables(spark, tables_dir).products)


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue products on no order line."""
    t = ShopTables(spark, tables_dir)
    return sales.unsold_products(t.products, t.lines())


def user_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and distinct names per customer."""
    t = ShopTables(spark, tables_dir)
    return customers.user_order_summary(t.orders, t.lines(), t.products)


def user_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most bought names, ties kept."""
    t = ShopTables(spark, tables_dir)
    return customers.user_top_product(t.orders, t.lines(), t.products)


def consecutive_order_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of the previous order each order repeats."""
    t = ShopTables(spark, tables_dir)
    return customers.consecutive_order_overlap(t.orders, t.lines())


def eval_set_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders breaking the order-set rules."""
    t = ShopTables(spark, tables_dir)
    return customers.eval_set_consistency_check(t.orders, t.prior, t.train)


def dedupe_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The orders table without re-sent copies."""
    return quality.dedupe_orders(ShopTables(spark, tables_dir).orders)


def dedupe_cart_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cart requests without re-sent copies."""
    return quality.dedupe_cart_requests(ShopTables(spark, tables_dir).cart_requests)


def request_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cart requests that arrived more than ten minutes late."""
    return quality.request_arrival_order(ShopTables(spark, tables_dir).cart_requests)


def union_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prior and train lines appended by column name."""
    t = ShopTables(spark, tables_dir)
    return t.prior.select("order_id", "product_id").unionByName(t.train.select("order_id", "product_id"))


# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the tables. Tests compare the jobs above with these.

LINES = "(SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_prior UNION ALL SELECT order_id, product_id, add_to_cart_order, reordered FROM order_products_train)"
DISTINCT_ORDERS = "(SELECT DISTINCT * FROM grocery_orders)"

TOP_PRODUCTS_SQL = f"""
SELECT p.product_name, count(*) AS sales
FROM {LINES} l JOIN products p USING (product_id)
GROUP BY p.product_name ORDER BY sales DESC, p.product_name ASC NULLS LAST LIMIT 10
"""

ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(*) AS n_orders FROM grocery_orders GROUP BY 1 ORDER BY 1 NULLS LAST
"""

ORDERS_BY_WEEKDAY_SQL = """
SELECT order_dow, count(*) AS n_orders FROM grocery_orders GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST
"""

ORDERS_BY_WEEKDAY_HOUR_SQL = """
SELECT order_dow, order_hour_of_day, count(*) AS n_orders FROM grocery_orders GROUP BY 1, 2
"""

AISLE_PRODUCT_SALES_SQL = f"""
SELECT p.aisle_id, p.product_name, count(p.product_name) AS sales
FROM {LINES} l JOIN products p USING (product_id) GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_AISLE_SQL = f"""
WITH s AS ({AISLE_PRODUCT_SALES_SQL})
SELECT aisle_id, product_name, sales FROM s
WHERE sales = (SELECT max(sales) FROM s s2 WHERE s2.aisle_id IS NOT DISTINCT FROM s.aisle_id)
"""

TOP_PRODUCT_IN_AISLE_SQL = f"""
WITH s AS ({AISLE_PRODUCT_SALES_SQL})
SELECT aisle_id, product_name, sales FROM s WHERE aisle_id = 24
ORDER BY sales DESC, product_name ASC NULLS LAST LIMIT 1
"""

ORDER_SIZES_SQL = f"SELECT order_id, count(product_id) AS n_items FROM {LINES} l GROUP BY 1"

ORDER_SIZE_DISTRIBUTION_SQL = f"""
SELECT n_items, count(*) AS n_orders FROM ({ORDER_SIZES_SQL}) GROUP BY 1 ORDER BY 1
"""

USER_PURCHASES_SQL = f"""
SELECT o.user_id, p.product_name, count(p.product_name) AS purchases
FROM grocery_orders o JOIN {LINES} l USING (order_id) JOIN products p USING (product_id)
WHERE o.user_id = 1 GROUP BY 1, 2
"""

DEPARTMENT_SALES_SQL = f"""
SELECT p.department_id, d.department, count(*) AS sales
FROM {LINES} l JOIN products p USING (product_id) LEFT JOIN departments d ON d.department_id = p.department_id
GROUP BY 1, 2
"""

AISLE_SALES_SQL = f"""
SELECT p.aisle_id, a.aisle, count(*) AS sales
FROM {LINES} l JOIN products p USING (product_id) LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_DEPARTMENT_SQL = f"""
WITH s AS (SELECT p.department_id, p.product_name, count(p.product_name) AS sales
           FROM {LINES} l JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT * FROM s WHERE sales = (SELECT max(sales) FROM s s2 WHERE s2.department_id IS NOT DISTINCT FROM s.department_id)
"""

TOP_PRODUCTS_BY_HOUR_SQL = f"""
WITH s AS (SELECT o.order_hour_of_day, p.product_name, count(*) AS sales
           FROM {LINES} l JOIN {DISTINCT_ORDERS} o USING (order_id) JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT * FROM s WHERE sales = (SELECT max(sales) FROM s s2 WHERE s2.order_hour_of_day IS NOT DISTINCT FROM s.order_hour_of_day)
"""

TOP_PRODUCTS_BY_WEEKDAY_SQL = f"""
WITH s AS (SELECT o.order_dow, p.product_name, count(*) AS sales
           FROM {LINES} l JOIN {DISTINCT_ORDERS} o USING (order_id) JOIN products p USING (product_id) GROUP BY 1, 2),
r AS (SELECT order_dow, CAST(row_number() OVER (PARTITION BY order_dow ORDER BY sales DESC, product_name ASC NULLS LAST) AS INTEGER) AS rank,
             product_name, sales FROM s)
SELECT * FROM r WHERE rank <= 10
"""

ORDER_SIZE_BY_HOUR_SQL = f"""
SELECT o.order_hour_of_day, count(*) AS n_orders, avg(s.n_items) AS avg_items
FROM ({ORDER_SIZES_SQL}) s JOIN {DISTINCT_ORDERS} o USING (order_id) GROUP BY 1
"""

SALES_BY_EVAL_SET_SQL = """
WITH l AS (SELECT 'prior' AS eval_set, product_id FROM order_products_prior
           UNION ALL SELECT 'train', product_id FROM order_products_train),
s AS (SELECT l.eval_set, p.product_name, count(*) AS sales FROM l JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT eval_set, product_name, sales, sales / sum(sales) OVER (PARTITION BY eval_set) AS share FROM s
"""

REORDER_RATE_BY_PRODUCT_SQL = f"""
SELECT p.product_name, count(*) AS n_lines, count(*) FILTER (WHERE l.reordered = 1) AS n_reordered,
       count(*) FILTER (WHERE l.reordered = 1) / count(*) AS reorder_rate
FROM {LINES} l JOIN products p USING (product_id) GROUP BY 1
"""

REORDER_RATE_BY_DEPARTMENT_SQL = f"""
SELECT p.department_id, d.department, count(*) AS n_lines, count(*) FILTER (WHERE l.reordered = 1) AS n_reordered,
       count(*) FILTER (WHERE l.reordered = 1) / count(*) AS reorder_rate
FROM {LINES} l JOIN products p USING (product_id) LEFT JOIN departments d ON d.department_id = p.department_id
GROUP BY 1, 2
"""

DAYS_BETWEEN_ORDERS_DISTRIBUTION_SQL = f"""
SELECT days_since_prior_order, count(*) AS n_orders, count(*) / sum(count(*)) OVER () AS share
FROM {DISTINCT_ORDERS} GROUP BY 1
"""

HOURLY_DEPARTMENT_MIX_SQL = f"""
WITH m AS (SELECT o.order_hour_of_day, p.department_id, count(*) AS n_lines
           FROM {LINES} l JOIN {DISTINCT_ORDERS} o USING (order_id) JOIN products p USING (product_id)
           WHERE o.order_hour_of_day IS NOT NULL GROUP BY 1, 2)
SELECT m.order_hour_of_day, m.department_id, d.department, m.n_lines,
       m.n_lines / sum(m.n_lines) OVER (PARTITION BY m.order_hour_of_day) AS share
FROM m LEFT JOIN departments d ON d.department_id = m.department_id
"""

FIRST_ORDER_TOP_PRODUCTS_SQL = f"""
SELECT p.product_name, count(*) FILTER (WHERE o.order_number = 1) AS first_sales, count(*) AS all_sales
FROM {LINES} l JOIN {DISTINCT_ORDERS} o USING (order_id) JOIN products p USING (product_id)
GROUP BY 1 HAVING first_sales > 0 ORDER BY first_sales DESC, product_name ASC NULLS LAST LIMIT 20
"""

PRODUCTS_BY_NAME_SQL = """
SELECT product_name, count(*) AS n_ids, list_sort(list(product_id)) AS product_ids FROM products GROUP BY 1
"""

UNSOLD_PRODUCTS_SQL = f"""
SELECT product_id, product_name, aisle_id, department_id FROM products
WHERE product_id NOT IN (SELECT product_id FROM {LINES} l WHERE product_id IS NOT NULL)
"""

USER_ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id FROM grocery_orders),
u AS (SELECT user_id, count(*) AS n_orders FROM o GROUP BY 1),
nl AS (SELECT o.user_id, count(*) AS n_lines FROM {LINES} l JOIN o USING (order_id) GROUP BY 1),
nn AS (SELECT o.user_id, count(DISTINCT p.product_name) AS n_names
       FROM {LINES} l JOIN o USING (order_id) JOIN products p USING (product_id) GROUP BY 1)
SELECT u.user_id, u.n_orders, coalesce(nl.n_lines, 0) AS n_lines, coalesce(nn.n_names, 0) AS n_names
FROM u LEFT JOIN nl USING (user_id) LEFT JOIN nn USING (user_id)
"""

USER_TOP_PRODUCT_SQL = f"""
WITH s AS (SELECT o.user_id, p.product_name, count(p.product_name) AS purchases
           FROM grocery_orders o JOIN {LINES} l USING (order_id) JOIN products p USING (product_id) GROUP BY 1, 2)
SELECT * FROM s WHERE purchases = (SELECT max(purchases) FROM s s2 WHERE s2.user_id = s.user_id)
"""

CONSECUTIVE_ORDER_OVERLAP_SQL = f"""
WITH o AS (SELECT DISTINCT order_id, user_id, order_number FROM grocery_orders),
items AS (SELECT DISTINCT order_id, product_id FROM {LINES} l WHERE product_id IS NOT NULL),
sz AS (SELECT order_id, count(*) AS n FROM items GROUP BY 1),
prev AS (SELECT user_id, order_number, min(order_id) AS prev_id FROM o GROUP BY 1, 2 HAVING count(*) = 1),
pairs AS (SELECT c.order_id, c.user_id, c.order_number, pr.prev_id FROM o c
          JOIN prev pr ON pr.user_id = c.user_id AND pr.order_number = c.order_number - 1 WHERE c.order_number > 1),
common AS (SELECT pairs.order_id, count(*) AS n_common FROM pairs
           JOIN items a ON a.order_id = pairs.order_id JOIN items b ON b.order_id = pairs.prev_id AND b.product_id = a.product_id
           GROUP BY 1)
SELECT pairs.order_id, pairs.user_id, pairs.order_number, sc.n AS n_current, sp.n AS n_previous,
       coalesce(common.n_common, 0) AS n_common,
       coalesce(common.n_common, 0) / (sc.n + sp.n - coalesce(common.n_common, 0)) AS jaccard
FROM pairs JOIN sz sc ON sc.order_id = pairs.order_id JOIN sz sp ON sp.order_id = pairs.prev_id
LEFT JOIN common ON common.order_id = pairs.order_id
"""

EVAL_SET_CONSISTENCY_CHECK_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, eval_set, order_number FROM grocery_orders),
lastn AS (SELECT user_id, max(order_number) AS m FROM o GROUP BY 1),
f AS (SELECT o.*, o.order_number = lastn.m AS is_last,
             order_id IN (SELECT order_id FROM order_products_prior) AS in_prior,
             order_id IN (SELECT order_id FROM order_products_train) AS in_train
      FROM o JOIN lastn USING (user_id))
SELECT order_id, user_id, eval_set, 'test_has_lines' AS problem FROM f WHERE eval_set = 'test' AND (in_prior OR in_train)
UNION ALL SELECT order_id, user_id, eval_set, 'prior_in_train_lines' FROM f WHERE eval_set = 'prior' AND in_train
UNION ALL SELECT order_id, user_id, eval_set, 'train_in_prior_lines' FROM f WHERE eval_set = 'train' AND in_prior
UNION ALL SELECT order_id, user_id, eval_set, 'last_not_final' FROM f WHERE eval_set IN ('train', 'test') AND NOT is_last
UNION ALL SELECT order_id, user_id, eval_set, 'final_is_prior' FROM f WHERE eval_set = 'prior' AND is_last
UNION ALL SELECT order_id, user_id, eval_set, 'bad_eval_set' FROM f WHERE eval_set NOT IN ('prior', 'train', 'test')
"""

DEDUPE_ORDERS_SQL = "SELECT DISTINCT * FROM grocery_orders"

DEDUPE_CART_REQUESTS_SQL = "SELECT DISTINCT * FROM cart_requests"

REQUEST_ARRIVAL_ORDER_SQL = """
SELECT request_id, requested_at, received_at,
       (epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0 AS delay_seconds
FROM (SELECT DISTINCT * FROM cart_requests)
WHERE (epoch_us(received_at) - epoch_us(requested_at)) / 1000000.0 > 600
"""

UNION_ORDER_LINES_SQL = "SELECT order_id, product_id FROM order_products_prior UNION ALL SELECT order_id, product_id FROM order_products_train"

BASKET_SIZE_BY_WEEKDAY_HOUR_SQL = """
WITH l AS (SELECT order_id, product_id FROM order_products_prior UNION ALL SELECT order_id, product_id FROM order_products_train),
n AS (SELECT order_id, count(DISTINCT product_name) AS n FROM l JOIN products USING (product_id) WHERE product_name IS NOT NULL GROUP BY 1)
SELECT order_dow, order_hour_of_day, count(*) AS n_orders, avg(n) AS avg_names FROM (SELECT DISTINCT * FROM grocery_orders) JOIN n USING (order_id) GROUP BY 1, 2
"""
