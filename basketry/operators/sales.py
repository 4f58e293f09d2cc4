"""Sales and order reports over order lines, orders and the product catalogue.

Reports group products by *name*, not by id: two catalogue ids with the same
name are one product, and a null name is a group of its own. One order line
is one sale.

Line tables are large and skewed (a single product can sit on a tenth of all
lines), while the catalogue is much smaller. Most reports therefore count lines
per ``product_id`` first (a partial aggregation that runs before any shuffle)
and only then join the catalogue, so the join sees one row per product instead
of one per line and the hot product never lands in a single join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import count_where, sum_where
from basketry.operators.itemsets import numbered_products
from basketry.operators.order_lines import line_tasks, sent, with_order


def name_order() -> Column:
    """Product names ascending, the null name last."""
    return F.asc_nulls_last("product_name")


def _check_n(n: int) -> None:
    if n is None or int(n) < 0:
        raise ValueError(f"n must be a whole number >= 0, got {n!r}")


def lines_per_product(lines: DataFrame, *keys: str) -> DataFrame:
    """Line counts per (``keys``, product_id), with reorder counts; null product ids dropped."""
    return (
        lines.where(F.col("product_id").isNotNull())
        .groupBy(*keys, "product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), count_where(F.col("reordered") == 1).alias("n_reordered"))
    )


def named_line_counts(lines: DataFrame, products: DataFrame, *keys: str, product_cols=("product_name",)) -> DataFrame:
    """Per-product line counts joined to the catalogue (unknown ids drop out)."""
    counts = lines_per_product(lines, *keys)
    return counts.join(products.select("product_id", *product_cols), "product_id")


def _sales(name_counted: bool) -> Column:
    """Line count of a group: every line, or only lines whose name is not null."""
    if name_counted:
        return sum_where(F.col("product_name").isNotNull(), F.col("n_lines")).alias("sales")
    return F.sum("n_lines").cast("long").alias("sales")


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per product name over all joined lines; the null name gets its real count."""
    joined = named_line_counts(lines, products)
    return joined.groupBy("product_name").agg(_sales(False))


def top_products(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` names with the most lines; ties by name, null last."""
    _check_n(n)
    return product_sales(lines, products).orderBy(F.desc("sales"), name_order()).limit(int(n))


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Orders rows per hour of day (repeats counted), by hour."""
    return (
        orders.groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy(F.asc_nulls_last("order_hour_of_day"))
    )


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    """Orders rows per weekday (0 is Sunday), busiest first, ties by weekday, null last."""
    return (
        orders.groupBy("order_dow")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy(F.desc("n_orders"), F.asc_nulls_last("order_dow"))
    )


def orders_by_weekday_hour(orders: DataFrame) -> DataFrame:
    """Orders rows per (weekday, hour) cell."""
    return orders.groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("n_orders"))


def aisle_product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (aisle_id, product_name); a null name counts 0 (it is not a sale of a name)."""
    joined = named_line_counts(lines, products, product_cols=("product_name", "aisle_id"))
    return joined.groupBy("aisle_id", "product_name").agg(_sales(True))


def _top_ties(df: DataFrame, group: str, measure: str) -> DataFrame:
    """Rows whose ``measure`` equals the highest of their ``group``; all ties kept.

    ``rank() == 1`` is planned as a window group limit, which also filters each
    partition before the shuffle, so only near-top rows of each group move.
    """
    w = Window.partitionBy(group).orderBy(F.desc(measure))
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_products_per_aisle(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each aisle's best-selling names, every tie kept, by aisle."""
    best = _top_ties(aisle_product_sales(lines, products), "aisle_id", "sales")
    return best.select("aisle_id", "product_name", "sales").orderBy(F.asc_nulls_last("aisle_id"))


def top_product_in_aisle(lines: DataFrame, products: DataFrame, aisle_id: int) -> DataFrame:
    """The one best-selling name of one aisle; a tie is cut by name, null last."""
    in_aisle = products.where(F.col("aisle_id") == F.lit(int(aisle_id)))
    return (
        aisle_product_sales(lines, in_aisle)
        .orderBy(F.desc("sales"), name_order())
        .limit(1)
        .select("aisle_id", "product_name", "sales")
    )


def order_sizes(lines: DataFrame) -> DataFrame:
    """Lines per order with a non-null product id; no join, so unknown products count."""
    return lines.groupBy("order_id").agg(F.count("product_id").alias("n_items"))


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have each size, by size."""
    return (
        order_sizes(lines)
        .groupBy("n_items")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .orderBy("n_items")
    )


def parse_user_id(user_id) -> int | None:
    """A user id given as text, or None when it is not a whole number."""
    if user_id is None:
        return None
    if isinstance(user_id, int):
        return user_id
    text = str(user_id).strip()
    body = text[1:] if text[:1] in "+-" else text
    if not body or not body.isascii() or not body.isdigit():
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


def user_purchases(orders: DataFrame, lines: DataFrame, products: DataFrame, user_id=None, ordered: bool = True) -> DataFrame:
    """How often users bought each name; ``user_id`` (text or int) picks one user, None all.

    Every orders row counts, so a repeated orders row counts its lines again.
    Text that is not a whole number selects nobody.
    """
    if user_id is not None:
        uid = parse_user_id(user_id)
        cond = F.col("user_id") == F.lit(uid) if uid is not None else F.lit(False)
        orders = orders.where(cond)
    elif not ordered:
        names, counts = numbered_purchases(orders, lines, products)
        return counts.join(names, "item", "left").select("user_id", F.col("name").alias("product_name"), "purchases")
    per_user = (
        orders.select("order_id", "user_id")
        .join(lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id"), "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    named = per_user.join(products.select("product_id", "product_name"), "product_id")
    result = named.groupBy("user_id", "product_name").agg(_sales(True).alias("purchases"))
    if ordered:
        result = result.orderBy(F.desc("purchases"), name_order())
    return result


def numbered_purchases(orders: DataFrame, lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item, name) and (user_id, item, purchases): how often each user bought each name, 0 for lines without one.

    Lines travel to their order and then to its user, each time to so many tasks that none
    gets more as the tables grow; what is grouped by user afterwards needs no further shuffle.
    """
    names, numbers = numbered_products(products)
    tasks = line_tasks(lines)
    ids = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition(tasks, "order_id")
    owned = ids.join(orders.select("order_id", "user_id").repartition(tasks, "order_id"), "order_id").select("user_id", "product_id")
    counts = owned.repartition(tasks, "user_id").join(numbers, "product_id").groupBy("user_id", "item").agg(F.count("item").alias("purchases"))
    return names, counts


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id; re-sent copies are identical, so any copy will do."""
    return orders.dropDuplicates(["order_id"])


def department_sales(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Lines per department_id (null a group) with the department's name."""
    joined = named_line_counts(lines, products, product_cols=("department_id",))
    per_dept = joined.groupBy("department_id").agg(F.sum("n_lines").cast("long").alias("sales"))
    return per_dept.join(departments, "department_id", "left").select("department_id", "department", "sales")


def aisle_sales(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Lines per aisle_id (null a group) with the aisle's name, null names included."""
    joined = named_line_counts(lines, products, product_cols=("aisle_id",))
    per_aisle = joined.groupBy("aisle_id").agg(F.sum("n_lines").cast("long").alias("sales"))
    return per_aisle.join(aisles, "aisle_id", "left").select("aisle_id", "aisle", "sales")


def top_products_per_department(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each department's best-selling names, all ties kept; a null name counts 0."""
    joined = named_line_counts(lines, products, product_cols=("product_name", "department_id"))
    sales = joined.groupBy("department_id", "product_name").agg(_sales(True))
    return _top_ties(sales, "department_id", "sales").select("department_id", "product_name", "sales")


def _line_counts_by_order_attr(orders: DataFrame, lines: DataFrame, products: DataFrame, attr: str) -> DataFrame:
    """Line counts per (order attribute, product_name) over distinct orders."""
    order_attr = distinct_orders(orders).select("order_id", attr)
    per_attr = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(order_attr, "order_id")
        .groupBy(attr, "product_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    named = per_attr.join(products.select("product_id", "product_name"), "product_id")
    return named.groupBy(attr, "product_name").agg(_sales(False))


def top_products_by_hour(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Best-selling names per hour of day, all ties kept."""
    sales = _line_counts_by_order_attr(orders, lines, products, "order_hour_of_day")
    return _top_ties(sales, "order_hour_of_day", "sales").select("order_hour_of_day", "product_name", "sales")


def top_products_by_weekday(orders: DataFrame, lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling names per weekday, ranked 1..n (ties by name, null last)."""
    _check_n(n)
    sales = _line_counts_by_order_attr(orders, lines, products, "order_dow")
    w = Window.partitionBy("order_dow").orderBy(F.desc("sales"), name_order())
    return (
        sales.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(n))
        .select("order_dow", "rank", "product_name", "sales")
    )


def order_size_by_hour(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Average lines per order (orders with at least one line) for each hour of day."""
    sizes = order_sizes(lines)
    hours = distinct_orders(orders).select("order_id", "order_hour_of_day")
    return (
        sizes.join(hours, "order_id")
        .groupBy("order_hour_of_day")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.avg("n_items").alias("avg_items"))
    )


def sales_by_eval_set(tagged_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line counts per (eval_set, product_name) and their share of the set's joined lines."""
    joined = named_line_counts(tagged_lines, products, "eval_set")
    sales = joined.groupBy("eval_set", "product_name").agg(_sales(False))
    totals = sales.groupBy("eval_set").agg(F.sum("sales").alias("_total"))
    return sales.join(totals, "eval_set").select(
        "eval_set", "product_name", "sales", (F.col("sales") / F.col("_total")).alias("share")
    )


def reorder_rate_by_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Share of each name's lines that are reorders."""
    joined = named_line_counts(lines, products)
    return (
        joined.groupBy("product_name")
        .agg(F.sum("n_lines").cast("long").alias("n_lines"), F.sum("n_reordered").cast("long").alias("n_reordered"))
        .withColumn("reorder_rate", F.col("n_reordered") / F.col("n_lines"))
    )


def reorder_rate_by_department(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Share of each department's lines that are reorders, with the department's name."""
    joined = named_line_counts(lines, products, product_cols=("department_id",))
    per_dept = (
        joined.groupBy("department_id")
        .agg(F.sum("n_lines").cast("long").alias("n_lines"), F.sum("n_reordered").cast("long").alias("n_reordered"))
        .withColumn("reorder_rate", F.col("n_reordered") / F.col("n_lines"))
    )
    return per_dept.join(departments, "department_id", "left").select(
        "department_id", "department", "n_lines", "n_reordered", "reorder_rate"
    )


def days_between_orders_distribution(orders: DataFrame) -> DataFrame:
    """Histogram of days_since_prior_order over distinct orders, with each value's share."""
    distinct = distinct_orders(orders)
    total = distinct.agg(F.count(F.lit(1))).scalar()
    return (
        distinct.groupBy("days_since_prior_order")
        .agg(F.count(F.lit(1)).alias("n_orders"))
        .withColumn("share", F.col("n_orders") / total)
    )


def hourly_department_mix(orders: DataFrame, lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Line counts per (hour, department) over orders with a known hour, with the hour's share."""
    tasks = line_tasks(lines)
    ids = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition(tasks, "order_id")
    mix = (
        with_order(ids, orders.select("order_id", "order_hour_of_day"), tasks)
        .where(F.col("order_hour_of_day").isNotNull())
        .join(sent(products.select("product_id", "department_id")), "product_id")
        .groupBy("order_hour_of_day", "department_id")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    totals = mix.groupBy("order_hour_of_day").agg(F.sum("n_lines").alias("_total"))
    return (
        mix.join(totals, "order_hour_of_day")
        .join(departments, "department_id", "left")
        .select(
            "order_hour_of_day", "department_id", "department", "n_lines",
            (F.col("n_lines") / F.col("_total")).alias("share"),
        )
    )


def first_order_top_products(orders: DataFrame, lines: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """Names most bought in customers' first orders, with their sales over all orders."""
    _check_n(n)
    tasks = line_tasks(lines)
    ids = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition(tasks, "order_id")
    per_product = (
        with_order(ids, orders.select("order_id", (F.col("order_number") == 1).alias("_first")), tasks)
        .groupBy("product_id")
        .agg(
            count_where(F.col("_first")).alias("first_lines"),
            F.count(F.lit(1)).alias("all_lines"),
        )
    )
    named = per_product.join(products.select("product_id", "product_name"), "product_id")
    return (
        named.groupBy("product_name")
        .agg(F.sum("first_lines").cast("long").alias("first_sales"), F.sum("all_lines").cast("long").alias("all_sales"))
        .where(F.col("first_sales") > 0)
        .orderBy(F.desc("first_sales"), name_order())
        .limit(int(n))
    )


def products_by_name(products: DataFrame) -> DataFrame:
    """Catalogue ids per product name (null name one group), ids sorted."""
    return products.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids"),
    )


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue rows whose product_id is on no order line."""
    sold = lines.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return products.join(sold, "product_id", "left_anti").select(
        "product_id", "product_name", "aisle_id", "department_id"
    )


def merge_sales(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Add a batch's per-name sales to stored per-name sales (the null name is a key too)."""
    if current is None:
        return batch.select("product_name", "sales")
    a = current.select(F.col("product_name").alias("_a"), F.col("sales").alias("_sa"))
    b = batch.select(F.col("product_name").alias("_b"), F.col("sales").alias("_sb"))
    return a.join(b, a["_a"].eqNullSafe(b["_b"]), "full").select(
        F.when(F.col("_sa").isNotNull(), F.col("_a")).otherwise(F.col("_b")).alias("product_name"),
        (F.coalesce("_sa", F.lit(0)) + F.coalesce("_sb", F.lit(0))).cast("long").alias("sales"),
    )


def basket_size_by_weekday_hour(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """(order_dow, order_hour_of_day, n_orders, avg_names): distinct product names per order; orders without any take no part."""
    names = products.where("product_name is not null").select("product_id", "product_name")
    sizes = lines.join(names, "product_id").groupBy("order_id").agg(F.count_distinct("product_name").alias("n_names"))
    return distinct_orders(orders).join(sizes, "order_id").groupBy("order_dow", "order_hour_of_day").agg(F.count(F.lit(1)).alias("n_orders"), F.avg("n_names").alias("avg_names"))
