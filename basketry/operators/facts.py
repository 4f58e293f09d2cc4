"""The wide table of order lines: each line once, with its order, product, aisle and department."""

from __future__ import annotations

from pyspark.sql import DataFrame

from basketry.operators.order_lines import line_tasks, sent, with_order


def order_facts(tagged_lines: DataFrame, orders: DataFrame, products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per (eval_set, order_id, add_to_cart_order); whatever has no match is null.

    ``tagged_lines`` has eval_set, the line's own table. No line is dropped but copies. Lines
    are dealt out by order once, which serves to find copies and to meet the orders; the
    catalogue is sent to them with its aisle and department names already joined.
    """
    tasks = line_tasks(tagged_lines)
    lines = tagged_lines.repartition(tasks, "order_id").dropDuplicates(["eval_set", "order_id", "add_to_cart_order"])
    catalogue = products.join(aisles, "aisle_id", "left").join(departments, "department_id", "left")
    return with_order(lines, orders.drop("eval_set"), tasks, "left").join(sent(catalogue), "product_id", "left").select(
        "eval_set", "order_id", "add_to_cart_order", "product_id", "reordered",
        "user_id", "order_number", "order_dow", "order_hour_of_day", "days_since_prior_order",
        "product_name", "aisle_id", "aisle", "department_id", "department",
    )
