"""Lines are dealt to more tasks as they grow, and meet the catalogue where they are."""

from __future__ import annotations

import re

import pytest

from basketry.operators import customers


@pytest.fixture
def shop(spark):
    orders = [(10 * user + n, user, "prior" if n < 3 else "train", n, n, 9 + n, float(n)) for user in range(1, 6) for n in range(1, 4)]
    lines = [(order, 1 + (order * place) % 7, place, 0) for order, *_ in orders for place in range(1, 5)]
    names = [(1, "a", 1, 1), (2, "b", 1, 1), (3, "c", 2, 1), (4, "c", 2, 2), (5, None, 2, 2), (6, "d", 1, 2), (7, "e", 2, 1)]
    schema = "order_id long, user_id long, eval_set string, order_number int, order_dow int, order_hour_of_day int, days_since_prior_order double"
    return (
        spark.createDataFrame(orders, schema),
        spark.createDataFrame(lines, "order_id long, product_id long, add_to_cart_order int, reordered int").selectExpr("*", "'prior' as eval_set"),
        spark.createDataFrame(names, "product_id long, product_name string, aisle_id long, department_id long"),
        spark.createDataFrame([(1, "x"), (2, "y")], "aisle_id long, aisle string"),
        spark.createDataFrame([(1, "v"), (2, "w")], "department_id long, department string"),
    )


def test_a_product_listed_twice_counts_its_lines_once(spark, shop):
    orders, lines, products, *_ = shop
    twice = products.unionByName(products.where("product_id < 4").selectExpr("product_id", "'other' as product_name", "aisle_id", "department_id"))
    once, more = ({r["user_id"]: r for r in customers.user_order_summary(orders, lines, p).collect()} for p in (products, twice))
    assert {u: r["n_lines"] for u, r in more.items()} == {u: 12 for u in range(1, 6)} == {u: r["n_lines"] for u, r in once.items()}
    assert all(more[u]["n_names"] == once[u]["n_names"] + 1 for u in once)
