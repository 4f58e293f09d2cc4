"""Reports and mining on the tiny shop: ties, null names, unknown ids and repeated lines."""

from __future__ import annotations

import pytest

from basketry.operators import mining, sales
from compare import assert_same_rows
from fixtures import tiny_shop


@pytest.fixture(scope="module")
def shop(spark):
    return tiny_shop(spark)


def _lines(shop):
    products, orders, prior, train = shop
    return prior.unionByName(train)


def test_top_products_merges_ids_by_name_and_drops_unknown(shop):
    products = shop[0]
    got = sales.top_products(_lines(shop), products, 5).collect()
    assert_same_rows(got, [("Apple", 5), ("Pear", 4), ("Bread", 3), ("Milk", 2), (None, 1)], ordered=True)


def test_top_products_rejects_negative_n(shop):
    with pytest.raises(ValueError):
        sales.top_products(_lines(shop), shop[0], -1)


def test_orders_by_hour_counts_orders_without_lines(shop):
    assert_same_rows(sales.orders_by_hour(shop[1]).collect(), [(9, 3), (18, 2), (23, 1)], ordered=True)


def test_aisle_product_sales_counts_null_name_as_zero(shop):
    got = sales.aisle_product_sales(_lines(shop), shop[0]).collect()
    want = [(10, "Apple", 4), (10, "Pear", 4), (20, "Bread", 3), (20, "Apple", 1), (30, "Milk", 2), (50, None, 0)]
    assert_same_rows(got, want)


def test_top_products_per_aisle_keeps_ties(shop):
    got = sales.top_products_per_aisle(_lines(shop), shop[0]).collect()
    want = [(10, "Apple", 4), (10, "Pear", 4), (20, "Bread", 3), (30, "Milk", 2), (50, None, 0)]
    assert_same_rows(got, want)


def test_orders_by_weekday_returns_every_day(shop):
    assert_same_rows(sales.orders_by_weekday(shop[1]).collect(), [(0, 3), (1, 2), (6, 1)], ordered=True)


def test_order_sizes_count_repeats_and_unknown_but_not_null(shop):
    got = sales.order_sizes(_lines(shop)).collect()
    assert_same_rows(got, [(1, 6), (2, 3), (3, 3), (4, 2), (5, 2)])


def test_order_size_distribution_has_no_size_zero_for_order_without_lines(shop):
    got = sales.order_size_distribution(_lines(shop)).collect()
    assert_same_rows(got, [(2, 2), (3, 2), (6, 1)], ordered=True)


def test_top_product_in_aisle_cuts_tie_by_name(shop):
    assert_same_rows(sales.top_product_in_aisle(_lines(shop), shop[0], 10).collect(), [(10, "Apple", 4)])


def test_top_product_in_unknown_aisle_is_empty(shop):
    assert sales.top_product_in_aisle(_lines(shop), shop[0], 77).count() == 0


def test_user_purchases_uses_prior_and_train(shop):
    products, orders = shop[0], shop[1]
    got = sales.user_purchases(orders, _lines(shop), products, "1").collect()
    assert_same_rows(got, [(1, "Apple", 4), (1, "Pear", 2), (1, "Bread", 1), (1, None, 0)], ordered=True)


@pytest.mark.parametrize("text", ["abc", "1.5", "", " ", "1e3"])
def test_user_purchases_with_non_number_text_is_empty(shop, text):
    products, orders = shop[0], shop[1]
    assert sales.user_purchases(orders, _lines(shop), products, text).count() == 0


def test_user_purchases_repeated_order_row_counts_again(spark, shop):
    products, orders = shop[0], shop[1]
    doubled = orders.unionByName(orders.where("order_id = 2"))
    got = {r.product_name: r.purchases for r in sales.user_purchases(doubled, _lines(shop), products, "1").collect()}
    assert got["Apple"] == 6 and got["Bread"] == 2


def test_baskets_merge_ids_sharing_a_name(shop):
    products, _, _, train = shop
    got = mining.build_baskets(train, products).collect()
    want = [(2, ["Apple", "Bread"]), (3, ["Apple", "Bread", "Milk"]), (4, ["Milk", "Pear"]), (5, ["Bread", "Pear"])]
    assert_same_rows(got, want)


def test_frequent_itemsets_bound_is_inclusive(shop):
    products, _, _, train = shop
    got = mining.frequent_itemsets(mining.build_baskets(train, products), 0.5).collect()
    want = [(["Apple"], 2), (["Bread"], 3), (["Milk"], 2), (["Pear"], 2), (["Apple", "Bread"], 2)]
    assert_same_rows(got, want)


def test_rule_measures(shop):
    products, _, _, train = shop
    got = mining.association_rules(mining.build_baskets(train, products), 0.5, 0.4).collect()
    want = [
        (["Apple"], ["Bread"], 1.0, 1.0 / (3 / 4), 0.5),
        (["Bread"], ["Apple"], 2 / 3, (2 / 3) / (2 / 4), 0.5),
    ]
    assert_same_rows(got, want)


def test_all_subsets_guard(spark):
    baskets = spark.createDataFrame([(1, [f"n{i:02d}" for i in range(30)])], "order_id long, items array<string>")
    with pytest.raises(mining.ItemsetExplosion):
        mining.frequent_itemsets(baskets, 0.5, max_itemsets=1_000_000)
