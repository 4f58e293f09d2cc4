"""Cart parsing and the top-five cut: the rules are cut first, cart items removed afterwards."""

from __future__ import annotations

import pytest

from basketry.operators import recommend
from compare import assert_same_rows
from fixtures import letter_rules

CARTS = [
    (1, "A, B"),
    (2, "\tA ,A,,"),
    (3, "Z,A"),
    (4, "a"),
    (5, ""),
    (6, None),
]


@pytest.fixture(scope="module")
def requests(spark):
    rows = [(cid, 100 + cid, None, None, text) for cid, text in CARTS]
    return spark.createDataFrame(rows, "request_id long, user_id long, requested_at timestamp, received_at timestamp, cart_text string")


def test_parse_trims_control_characters_and_drops_empty_and_repeated(requests):
    got = recommend.parse_carts(requests).collect()
    assert_same_rows(got, [(1, ["A", "B"]), (2, ["A"]), (3, ["Z", "A"]), (4, ["a"]), (5, []), (6, [])])


def test_parse_keeps_inner_spaces_and_first_order(spark):
    df = spark.createDataFrame([(1, " x  y ,\x01b,x  y, c\x7f ")], "request_id long, cart_text string")
    assert recommend.parse_carts(df).first().items == ["x  y", "b", "c\x7f"]


def test_recommend_cuts_to_five_rules_before_removing_cart_items(spark, requests):
    got = recommend.recommend_products(recommend.parse_carts(requests), letter_rules(spark), 5).collect()
    want = [(1, "C"), (1, "D"), (2, "B"), (2, "C"), (2, "E"), (3, "B"), (3, "C"), (3, "E"), (3, "F")]
    assert_same_rows(got, want)


def test_match_rules_ranks_by_confidence(spark, requests):
    got = recommend.match_rules(recommend.parse_carts(requests), letter_rules(spark), 5).where("cart_id = 1").collect()
    ranked = [(r.antecedent, r.consequent[0], r.rule_rank) for r in sorted(got, key=lambda r: r.rule_rank)]
    assert ranked == [(["A"], "B", 1), (["B"], "A", 2), (["A"], "C", 3), (["A", "B"], "C", 4), (["B"], "D", 5)]


def test_match_rules_without_cut_returns_all(spark, requests):
    got = recommend.match_rules(recommend.parse_carts(requests), letter_rules(spark), None).where("cart_id = 1")
    assert got.count() == 6


def test_suggest_all_matching_is_a_superset(spark, requests):
    carts = recommend.parse_carts(requests)
    rules = letter_rules(spark)
    everything = {tuple(r) for r in recommend.suggest_all_matching(carts, rules).collect()}
    for k in (0, 1, 2, 5):
        assert {tuple(r) for r in recommend.recommend_products(carts, rules, k).collect()} <= everything
    assert (1, "E") in everything


def test_ties_break_on_antecedent_text_then_consequent(spark):
    rules = spark.createDataFrame(
        [(["B"], ["X"], 0.5, 1.0, 0.1), (["A"], ["Y"], 0.5, 1.0, 0.1), (["A"], ["X"], 0.5, 1.0, 0.1)],
        "antecedent array<string>, consequent array<string>, confidence double, lift double, support double",
    )
    carts = spark.createDataFrame([(1, ["A", "B"])], "cart_id long, items array<string>")
    got = recommend.match_rules(carts, rules, 2).orderBy("rule_rank").collect()
    assert [(r.antecedent[0], r.consequent[0]) for r in got] == [("A", "X"), ("A", "Y")]


def test_cart_match_stats_counts_zero_not_null(spark, requests):
    got = recommend.cart_match_stats(recommend.parse_carts(requests), letter_rules(spark)).collect()
    want = [(1, 2, 6, 2), (2, 1, 3, 3), (3, 2, 4, 4), (4, 1, 0, 0), (5, 0, 0, 0), (6, 0, 0, 0)]
    assert_same_rows(got, want)


def test_unknown_items_are_case_sensitive(spark, requests):
    products = spark.createDataFrame([(1, "A", 1, 1), (2, "B", 1, 1), (3, None, 1, 1)], "product_id long, product_name string, aisle_id int, department_id int")
    got = recommend.unknown_cart_items(recommend.parse_carts(requests), products).collect()
    assert_same_rows(got, [("Z", 1), ("a", 1)])
