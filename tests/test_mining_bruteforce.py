"""Frequent itemsets and rules against a brute-force level-wise count in plain Python."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.sources.tables import ShopTables


def brute_itemsets(baskets: list[list[str]], min_support: float) -> dict[tuple, int]:
    n = len(baskets)
    bound = math.ceil(min_support * n)
    sets = [set(b) for b in baskets]
    frequent: dict[tuple, int] = {}
    level = {(i,): c for i, c in Counter(i for s in sets for i in s).items() if c >= bound}
    k = 1
    while level:
        frequent.update(level)
        k += 1
        items = sorted({i for key in level for i in key})
        counts: Counter = Counter()
        for s in sets:
            kept = sorted(s.intersection(items))
            for combo in combinations(kept, k):
                if all(sub in level for sub in combinations(combo, k - 1)):
                    counts[combo] += 1
        level = {c: v for c, v in counts.items() if v >= bound}
    return frequent


def brute_rules(itemsets: dict[tuple, int], n: int, min_confidence: float) -> list[tuple]:
    out = []
    for items, f_union in itemsets.items():
        if len(items) < 2:
            continue
        for y in items:
            x = tuple(i for i in items if i != y)
            confidence = f_union / itemsets[x]
            if confidence >= min_confidence:
                out.append((list(x), [y], confidence, confidence / (itemsets[(y,)] / n), f_union / n))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def train_baskets(request, spark):
    from shop_data import data_root

    t = ShopTables(spark, f"{data_root()}/{request.param}")
    return mining.build_baskets(t.train, t.products)


def test_itemsets_and_rules_match_brute_force(train_baskets):
    local = [r.items for r in train_baskets.collect()]
    expected = brute_itemsets(local, 0.01)
    got = {tuple(r.items): r.freq for r in mining.frequent_itemsets(train_baskets, 0.01).collect()}
    assert got == expected
    rules = mining.association_rules(train_baskets, 0.01, 0.3).collect()
    want = {(tuple(a), tuple(c)): (conf, lift, sup) for a, c, conf, lift, sup in brute_rules(expected, len(local), 0.3)}
    have = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support) for r in rules}
    assert have == want
    assert len(have) > 0


def test_subsets_of_frequent_sets_are_frequent(train_baskets):
    got = {tuple(r.items): r.freq for r in mining.frequent_itemsets(train_baskets, 0.01).collect()}
    for items, freq in got.items():
        for sub in combinations(items, len(items) - 1):
            if sub:
                assert got[sub] >= freq


def test_pair_counts_and_similarity_match_brute_force(train_baskets):
    local = [r.items for r in train_baskets.collect()]
    pairs = Counter(p for b in local for p in combinations(sorted(b), 2))
    got = {(r.item_a, r.item_b): r.n_orders for r in mining.pair_counts(train_baskets, 2).collect()}
    assert got == {p: c for p, c in pairs.items() if c >= 2}
    freq = Counter(i for b in local for i in b)
    scored: dict[str, list] = {}
    for (a, b), c in pairs.items():
        for x, y in ((a, b), (b, a)):
            scored.setdefault(x, []).append((-(c / math.sqrt(float(freq[x]) * float(freq[y]))), y, c))
    want = set()
    for x, rows in scored.items():
        for rank, (neg, y, c) in enumerate(sorted(rows)[:3], start=1):
            want.add((x, y, rank, c, -neg))
    have = {tuple(r) for r in mining.similar_products(train_baskets, 3).collect()}
    assert have == want


def test_support_threshold_search_matches_counts(train_baskets):
    local = [r.items for r in train_baskets.collect()]
    n = len(local)
    itemsets = brute_itemsets(local, 1.5 / n)
    rules = [r for r in brute_rules(itemsets, n, 0.4)]
    counts = sorted((round(r[4] * n) for r in rules), reverse=True)
    target = 50
    best = None
    for c in sorted(set(counts), reverse=True):
        if sum(1 for v in counts if v >= c) >= target:
            best = c
            break
    row = mining.support_threshold_search(train_baskets, target, 0.4).first()
    assert row.min_count == best
    assert row.n_rules == (sum(1 for v in counts if v >= best) if best else len(counts))


def test_support_threshold_search_never_lists_the_subsets_of_two_equal_large_baskets(spark):
    big = [f"g{i:02d}" for i in range(40)]
    baskets = spark.createDataFrame([(i, b) for i, b in enumerate([big, big] + [["a", "b"]] * 9 + [["a", "c"]] * 5)], "order_id int, items array<string>")
    # Rules: a -> b and b -> a in 9 baskets, c -> a in 5 (a -> c is below the confidence).
    assert tuple(mining.support_threshold_search(baskets, 3, 0.4).first()) == (5, 5 / 16, 3)


def test_grouped_rules_use_each_groups_own_count(spark):
    rows = [("d1", 1, ["a", "b"]), ("d1", 2, ["a", "b"]), ("d1", 3, ["a"]), ("d2", 1, ["x", "y"]), ("d2", 4, ["y"])]
    baskets = spark.createDataFrame(rows, "dept string, order_id long, items array<string>")
    got = mining.grouped_association_rules(baskets, "dept", 0.5, 0.5).collect()
    have = {(r.dept, tuple(r.antecedent), r.consequent[0]): (r.confidence, r.support) for r in got}
    assert have == {
        ("d1", ("a",), "b"): (2 / 3, 2 / 3),
        ("d1", ("b",), "a"): (1.0, 2 / 3),
        ("d2", ("x",), "y"): (1.0, 1 / 2),
        ("d2", ("y",), "x"): (1 / 2, 1 / 2),
    }


def test_holdout_counts_containing_baskets(spark):
    rules = spark.createDataFrame(
        [(["a"], ["b"], 0.5, 1.0, 0.1), (["a", "c"], ["b"], 0.5, 1.0, 0.1), (["z"], ["a"], 0.5, 1.0, 0.1)],
        "antecedent array<string>, consequent array<string>, confidence double, lift double, support double",
    )
    hold = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "c"]), (3, ["a", "b", "c"]), (4, [])], "order_id long, items array<string>")
    got = {(tuple(r.antecedent), r.n_antecedent, r.n_both, r.holdout_confidence) for r in mining.holdout_check(rules, hold).collect()}
    assert got == {(("a",), 3, 2, 2 / 3), (("a", "c"), 2, 1, 0.5), (("z",), 0, 0, None)}


def test_rules_by_lift_keeps_each_consequents_top_rules(train_baskets):
    rules = mining.association_rules(train_baskets, 0.01, 0.3)
    local = [(tuple(r.antecedent), r.consequent[0], r.confidence, r.lift, r.support) for r in rules.collect()]
    by_y: dict[str, list] = {}
    for a, y, conf, lift, sup in local:
        by_y.setdefault(y, []).append((-lift, -conf, "|".join(sorted(a)), a, conf, lift, sup))
    want = set()
    for y, rows in by_y.items():
        for rank, (_, _, _, a, conf, lift, sup) in enumerate(sorted(rows)[:2], start=1):
            want.add(((y,), rank, a, conf, lift, sup))
    got = {(tuple(r.consequent), r.rank, tuple(r.antecedent), r.confidence, r.lift, r.support) for r in mining.rules_by_lift(rules, 2).collect()}
    assert got == want
    with pytest.raises(ValueError):
        mining.rules_by_lift(rules, -1)


def test_department_share_and_pairs_match_brute_force(spark):
    from fixtures import tiny_shop

    products, orders, prior, train = tiny_shop(spark)
    lines = prior.unionByName(train)
    depts = spark.createDataFrame([(1, "fruit"), (2, "bakery"), (3, "dairy")], "department_id int, department string")
    dept_of = {r.product_id: r.department_id for r in products.collect()}
    baskets: dict[int, set] = {}
    for r in lines.collect():
        if r.product_id in dept_of:
            baskets.setdefault(r.order_id, set())
            if dept_of[r.product_id] is not None:
                baskets[r.order_id].add(dept_of[r.product_id])
    n = len(baskets)
    single = Counter(d for b in baskets.values() for d in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    names = {1: "fruit", 2: "bakery", 3: "dairy"}
    share = mining.department_basket_share(lines, products, depts).collect()
    assert {tuple(r) for r in share} == {(d, names.get(d), c, c / n) for d, c in single.items()}
    got = {tuple(r) for r in mining.department_pairs(lines, products, depts).collect()}
    want = {
        (a, names.get(a), b, names.get(b), c, c / n, c * n / (single[a] * single[b])) for (a, b), c in pairs.items()
    }
    assert got == want


@pytest.mark.parametrize("block", [2, 3, 4])
def test_big_baskets_split_into_blocks_give_the_same_pairs(spark, block):
    # Baskets of 0 to 9 names, so some sit on a block edge and some span several blocks.
    names = [f"n{i}" for i in range(9)] + ["Ä", "a b", "n1 "]
    local = [names[:m] for m in range(0, 10)] + [["n3", "n7", "Ä"], names, names[3:], ["a b"]]
    local = [sorted(set(b)) for b in local]
    baskets = spark.createDataFrame([(i, b) for i, b in enumerate(local)], "order_id int, items array<string>")
    want = Counter(p for b in local for p in combinations(b, 2))
    pairs = [tuple(r.p) for r in mining.basket_pairs(baskets, block).collect()]
    assert Counter(pairs) == want
    got = {(r.item_a, r.item_b): r.n_orders for r in mining.pair_counts(baskets, 2, block).collect()}
    assert got == {p: c for p, c in want.items() if c >= 2}
    unsplit = {tuple(r) for r in mining.similar_products(baskets, 4, 10_000).collect()}
    assert {tuple(r) for r in mining.similar_products(baskets, 4, block).collect()} == unsplit


def test_block_below_two_is_refused(spark):
    baskets = spark.createDataFrame([(1, ["a", "b"])], "order_id int, items array<string>")
    with pytest.raises(ValueError):
        mining.basket_pairs(baskets, 1)



def _rules_inside(rules, carts):
    cart_sets = [set(items) for items in carts]
    return [r for r in rules if any(set(r.antecedent) <= c for c in cart_sets)]


def as_map(rows):
    return {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support) for r in rows}


def assert_same_measures(got: dict, want: dict):
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value), key


@pytest.mark.parametrize("min_support", [0.01, 0.02])
def test_rules_inside_carts_equal_the_full_rules_they_cover(spark, train_baskets, min_support):
    from basketry.operators import recommend

    full = mining.association_rules(train_baskets, min_support, 0.3)
    local = [r.items for r in train_baskets.orderBy("order_id").collect() if r.items]
    # Carts made up for the test from basket names: leading names of baskets,
    # one cart merging three baskets, a name that is no product, an empty cart.
    cart_rows = [(i, list(b[: 1 + i % 4]) + (["not a product"] if i % 5 == 0 else [])) for i, b in enumerate(local[:40])]
    cart_rows.append((1000, sorted({x for b in local[:3] for x in b})))
    cart_rows.append((1001, []))
    carts = spark.createDataFrame(cart_rows, "cart_id long, items array<string>")
    inside = mining.rules_inside_carts(train_baskets, carts, min_support, 0.3)
    want = _rules_inside(full.collect(), [items for _, items in cart_rows])
    got = inside.collect()
    assert len(got) == len(want) > 0
    assert_same_measures(as_map(got), as_map(want))

    def ranked(rules):
        return {(r.cart_id, tuple(r.antecedent), r.consequent[0], r.rule_rank) for r in recommend.match_rules(carts, rules, 5).collect()}

    assert ranked(inside) == ranked(full)


def test_rules_inside_carts_at_a_bound_of_one_basket(spark):
    # Made-up baskets; one holds 30 names, so listing every itemset is refused.
    big = sorted(f"g{i:02d}" for i in range(30))
    local = [["a", "b", "c"], ["a", "b"], ["b", "c", "d"], ["a", "d"], big, ["a", "g01", "g02"]]
    baskets = spark.createDataFrame([(i, b) for i, b in enumerate(local)], "order_id long, items array<string>")
    with pytest.raises(mining.ItemsetExplosion):
        mining.association_rules(baskets, 0.001, 0.4, max_itemsets=1_000_000)
    cart_rows = [(1, ["a", "b"]), (2, ["g01", "g02", "a"]), (3, ["c"]), (4, ["zz"])]
    carts = spark.createDataFrame(cart_rows, "cart_id long, items array<string>")
    sets = [set(b) for b in local]
    names = sorted(set().union(*sets))
    want = {}
    for _, cart in cart_rows:
        cart = sorted(cart)
        for size in range(1, len(cart) + 1):
            for x in combinations(cart, size):
                f_x = sum(1 for s in sets if set(x) <= s)
                if f_x == 0:
                    continue
                for y in names:
                    f_xy = sum(1 for s in sets if set(x) <= s and y in s) if y not in x else 0
                    if f_xy >= 1 and f_xy / f_x >= 0.4:
                        f_y = sum(1 for s in sets if y in s)
                        want[(x, y)] = (f_xy / f_x, (f_xy / f_x) / (f_y / len(sets)), f_xy / len(sets))
    assert_same_measures(as_map(mining.rules_inside_carts(baskets, carts, 0.001, 0.4).collect()), want)
