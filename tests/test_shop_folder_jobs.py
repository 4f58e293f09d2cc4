"""Folder-level mining and cart jobs on a hand-made shop, against plain-Python brute force.

The shop is written as Parquet into a scratch folder, so the jobs run exactly
as they would over real tables: loading, schema checks, the stored rule model
and the stored suggestion table included. Its baskets are small enough that
every measure can be recounted by enumeration.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest

from basketry import schemas
from basketry.plans import carts, jobs, mining
from basketry.sources.snapshots import VersionedTable
from test_mining_bruteforce import brute_itemsets, brute_rules

# Made-up catalogue, orders and cart requests for the tests.
PRODUCTS = [
    (1, "Apple", 10, 1), (2, "Bread", 20, 2), (3, "Milk", 30, 3), (4, "Pear", 10, 1),
    (5, "Apple", 20, 2), (6, "Salt", 40, 4), (7, None, 50, None), (8, "Eggs", 30, 3),
    (9, "Flour", None, 2),
]
AISLES = [(10, "fruit"), (20, "bakery"), (30, "dairy"), (40, "pantry"), (50, "misc")]
DEPARTMENTS = [(1, "produce"), (2, "bakery"), (3, "dairy"), (4, "pantry")]
ORDERS = [
    (1, 1, "prior", 1, 0, 9, None), (2, 1, "prior", 2, 1, 10, 5.0), (3, 1, "train", 3, 2, 11, 6.0),
    (4, 2, "prior", 1, 3, 12, None), (5, 2, "train", 2, 4, 13, 7.0),
    (6, 3, "prior", 1, 5, 14, None), (7, 3, "prior", 2, 6, 15, 2.0), (7, 3, "prior", 2, 6, 15, 2.0),
    (8, 3, "train", 3, 0, 16, 3.0),
    (9, 4, "prior", 1, 1, 17, None), (10, 4, "test", 2, 2, 18, 4.0),
    (11, 5, "train", 1, 3, 19, None), (12, 6, "train", 1, 4, 20, None), (13, 6, "prior", 2, 4, 20, 1.0),
]
TRAIN = [(3, 1), (3, 2), (3, 3), (5, 5), (5, 2), (8, 3), (8, 8), (8, 2), (8, 7), (8, 99), (8, None),
         (11, 4), (11, 1), (11, 5), (11, 6), (12, 2), (12, 3), (12, 9), (12, 6), (15, 7)]
PRIOR = [(1, 1), (1, 4), (2, 3), (2, 8), (2, 2), (2, 3), (4, 6), (4, None), (6, 2), (7, 5), (7, 6),
         (9, 8), (13, 99), (14, 7), (14, 7)]
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
CART_TEXTS = [
    (1, "Apple, Bread"), (1, "Apple, Bread"), (2, "Milk"), (3, " Eggs ,Bread,,Eggs"), (4, "apple"),
    (5, None), (6, ""), (7, "Pear,Salt,Apple,Bread,Milk"), (8, "Bread\t,Milk,Flour"),
]


def _lines(rows):
    return [(o, p, i + 1, 0) for i, (o, p) in enumerate(rows)]


@pytest.fixture(scope="module")
def shop_dir(spark):
    root = tempfile.mkdtemp(prefix="basketry-shop-")
    requests = [
        (rid, 100 + rid, T0 + dt.timedelta(minutes=rid), T0 + dt.timedelta(minutes=rid + 1), text)
        for rid, text in CART_TEXTS
    ]
    tables = {
        "products": (PRODUCTS, schemas.PRODUCTS),
        "aisles": (AISLES, schemas.AISLES),
        "departments": (DEPARTMENTS, schemas.DEPARTMENTS),
        "grocery_orders": (ORDERS, schemas.ORDERS),
        "order_products_train": (_lines(TRAIN), schemas.ORDER_LINES),
        "order_products_prior": (_lines(PRIOR), schemas.ORDER_LINES),
        "cart_requests": (requests, schemas.CART_REQUESTS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


NAME = {pid: name for pid, name, _, _ in PRODUCTS}


def baskets_of(*line_tables) -> dict[int, list[str]]:
    """Per order with a line of a catalogue product, the sorted distinct non-null names of its lines."""
    out: dict[int, set] = {}
    for rows in line_tables:
        for order_id, pid in rows:
            if pid in NAME:
                names = out.setdefault(order_id, set())
                if NAME[pid] is not None:
                    names.add(NAME[pid])
    return {o: sorted(s) for o, s in out.items()}


def rules_of(baskets: dict, min_support=0.001, min_confidence=0.4) -> list[tuple]:
    local = list(baskets.values())
    return brute_rules(brute_itemsets(local, min_support), len(local), min_confidence)


def parse(text):
    if text is None:
        return []
    out = []
    for token in text.split(","):
        token = token.strip("".join(chr(c) for c in range(0x21)))
        if token and token not in out:
            out.append(token)
    return out


def recommend(cart_items: dict, rules: list[tuple], k: int = 5) -> set[tuple]:
    out = set()
    for cid, items in cart_items.items():
        cart = set(items)
        matching = [r for r in rules if set(r[0]) <= cart]
        matching.sort(key=lambda r: (-r[2], "|".join(sorted(r[0])), r[1][0]))
        for antecedent, consequent, *_ in matching[:k]:
            if consequent[0] not in cart:
                out.add((cid, consequent[0]))
    return out


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15)


def as_rule_map(rows):
    return {(tuple(r.antecedent), r.consequent[0]): (r.confidence, r.lift, r.support) for r in rows}


def assert_same_rules(got_rows, want):
    got = as_rule_map(got_rows)
    expected = {(tuple(a), c[0]): (conf, lift, sup) for a, c, conf, lift, sup in want}
    assert got.keys() == expected.keys()
    for key, measures in expected.items():
        assert all(close(x, y) for x, y in zip(got[key], measures)), key


def test_training_job_rules_and_reports(spark, shop_dir):
    want = rules_of(baskets_of(TRAIN))
    assert len(want) > 10
    rules = jobs.rule_training_job(spark, shop_dir).collect()
    assert_same_rules(rules, want)

    sizes = defaultdict(list)
    for a, c, conf, lift, sup in want:
        sizes[len(a)].append((c[0], conf, lift, sup))
    summary = {r.antecedent_size: r for r in mining.rule_size_summary(spark, shop_dir).collect()}
    assert summary.keys() == sizes.keys()
    for size, rows in sizes.items():
        got = summary[size]
        assert got.n_rules == len(rows)
        assert got.n_consequents == len({c for c, *_ in rows})
        assert close(got.min_confidence, min(r[1] for r in rows)) and close(got.max_confidence, max(r[1] for r in rows))
        assert close(got.min_lift, min(r[2] for r in rows)) and close(got.max_lift, max(r[2] for r in rows))
        assert close(got.min_support, min(r[3] for r in rows)) and close(got.max_support, max(r[3] for r in rows))


def test_rules_with_aisles_lists_every_shelf_of_the_consequent(spark, shop_dir):
    aisle_name = dict(AISLES)
    shelves = defaultdict(set)
    for _, name, aisle_id, _ in PRODUCTS:
        if name is not None and aisle_id is not None:
            shelves[name].add(aisle_id)
    want = set()
    for a, c, *_ in rules_of(baskets_of(TRAIN)):
        for aisle_id in shelves.get(c[0]) or [None]:
            want.add((tuple(a), c[0], aisle_id, aisle_name.get(aisle_id)))
    got = [(tuple(r.antecedent), r.consequent[0], r.aisle_id, r.aisle) for r in mining.rules_with_aisles(spark, shop_dir).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
    # Apple sits in two aisles and Flour in none: both cases occur.
    assert {row[1] for row in want if row[2] is None} == {"Flour"}
    assert len({row[2] for row in want if row[1] == "Apple"}) == 2


def test_cart_jobs_match_brute_force(spark, shop_dir):
    rules = rules_of(baskets_of(TRAIN))
    parsed = dict((rid, parse(text)) for rid, text in CART_TEXTS)
    want = recommend(parsed, rules)
    assert want
    got = [(r.cart_id, r.suggestion) for r in carts.recommend_products(spark, shop_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    from_text = {(r.request_id, r.suggestion) for r in carts.recommend_from_text(spark, shop_dir).collect()}
    assert from_text == want
    popularity = {r.suggestion: r.n_carts for r in carts.suggestion_popularity(spark, shop_dir).collect()}
    assert popularity == dict(Counter(s for _, s in want))
    assert sum(popularity.values()) == len(want)


def test_suggest_for_last_order_uses_each_users_latest_prior_order(spark, shop_dir):
    latest = {}
    for order_id, user_id, eval_set, number, *_ in set(ORDERS):
        if eval_set == "prior" and (user_id not in latest or number > latest[user_id][0]):
            latest[user_id] = (number, order_id)
    prior_baskets = baskets_of(PRIOR)
    user_carts = {u: prior_baskets[o] for u, (_, o) in latest.items() if prior_baskets.get(o)}
    want = recommend(user_carts, rules_of(baskets_of(TRAIN)))
    assert want
    got = [(r.user_id, r.suggestion) for r in carts.suggest_for_last_order(spark, shop_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_cart_suggestions_job_keeps_one_set_per_request_across_reruns(spark, shop_dir):
    out = tempfile.mkdtemp(prefix="basketry-suggestions-")
    rules = rules_of(baskets_of(TRAIN))
    want = recommend(dict((rid, parse(text)) for rid, text in CART_TEXTS), rules)
    first = [(r.request_id, r.suggestion) for r in jobs.cart_suggestions_job(spark, shop_dir, out_dir=out).collect()]
    again = [(r.request_id, r.suggestion) for r in jobs.cart_suggestions_job(spark, shop_dir, out_dir=out).collect()]
    assert len(first) == len(set(first)) and set(first) == want
    assert sorted(again) == sorted(first)


def test_cart_suggestions_job_returns_present_requests_and_keeps_earlier_ones(spark, shop_dir):
    out = tempfile.mkdtemp(prefix="basketry-suggestions-")
    VersionedTable(spark, out).write(spark.createDataFrame([(-5, "Salt")], "request_id long, suggestion string"))
    found = jobs.cart_suggestions_job(spark, shop_dir, out_dir=out)
    assert found.where("request_id = -5").isEmpty() and not found.isEmpty()
    assert VersionedTable(spark, out).read().where("request_id = -5").count() == 1


def test_all_order_rules_and_approximate_itemsets(spark, shop_dir):
    baskets = baskets_of(TRAIN, PRIOR)
    assert_same_rules(mining.association_rules_all_orders(spark, shop_dir, 0.1, 0.5).collect(), rules_of(baskets, 0.1, 0.5))
    n = len(baskets)
    exact = brute_itemsets(list(baskets.values()), 0.15)
    eps = 0.02
    got = {tuple(r.items): r.est_support for r in mining.approx_frequent_itemsets(spark, shop_dir, 0.15, eps).collect()}
    assert all(items in got for items in exact)
    every = brute_itemsets(list(baskets.values()), 1e-9)
    for items, est in got.items():
        true = every[items] / n
        assert true >= 0.15 - eps and abs(est - true) <= eps


def test_approx_top_products_are_within_their_error(spark, shop_dir):
    sales = Counter(NAME[pid] for _, pid in TRAIN + PRIOR if pid in NAME)
    lines = sum(sales.values())
    eps = 0.01
    got = {r.product_name: r.est_sales for r in jobs.approx_top_products(spark, shop_dir, 20, eps).collect()}
    assert got.keys() == sales.keys()
    assert all(abs(got[name] - sales[name]) <= eps * lines for name in sales)
    top2 = [r.product_name for r in jobs.approx_top_products(spark, shop_dir, 2, eps).collect()]
    ranked = sorted(sales.items(), key=lambda kv: -kv[1])
    assert len(top2) == 2 and all(sales[name] >= ranked[2][1] - eps * lines for name in top2)


def test_suggestion_hit_rate_scores_prior_rules_on_the_later_train_order(spark, shop_dir):
    distinct_orders = set(ORDERS)
    latest, train_order = {}, {}
    for order_id, user_id, eval_set, number, *_ in distinct_orders:
        if eval_set == "prior" and (user_id not in latest or number > latest[user_id][0]):
            latest[user_id] = (number, order_id)
        if eval_set == "train":
            train_order[user_id] = order_id
    prior_baskets = baskets_of(PRIOR)
    user_carts = {u: prior_baskets[o] for u, (_, o) in latest.items() if prior_baskets.get(o)}
    offered = defaultdict(set)
    for user, name in recommend(user_carts, rules_of(prior_baskets)):
        offered[user].add(name)
    train_baskets = baskets_of(TRAIN)
    per_user = []
    for user, names in offered.items():
        bought = set(train_baskets.get(train_order.get(user), []))
        if bought:
            per_user.append((len(names), len(names & bought), len(bought)))
    assert per_user and any(h for _, h, _ in per_user)
    got = carts.suggestion_hit_rate(spark, shop_dir).collect()
    assert len(got) == 1
    row = got[0]
    s, h, b = (sum(x[i] for x in per_user) for i in range(3))
    assert (row.n_users, row.n_suggestions, row.n_hits, row.n_bought) == (len(per_user), s, h, b)
    assert close(row.precision, h / s) and close(row.recall, h / b)
    assert row.users_with_hit == sum(1 for _, hits, _ in per_user if hits)
