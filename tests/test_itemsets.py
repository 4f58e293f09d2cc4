"""Itemsets of many baskets: blocks mined on their own must together give the exact counts."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from basketry.operators import mining
from basketry.operators.itemsets import frequent_sets, numbered_baskets, order_baskets, packed_baskets


def test_sets_frequent_in_some_blocks_only_are_counted_in_all(spark):
    # Names a to f recur in every part of the range, g and h mostly in its first quarter.
    held = [[c for c, m in zip("abcdef", (1, 2, 3, 4, 5, 7)) if i % m == 0] + (["g", "h"] if i < 600 or i % 9 == 0 else []) for i in range(2400)]
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(b,) for b in held], 4), "items array<string>")
    bound = 650
    want = Counter(s for b in held for k in range(1, len(b) + 1) for s in combinations(b, k))
    pieces = packed_baskets(rows).withColumn("piece", F.monotonically_increasing_id()).localCheckpoint()
    got = {tuple(r["items"]): r["freq"] for r in frequent_sets(pieces, 2400, bound).collect()}
    assert pieces.count() == 4
    assert got == {s: n for s, n in want.items() if n >= bound}


def test_numbers_follow_the_order_of_the_names(spark):
    held = [["b", "z", "é"], [], ["a", "b"], ["Z", "a", "🍎"], ["z"]]
    rows = spark.createDataFrame(spark.sparkContext.parallelize([(b,) for b in held], 3), "items array<string>")
    numbered, names = numbered_baskets(rows)
    name = {r["item"]: r["name"] for r in names.collect()}
    assert [name[i] for i in sorted(name)] == sorted({x for b in held for x in b})
    assert sorted([name[i] for i in r["items"]] for r in numbered.collect() if r["items"]) == sorted(b for b in held if b)


def test_numbered_baskets_hold_what_named_ones_hold(spark):
    # Small batches, so that orders reach over their ends. Id 3 has no name, 4 and 5 share one, 9 is unknown.
    products = spark.createDataFrame([(1, "b"), (2, "Z"), (3, None), (4, "é"), (5, "é")], "product_id long, product_name string")
    bought = [(None, 1), (None, 2), (7, 3), (8, 9), (9, None)] + [(order, 1 + (order * line) % 5) for order in range(10, 60) for line in range(order % 13)]
    lines = spark.createDataFrame(bought + bought[:40], "order_id long, product_id long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        named, numbered = (mining.build_baskets(lines, products, numbered=n) for n in (False, True))
        baskets, names = numbered_baskets(numbered)
        name = {r["item"]: r["name"] for r in names.collect()}
        assert sorted([name[i] for i in r["items"]] for r in baskets.collect()) == sorted(r["items"] for r in named.collect() if r["items"])
        (want, n), (got, m) = (mining.frequent_itemsets_with_n(x, 0.1) for x in (named, numbered))
        assert n == m == named.count()
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_an_order_is_one_row_before_it_is_packed(spark):
    lines = spark.createDataFrame([(2, 11), (1, 12), (1, 10), (1, 12), (3, 13), (None, 10), (4, 99)], "order_id long, product_id long")
    products = spark.createDataFrame([(10, "pear"), (11, "fig"), (12, "fig"), (13, None)], "product_id long, product_name string")
    baskets = order_baskets(lines, products)
    assert {r["item"]: r["name"] for r in baskets.names.collect()} == {1: "fig", 2: "pear"}
    rows = sorted(((r["order_id"], r["items"]) for r in baskets.rows.collect()), key=str)
    assert rows == [(1, [1, 2]), (2, [1]), (3, []), (None, [2])]
