"""Corrected cart items against comparing every item with every name."""

from __future__ import annotations

import random
import re

import pytest

from basketry.operators import spelling


def fold(text):
    return re.sub(r"[\x00-\x20]+", " ", re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", text)).lower()


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def brute_corrections(items, sales):
    """The nearest name of each item by distance, sales and code point."""
    found = {}
    for item in items:
        near = [(edits(fold(item), fold(name)), -n, name) for name, n in sales.items() if abs(len(fold(item)) - len(fold(name))) <= 2]
        if near and min(near)[0] <= 2:
            found[item] = (min(near)[2], min(near)[0])
    return found


def mistyped(chance, text, n):
    """Invented typing mistakes."""
    for _ in range(n):
        at, kind = chance.randrange(len(text) + 1), chance.choice("ird")
        text = text[:at] + (chance.choice("aeé x") if kind != "d" else "") + text[at + (kind != "i") :]
    return text


@pytest.fixture(scope="module")
def case():
    chance = random.Random(5)
    words = ["organic", "milk", "Oat", "é", "a", "whole", "bread", "\t12 oz", "Jam", "x"]
    names = {" ".join(chance.choices(words, k=chance.choice([1, 1, 2, 3, 5, 9, 16, 30]))) for _ in range(150)} | {"", "ab", "a", "A", "Jam", "jam", "JAM "}
    sales = {name: chance.choice([0, 1, 1, 5]) for name in names}
    items = {mistyped(chance, chance.choice(sorted(names)), chance.choice([0, 1, 2, 2, 3])) for _ in range(400)} | {"", "zz", "no such product"}
    return sales, sorted(items - names)


def test_nearest_names(spark, case):
    sales, items = case
    found = spelling.nearest_names(spark.createDataFrame([(i,) for i in items], "item string"), spark.createDataFrame(list(sales.items()), "product_name string, sales long")).collect()
    expected = brute_corrections(items, sales)
    assert {r.item: (r.product_name, r.distance) for r in found} == expected
    assert len(found) == len(expected)
    assert {len(fold(i)) > 64 for i in expected} == {True, False} and {d for _, d in expected.values()} == {0, 1, 2}


@pytest.mark.parametrize("length", [0, 1, 2, 3, 62, 63, 64, 65, 66, 67, 90])
def test_keys_meet_within_two_edits(length):
    chance = random.Random(length)
    for _ in range(60):
        name = "".join(chance.choices("ab ", k=length))
        item = mistyped(chance, name, 2)

        def keys(text, typed):
            reach = 2 if typed else 0
            short = set(spelling.deletion_keys(text).tolist()) if len(text) <= spelling.LONGEST_BY_DELETIONS + reach else set()
            return short | (set(spelling.part_keys(text, typed)) if len(text) > spelling.LONGEST_BY_DELETIONS - reach else set())

        assert keys(name, False) & keys(item, True)


def test_repaired_carts(spark):
    carts = spark.createDataFrame([(1, ["Nilk", "Milk", "milk", "Tea"]), (2, []), (3, ["Tea"]), (4, ["qqqqqq"])], "cart_id long, items array<string>")
    products = spark.createDataFrame([(1, "Milk"), (2, "Tea"), (3, None), (4, "Silk"), (5, "Milk")], "product_id long, product_name string")
    sales = spark.createDataFrame([("Milk", 3), ("Silk", 9)], "product_name string, sales long")
    fixes = spelling.cart_corrections(carts, products, sales)
    assert {(r.item, r.product_name, r.distance) for r in fixes.collect()} == {("Nilk", "Silk", 1), ("milk", "Milk", 0)}
    repaired = {r.cart_id: (r["items"], r.n_repaired) for r in spelling.repair_carts(carts, fixes).collect()}
    assert repaired == {1: (["Silk", "Milk", "Tea"], 2), 2: ([], 0), 3: (["Tea"], 0), 4: (["qqqqqq"], 0)}
    assert spelling.cart_corrections(carts.limit(0), products, sales).collect() == []
