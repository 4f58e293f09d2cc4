"""Catalogue mending, names with commas in carts, and rules between aisles, on rows made up for the tests."""

from __future__ import annotations

import itertools
import random

from basketry import schemas
from basketry.operators import catalogue, mining, recommend
from basketry.plans import catalogue as catalogue_jobs
from basketry.plans.carts import parse_carts
from shop_data import data_root


def test_spellings_get_the_name_sold_most(spark):
    names = ["Café  au lait", "café au lait", " CAFÉ AU LAIT\t", "Cafe au lait", None, "café au lait", "Tea", "tea"]
    products = spark.createDataFrame([(i, n, 1, 1) for i, n in enumerate(names)], schemas.PRODUCTS)
    lines = spark.createDataFrame([(1, 0, 1, 0), (1, 0, 1, 0), (2, 0, 2, 0), (1, 1, 3, 0), (2, 5, 4, 0), (3, None, 1, 0), (3, 99, 1, 0)], schemas.ORDER_LINES)
    found = {r.product_id: (r.clean_name, r.n_spellings) for r in catalogue.unify_product_names(products, lines).collect()}
    coffee, tea = ("Café au lait", 3), ("Tea", 2)
    assert found == {0: coffee, 1: coffee, 2: coffee, 5: coffee, 3: ("Cafe au lait", 1), 4: (None, 0), 6: tea, 7: tea}
    again = spark.createDataFrame([(i, found[i][0], 1, 1) for i in found], schemas.PRODUCTS)
    assert all(r.clean_name == r.product_name for r in catalogue.unify_product_names(again, lines).collect())


def test_marked_products_get_their_aisle(spark):
    """Aisle k's products all say ``mark<k>`` beside words that the other aisles use more; 21 is the unsorted aisle, 50 is unknown."""
    chance = random.Random(5)
    aisles = spark.createDataFrame([(k, f"aisle {k}") for k in range(1, 6)] + [(21, "unsorted"), (22, "empty")], schemas.AISLES)
    common = [f"word{i}" for i in range(8)]
    rows = [(f"Mark{k} " + " ".join(chance.sample(common[k:], 3)), k) for k in range(1, 6) for _ in range(20)]
    loose = [(" ".join([*chance.sample(common, 4), f"MARK{k}"]), chance.choice([None, 21, 50])) for k in (chance.randint(1, 5) for _ in range(40))]
    odd = [(None, 21), ("", None), ("unheard of", 50)]
    products = spark.createDataFrame([(i, n, a, 1) for i, (n, a) in enumerate(rows + loose + odd)], schemas.PRODUCTS)
    found = catalogue.suggest_aisles(products, aisles).collect()
    assert len(found) == len(loose) + len(odd)
    assert all(r.aisle == f"aisle {r.aisle_id}" for r in found)
    assert all(r.product_name.endswith(f"MARK{r.aisle_id}") for r in found if "MARK" in (r.product_name or ""))
    assert catalogue.suggest_aisles(products.where("aisle_id is null or aisle_id > 5"), aisles).isEmpty()


def _read_cart(text: str | None, names: list[str]) -> tuple[list[str], int]:
    def cut(t):
        return [p for p in (p.strip("".join(map(chr, range(33)))) for p in (t or "").split(",")) if p]

    pieces, items, joined, at = cut(text), [], 0, 0
    while at < len(pieces):
        fits = [(-len(cut(n)), n) for n in names if len(cut(n)) > 1 and pieces[at : at + len(cut(n))] == cut(n)]
        less, item = min(fits, default=(-1, pieces[at]))
        joined += bool(fits)
        items.append(item)
        at -= less
    return list(dict.fromkeys(items)), joined


def test_names_with_commas_are_joined_as_in_plain_python(spark):
    chance = random.Random(3)
    names = ["a,b", "a, b", "a,b,c", "b,c", "c , a,a", "a", ",d,", "d,,a", "a,a"]
    texts = [None, "", " , ", "a", "b,a"] + [", ".join(chance.choices(["a", "b", "c", "d", "", "A"], k=chance.randint(1, 9))) for _ in range(200)]
    products = spark.createDataFrame([(i, n, 1, 1) for i, n in enumerate([*names, None])], schemas.PRODUCTS)
    requests = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(5, texts[5])], "request_id long, cart_text string")
    found = {r.cart_id: (r["items"], r.n_joined) for r in recommend.rejoin_cart_names(requests, products).collect()}
    assert found == {i: _read_cart(t, names) for i, t in enumerate(texts)}


def test_carts_without_joined_names_are_those_of_the_parser(spark):
    folder = f"{data_root()}/odd"
    parsed = {r.cart_id: r["items"] for r in parse_carts(spark, folder).collect()}
    rejoined = catalogue_jobs.rejoin_cart_names(spark, folder).collect()
    assert len(rejoined) == len(parsed)
    assert all(r["items"] == parsed[r.cart_id] for r in rejoined if r.n_joined == 0)


def test_catalogue_jobs_store_what_they_return(spark, scratch_dir):
    folder = f"{data_root()}/odd"
    for job in (catalogue_jobs.unify_product_names_job, catalogue_jobs.sort_unsorted_products_job):
        first = job(spark, folder, f"{scratch_dir}/{job.__name__}").collect()
        assert sorted(map(str, job(spark, folder, f"{scratch_dir}/{job.__name__}").collect())) == sorted(map(str, first))


def test_aisle_rules_equal_brute_force(spark):
    chance = random.Random(8)
    aisles = spark.createDataFrame([(k, f"aisle {k}") for k in range(5)], schemas.AISLES)
    products = spark.createDataFrame([(i, f"p{i}", i % 6, 1) for i in range(18)], schemas.PRODUCTS)  # aisle 5 is unknown
    bought = [(o, p) for o in range(40) for p in chance.choices(range(19), k=4)]
    lines = spark.createDataFrame([(o, p, 1, 0) for o, p in bought], schemas.ORDER_LINES)
    baskets = {}
    for o, p in bought:
        if p < 18 and p % 6 < 5:
            baskets.setdefault(o, set()).add(f"aisle {p % 6}")
    n = len(baskets)

    def freq(names):
        return sum(names <= b for b in baskets.values())

    expected = set()
    for size in range(1, 5):
        for x in map(set, itertools.combinations([f"aisle {k}" for k in range(5)], size)):
            for y in {f"aisle {k}" for k in range(5)} - x:
                both = freq(x | {y})
                if both >= 4 and both / freq(x) >= 0.4:
                    expected.add((tuple(sorted(x)), y, round(both / freq(x), 9), round(both / freq(x) / (freq({y}) / n), 9), round(both / n, 9)))
    rules = mining.association_rules(mining.aisle_baskets(lines, products, aisles), 4 / n, 0.4).collect()
    assert expected and {(tuple(r.antecedent), r.consequent[0], *(round(v, 9) for v in (r.confidence, r.lift, r.support))) for r in rules} == expected
