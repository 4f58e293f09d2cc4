"""Jobs about customers against reference SQL, plain Python and their own stored tables."""

from __future__ import annotations

import numpy as np
import pytest

from basketry import schemas
from basketry.operators import bundles, segments, timelines
from basketry.operators.mining import build_baskets
from basketry.plans import jobs
from basketry.sources.clustered import ClusteredTable
from basketry.sources.tables import ShopTables
from shop_data import data_root, duck_for


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    folder = f"{data_root()}/{request.param}"
    return folder, duck_for(folder)


def test_intervals_with_gaps_and_test_orders(spark):
    """One invented customer: A on orders 1, 2, 4, 5; B on 1, 2, 3; a missing day value on order 4; the last order is a test order."""
    days = [None, 5.0, 7.0, None, 2.0, 3.0, 30.0]
    orders = spark.createDataFrame([(i, 9, "test" if i == 7 else "prior", i, 0, 0, d) for i, d in enumerate(days, 1)] + [(2, 9, "prior", 2, 0, 0, 5.0)], schemas.ORDERS)
    products = spark.createDataFrame([(1, "A", 1, 1), (2, "B", 1, 1), (3, "A", 1, 1), (4, None, 1, 1)], schemas.PRODUCTS)
    lines = spark.createDataFrame([(1, 1, 1, 0), (2, 3, 1, 0), (2, 1, 2, 0), (4, 1, 1, 0), (5, 1, 1, 0), (1, 2, 2, 0), (2, 2, 3, 0), (3, 2, 1, 0), (3, 4, 2, 0), (8, 1, 1, 0)], schemas.ORDER_LINES)
    found = timelines.reorder_interval_by_product(orders, lines, products).collect()
    assert {tuple(r) for r in found} == {("A", 2, 3.5), ("B", 2, 6.0)}
    reminders = timelines.replenishment_reminders(orders, lines, products).collect()
    assert [tuple(r) for r in reminders] == [(9, "A", 2, 3.5, 33.0)]


def test_one_customer_with_many_names(spark):
    """A history of more names than one block of pairs."""
    n = 600
    orders = spark.createDataFrame([(i, 1, "prior", i + 1, 0, 0, 1.0) for i in range(n)], schemas.ORDERS)
    products = spark.createDataFrame([(i, f"p{i:04d}", 1, 1) for i in range(n)], schemas.PRODUCTS)
    lines = spark.createDataFrame([(i, i, 1, 0) for i in range(n)], schemas.ORDER_LINES)
    pairs = bundles.first_purchase_sequences(orders, lines, products)
    assert pairs.count() == n * (n - 1) // 2
    assert pairs.where("earlier_name >= later_name or n_customers != 1 or n_reverse != 0 or share != 1").isEmpty()


def test_segments_near_the_best_of_twenty(spark):
    folder = f"{data_root()}/sf0.01"
    t = ShopTables(spark, folder)
    profiles = segments.department_profiles(t.orders, t.lines(), t.products).checkpoint()
    placed, means = segments.customer_segments(profiles)
    rows = profiles.join(placed, "user_id").toPandas()
    points, own = rows[[c for c in rows if c.startswith("department")]].to_numpy(), rows["segment"].to_numpy() - 1

    def squares(centres):
        return ((points[:, None] - centres) ** 2).sum(2)

    centres = np.array([points[own == i].mean(0) for i in range(5)])
    cost = squares(centres)[np.arange(len(own)), own].sum()
    best = np.inf
    for seed in range(20):
        tried = points[np.random.default_rng(seed).choice(len(points), 5, replace=False)]
        for _ in range(60):
            nearest = squares(tried).argmin(1)
            tried = np.array([points[nearest == i].mean(0) if (nearest == i).any() else tried[i] for i in range(5)])
        best = min(best, squares(tried).min(1).sum())
    assert np.allclose(points.sum(1), 1) and cost <= 1.05 * best
    assert np.mean(squares(centres).argmin(1) != own) <= 0.05
    stored = {r.segment: r for r in means.collect()}
    sizes = np.bincount(own)
    assert [stored[i + 1].n_customers for i in range(5)] == sizes.tolist() == sorted(sizes, reverse=True)
    assert all(np.allclose(stored[i + 1][2:], centres[i]) for i in range(5))


def test_few_different_profiles(spark):
    rows = spark.createDataFrame([(1, 1.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 1.0)], "user_id long, department_1 double, department_2 double")
    placed = {r.user_id: r.segment for r in segments.customer_segments(rows)[0].collect()}
    assert placed == {1: 1, 2: 1, 3: 2}
    assert segments.customer_segments(rows.limit(0))[0].collect() == []


def test_clustered_table(spark, scratch_dir):
    """Grouping by the key needs no shuffle; a failed write leaves the old version, another session can read it."""
    table = ClusteredTable(spark, f"file://{scratch_dir}/t", "k", 4)
    assert table.read() is None
    table.write(spark.range(100).selectExpr("id % 10 as k", "id as v"))
    with pytest.raises(Exception, match="broken"):
        table.write(spark.range(5).selectExpr("id as k", "if(id = 3, raise_error('broken'), id) as v"))
    assert table.read().count() == 100
    table.write(spark.range(20).selectExpr("id % 5 as k", "id as v"))
    elsewhere = ClusteredTable(spark.newSession(), f"file://{scratch_dir}/t", "k").read()
    grouped = elsewhere.groupBy("k").count()
    assert sorted(map(tuple, grouped.collect())) == [(i, 4) for i in range(5)]
    assert "Exchange" not in grouped._jdf.queryExecution().executedPlan().toString()


def test_facts_are_grouped_without_shuffle(spark):
    facts = jobs.order_facts_job(spark, f"{data_root()}/sf0.001")
    plan = facts.groupBy("order_id").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
