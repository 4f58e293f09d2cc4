"""Stored-output jobs: reuse and refit of the rule model, idempotent upserts and merges, snapshots."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import approx, mining, quality, sales
from basketry.operators.rule_store import RuleStore, fit_or_load_rules
from basketry.plans import jobs
from basketry.sources.tables import ShopTables
from compare import assert_same_rows
from fixtures import tiny_shop


@pytest.fixture(scope="module")
def shop(spark):
    return tiny_shop(spark)


def test_rule_store_reuses_and_refits(spark, shop, scratch_dir):
    products, _, _, train = shop
    baskets = mining.build_baskets(train, products)
    path = os.path.join(scratch_dir, "model")
    first = fit_or_load_rules(baskets, path, 0.5, 0.4, source="shop")
    store = RuleStore(spark, path)
    assert store.latest()[0] == 1
    again = fit_or_load_rules(baskets, path, 0.5, 0.4, source="shop")
    assert store.latest()[0] == 1
    assert_same_rows(again.collect(), first.collect())
    tighter = fit_or_load_rules(baskets, path, 0.5, 0.9, source="shop")
    assert store.latest()[0] == 2 and tighter.count() == 1
    fit_or_load_rules(baskets, path, 0.5, 0.9, refresh=True, source="shop")
    assert store.latest()[0] == 3
    fit_or_load_rules(baskets, path, 0.5, 0.9, source="other input")
    version, settings = store.latest()
    assert version == 4 and settings["source"] == "other input" and settings["n_baskets"] == 4
    assert store.itemsets(version).count() == 5


def test_sales_merge_adds_and_ignores_a_repeated_batch(spark, shop, scratch_dir):
    products, _, prior, train = shop
    path = os.path.join(scratch_dir, "sales")
    jobs.merge_sales_batch(spark, path, prior, products, "prior")
    jobs.merge_sales_batch(spark, path, train, products, "train")
    again = jobs.merge_sales_batch(spark, path, train, products, "train")
    want = sales.product_sales(prior.unionByName(train), products)
    assert_same_rows(again.collect(), want.collect())


def test_quarantine_split_is_complete(spark, shop):
    products, orders, prior, train = shop
    lines = prior.unionByName(train)
    clean, bad = quality.quarantine_bad_lines(lines, products, orders)
    assert clean.count() + bad.count() == lines.count()
    assert_same_rows(bad.collect(), [(1, None, "null_product_id"), (1, 99, "unknown_product")])


def test_line_quality_report_has_all_checks(spark, shop):
    products, orders, prior, train = shop
    got = {r.check: r.n_rows for r in quality.line_quality_report(prior, train, orders, products).collect()}
    assert got == {
        "null_product_id": 1, "unknown_product": 1, "orphan_line": 0,
        "repeated_line": 0, "repeated_order": 0, "order_without_lines": 2,
    }


def test_sales_reports_job_overwrites_snapshots(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    first = jobs.sales_reports_job(spark, sf0001, out).count()
    second = jobs.sales_reports_job(spark, sf0001, out)
    assert second.count() == first
    hours = [json.loads(r.row_json) for r in second.where("report = 'orders_by_hour'").collect()]
    t = ShopTables(spark, sf0001)
    assert sum(h["n_orders"] for h in hours) == t.orders.count()
    assert any("order_hour_of_day" not in h for h in hours) == (t.orders.where("order_hour_of_day IS NULL").count() > 0)


def test_user_profiles_prune_to_one_user(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "profiles")
    stored = jobs.user_profiles_job(spark, sf0001, out)
    t = ShopTables(spark, sf0001)
    assert stored.count() == sales.user_purchases(t.orders, t.lines(), t.products, None, ordered=False).count()
    one = jobs.read_user_profile(spark, out, 1)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,1)]" in plan
    assert_same_rows(one.collect(), sales.user_purchases(t.orders, t.lines(), t.products, "1", ordered=False).collect())


def test_ingest_order_lines_keeps_every_row(spark, sf0001, scratch_dir):
    got = jobs.ingest_order_lines(spark, sf0001, os.path.join(scratch_dir, "curated"))
    t = ShopTables(spark, sf0001)
    assert got.count() == t.prior.count() + t.train.count()
    assert got.where("eval_set = 'train'").count() == t.train.count()


def test_approximations_meet_their_bounds(spark, sf001):
    t = ShopTables(spark, sf001)
    lines = t.lines()
    exact = (
        lines.where("product_id IS NOT NULL").join(t.orders.select("order_id", "user_id"), "order_id")
        .join(t.products, "product_id").groupBy("product_name").agg(F.countDistinct("user_id").alias("true"))
    )
    est = approx.approx_buyers_per_product(t.orders, lines, t.products)
    joined = est.join(exact, est.product_name.eqNullSafe(exact.product_name)).collect()
    assert len(joined) == est.count() == exact.count()
    for r in joined:
        assert abs(r.est_buyers - r.true) <= 0.1 * r.true
        if r.true < 100:
            assert r.est_buyers == r.true
    sizes = sorted(r.n_items for r in sales.order_sizes(lines).collect())
    m = len(sizes)
    for r in approx.approx_order_size_quantiles(lines).collect():
        lo = sum(1 for s in sizes if s < r.est_size)
        hi = sum(1 for s in sizes if s <= r.est_size)
        assert lo - 0.001 * m <= r.q * m <= hi + 0.001 * m
    delays = approx.approx_request_delay_quantiles(t.cart_requests).collect()
    assert [r.q for r in delays] == [0.5, 0.9, 0.99, 0.999, 1.0]
    assert all(a.est_delay_seconds <= b.est_delay_seconds for a, b in zip(delays, delays[1:]))


def test_model_input_changes_when_a_table_is_rewritten_in_place(spark, scratch_dir):
    from basketry.plans.mining import input_fingerprint

    def write(first: int) -> str:
        for name in ("order_products_train", "products"):
            pandas_rows = spark.range(first, first + 3).toPandas()
            os.makedirs(scratch_dir, exist_ok=True)
            pandas_rows.to_parquet(f"{scratch_dir}/{name}.parquet")
        return input_fingerprint(spark, scratch_dir)

    assert write(0) != write(1000)
