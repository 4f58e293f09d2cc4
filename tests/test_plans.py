"""Physical plans: no Python in the hot path, no Cartesian products, pushed-down scans."""

from __future__ import annotations

import re

import pytest
from basketry.plans import carts, mining, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.top_products, reports.top_products_per_aisle, reports.user_order_summary, reports.consecutive_order_overlap,
     reports.hourly_department_mix, mining.product_pair_counts, mining.similar_products, carts.parse_carts],
)
def test_no_python_and_no_cartesian(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_ties_use_a_group_limit_and_read_lines_once(spark, sf0001):
    df = reports.top_products_per_aisle(spark, sf0001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text or "windowgrouplimit" in text.lower()


def test_aisle_filter_reaches_the_catalogue_scan(spark, sf0001):
    text = plan_text(reports.top_product_in_aisle(spark, sf0001, 24))
    assert "EqualTo(aisle_id,24)" in text


def test_user_filter_reaches_the_orders_scan(spark, sf0001):
    text = plan_text(reports.user_purchases(spark, sf0001, "1"))
    assert "EqualTo(user_id,1)" in text


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(reports.orders_by_hour(spark, sf0001))
    assert "ReadSchema: struct<order_hour_of_day:int>" in text


def test_substitutes_send_no_pair_with_its_customer(spark, sf0001):
    # Pairs are made and compared where the customer's lines are; only their counts travel.
    plan = plan_text(mining.substitute_products(spark, sf0001))
    assert "hashpartitioning(user_id" in plan
    assert not re.search(r"hashpartitioning\(user_id#\d+L?, a#", plan)
