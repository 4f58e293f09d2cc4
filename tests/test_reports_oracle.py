"""Every report job against its reference SQL, over the sf0.01 tables."""

from __future__ import annotations

import pytest

from basketry.plans import reports
from compare import assert_same_rows

# (job, reference SQL, rows are ordered)
CASES = [
    (reports.top_products, reports.TOP_PRODUCTS_SQL, True),
    (reports.orders_by_hour, reports.ORDERS_BY_HOUR_SQL, True),
    (reports.orders_by_weekday, reports.ORDERS_BY_WEEKDAY_SQL, True),
    (reports.orders_by_weekday_hour, reports.ORDERS_BY_WEEKDAY_HOUR_SQL, False),
    (reports.aisle_product_sales, reports.AISLE_PRODUCT_SALES_SQL, False),
    (reports.top_products_per_aisle, reports.TOP_PRODUCTS_PER_AISLE_SQL, False),
    (reports.top_product_in_aisle, reports.TOP_PRODUCT_IN_AISLE_SQL, True),
    (reports.order_sizes, reports.ORDER_SIZES_SQL, False),
    (reports.order_size_distribution, reports.ORDER_SIZE_DISTRIBUTION_SQL, True),
    (reports.user_purchases, reports.USER_PURCHASES_SQL, False),
    (reports.department_sales, reports.DEPARTMENT_SALES_SQL, False),
    (reports.aisle_sales, reports.AISLE_SALES_SQL, False),
    (reports.top_products_per_department, reports.TOP_PRODUCTS_PER_DEPARTMENT_SQL, False),
    (reports.top_products_by_hour, reports.TOP_PRODUCTS_BY_HOUR_SQL, False),
    (reports.top_products_by_weekday, reports.TOP_PRODUCTS_BY_WEEKDAY_SQL, False),
    (reports.order_size_by_hour, reports.ORDER_SIZE_BY_HOUR_SQL, False),
    (reports.basket_size_by_weekday_hour, reports.BASKET_SIZE_BY_WEEKDAY_HOUR_SQL, False),
    (reports.sales_by_eval_set, reports.SALES_BY_EVAL_SET_SQL, False),
    (reports.reorder_rate_by_product, reports.REORDER_RATE_BY_PRODUCT_SQL, False),
    (reports.reorder_rate_by_department, reports.REORDER_RATE_BY_DEPARTMENT_SQL, False),
    (reports.days_between_orders_distribution, reports.DAYS_BETWEEN_ORDERS_DISTRIBUTION_SQL, False),
    (reports.hourly_department_mix, reports.HOURLY_DEPARTMENT_MIX_SQL, False),
    (reports.first_order_top_products, reports.FIRST_ORDER_TOP_PRODUCTS_SQL, True),
    (reports.products_by_name, reports.PRODUCTS_BY_NAME_SQL, False),
    (reports.unsold_products, reports.UNSOLD_PRODUCTS_SQL, False),
    (reports.user_order_summary, reports.USER_ORDER_SUMMARY_SQL, False),
    (reports.user_top_product, reports.USER_TOP_PRODUCT_SQL, False),
    (reports.consecutive_order_overlap, reports.CONSECUTIVE_ORDER_OVERLAP_SQL, False),
    (reports.eval_set_consistency_check, reports.EVAL_SET_CONSISTENCY_CHECK_SQL, False),
    (reports.dedupe_orders, reports.DEDUPE_ORDERS_SQL, False),
    (reports.dedupe_cart_requests, reports.DEDUPE_CART_REQUESTS_SQL, False),
    (reports.request_arrival_order, reports.REQUEST_ARRIVAL_ORDER_SQL, False),
    (reports.union_order_lines, reports.UNION_ORDER_LINES_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request):
    from shop_data import data_root, duck_for

    folder = f"{data_root()}/{request.param}"
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, dataset, job, sql, ordered):
    folder, duck = dataset
    actual = job(spark, folder).collect()
    expected = duck.execute(sql).fetchall()
    assert_same_rows(actual, expected, ordered=ordered)
