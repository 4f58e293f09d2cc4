"""Declared schemas of the shop's tables and of the library's own outputs."""

from __future__ import annotations

from pyspark.sql import types as T

AISLES = T.StructType([
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

CART_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("cart_text", T.StringType()),
])

BASKETS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

RULES = T.StructType([
    T.StructField("antecedent", T.ArrayType(T.StringType())),
    T.StructField("consequent", T.ArrayType(T.StringType())),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
    T.StructField("support", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "grocery_orders": ORDERS,
    "order_products_prior": ORDER_LINES,
    "order_products_train": ORDER_LINES,
    "cart_requests": CART_REQUESTS,
}
