"""Where the test tables lie, and DuckDB views over them."""

from __future__ import annotations

import os

import pytest

TABLES = [
    "aisles", "departments", "products", "grocery_orders",
    "order_products_prior", "order_products_train", "cart_requests",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duck_for(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
