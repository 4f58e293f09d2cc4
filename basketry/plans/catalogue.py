"""Jobs that mend the catalogue and the names in carts: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import catalogue, recommend
from basketry.plans.customers import published
from basketry.session import job_dir
from basketry.sources.tables import ShopTables


def unify_product_names_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored catalogue with one clean name for all spellings of a product name."""
    t = ShopTables(spark, tables_dir)
    return published(spark, catalogue.unify_product_names(t.products, t.lines()), out_dir or job_dir(spark, "clean_names", tables_dir))


def sort_unsorted_products_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored suggestions, for review, of an aisle for every product that has none; the catalogue itself stays as it is."""
    t = ShopTables(spark, tables_dir)
    return published(spark, catalogue.suggest_aisles(t.products, t.aisles), out_dir or job_dir(spark, "suggested_aisles", tables_dir))


def rejoin_cart_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carts whose catalogue names with commas, broken apart by the cart's own commas, are whole again."""
    t = ShopTables(spark, tables_dir)
    return recommend.rejoin_cart_names(t.cart_requests, t.products)
