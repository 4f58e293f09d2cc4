"""CSV exports, JSON records, snapshots and schema checks."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import types as T

from basketry import schemas
from basketry.sources.csv import read_csv_table, write_csv_table
from basketry.sources.snapshots import VersionedTable, result_snapshot, to_json_records
from basketry.schemas import TABLE_SCHEMAS
from basketry.sources.tables import SchemaMismatch, read_table
from compare import assert_same_rows

THREE = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.IntegerType()),
])


def test_doubled_quote_and_quoted_comma_stay_in_field(spark, scratch_dir):
    path = os.path.join(scratch_dir, "products.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('product_id,product_name,aisle_id\n1,"Pie 9"", deep, frozen",3\n2,,\n')
    got = read_csv_table(spark, path, THREE).collect()
    assert_same_rows(got, [(1, 'Pie 9", deep, frozen', 3), (2, None, None)])


def test_csv_round_trip_keeps_awkward_names(spark, scratch_dir):
    names = [" lead", "trail\t", 'say "hi", twice', "café", "Crème brûlée", "", None, "a,b,c"]
    df = spark.createDataFrame([(i, n, i % 3, None) for i, n in enumerate(names)], schemas.PRODUCTS)
    path = os.path.join(scratch_dir, "out_csv")
    write_csv_table(df, path)
    back = read_csv_table(spark, path, schemas.PRODUCTS)
    assert_same_rows(back.collect(), df.collect())


def test_csv_without_schema_infers_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.csv")
    with open(path, "w") as f:
        f.write("order_id,product_id,add_to_cart_order,reordered\n1,10,1,0\n1,,2,1\n")
    df = read_csv_table(spark, path)
    assert [f.dataType for f in df.schema.fields][:1] == [T.IntegerType()]
    assert_same_rows(df.collect(), [(1, 10, 1, 0), (1, None, 2, 1)])


def test_csv_header_must_match_declared_schema(spark, scratch_dir):
    path = os.path.join(scratch_dir, "swapped.csv")
    with open(path, "w") as f:
        f.write("product_name,product_id,aisle_id\nx,1,2\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, THREE).collect()


def test_json_records_leave_out_nulls(spark):
    df = spark.createDataFrame([(None, 5), (3, 7)], "order_hour_of_day int, n_orders long")
    got = [json.loads(r.json) for r in to_json_records(df).collect()]
    assert {"n_orders": 5} in got and {"order_hour_of_day": 3, "n_orders": 7} in got
    assert to_json_records(df).collect()[0].json.startswith("{")


def test_snapshot_replaces_previous_and_keeps_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    first = spark.createDataFrame([(1, 10), (None, 2)], "order_dow int, n_orders long")
    second = spark.createDataFrame([(6, 4)], "order_dow int, n_orders long")
    back = result_snapshot(first, path)
    assert back.schema == first.schema
    assert_same_rows(back.collect(), first.collect())
    assert_same_rows(result_snapshot(second, path).collect(), [(6, 4)])


def test_versioned_table_publishes_versions(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "vt"))
    assert table.read() is None
    table.write(spark.createDataFrame([(1,)], "x int"), note="one")
    table.write(spark.createDataFrame([(2,), (3,)], "x int"), note="two")
    assert sorted(r.x for r in table.read().collect()) == [2, 3]
    assert table.latest_version() == 2


def test_missing_column_fails_the_load(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([(1, 2, 3)], "order_id long, product_id long, add_to_cart_order int").write.parquet(
        os.path.join(folder, "order_products_prior.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "order_products_prior")


def test_retyped_column_fails_the_load(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables2")
    spark.createDataFrame([("1", 2, 3, 0)], "order_id string, product_id long, add_to_cart_order int, reordered int").write.parquet(
        os.path.join(folder, "order_products_train.parquet")
    )
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "order_products_train")


def test_narrower_column_is_widened(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "tables3")
    spark.createDataFrame([(1, 2, 3, 0)], "order_id int, product_id int, add_to_cart_order int, reordered int").write.parquet(
        os.path.join(folder, "order_products_train.parquet")
    )
    table = read_table(spark, folder, "order_products_train")
    assert table.schema == TABLE_SCHEMAS["order_products_train"]
    assert [tuple(r) for r in table.collect()] == [(1, 2, 3, 0)]
