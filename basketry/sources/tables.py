"""Loading the shop's tables from a folder of Parquet files.

Every table is one Parquet file or folder named ``<table>.parquet``. Columns
are checked against the declared schema from file metadata only (no data
scan), so a missing or retyped column fails at load time instead of turning
into nulls further down a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Types that hold every value of those before them in their row.
_WIDENING = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


def _widens(have: T.DataType, want: T.DataType) -> bool:
    a, b = have.simpleString(), want.simpleString()
    return a == b or any(a in row and b in row and row.index(a) < row.index(b) for row in _WIDENING)


def check_columns(df: DataFrame, schema: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless ``df`` has every field of ``schema`` with its type or a narrower one."""
    have = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{what}: column {field.name!r} is missing")
        if not _widens(have[field.name], field.dataType):
            raise SchemaMismatch(
                f"{what}: column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared columns, in declared order."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    check_columns(df, schema, name)
    stored = dict(df.dtypes)
    return df.select(*[f.name if stored[f.name] == f.dataType.simpleString() else df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class ShopTables:
    """Lazy accessors for the tables of one folder; nothing is read until a job runs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._loaded: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        # One DataFrame per table: the schema check runs once, and every use of
        # the table in a job is the same relation, so Spark can reuse its scans.
        if name not in self._loaded:
            self._loaded[name] = read_table(self.spark, self.tables_dir, name)
        return self._loaded[name]

    @property
    def aisles(self) -> DataFrame:
        return self._read("aisles")

    @property
    def departments(self) -> DataFrame:
        return self._read("departments")

    @property
    def products(self) -> DataFrame:
        return self._read("products")

    @property
    def orders(self) -> DataFrame:
        return self._read("grocery_orders")

    @property
    def prior(self) -> DataFrame:
        return self._read("order_products_prior")

    @property
    def train(self) -> DataFrame:
        return self._read("order_products_train")

    @property
    def cart_requests(self) -> DataFrame:
        return self._read("cart_requests")

    def lines(self) -> DataFrame:
        """Prior and train lines together, every row kept."""
        return self.prior.unionByName(self.train)

    def tagged_lines(self) -> DataFrame:
        """Prior and train lines together with an ``eval_set`` column naming their table."""
        from pyspark.sql import functions as F

        return self.prior.withColumn("eval_set", F.lit("prior")).unionByName(
            self.train.withColumn("eval_set", F.lit("train"))
        )
