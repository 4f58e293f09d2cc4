"""Headed CSV exports: reading with declared types and writing lossless copies.

Quoting follows RFC 4180: fields are quoted with ``"`` and an inner quote is
doubled, so ``"Pie 9"", deep, frozen"`` is one field. Spark's default escape
character is a backslash, which would split such a name into the next column,
so the escape is set to the quote character. Leading and trailing spaces are
data and are kept in both directions.

A null is an empty unquoted field and an empty string is ``""``. Spark's
reader maps both to its null marker unless the marker differs from the empty
string, so reads use a marker that no field can plausibly hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Null marker on read: an unquoted empty field is returned as this and then as null.
READ_NULL_MARKER = "\u0000\u0000null\u0000\u0000"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV export.

    With ``schema`` the types are declared (no inference pass over the data),
    the header must name the schema's columns in order, and a value that does
    not parse as its declared type fails the read. Without it, types are
    inferred from the data.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("nullValue", READ_NULL_MARKER)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV export that ``read_csv_table`` reads back unchanged.

    A null is an empty unquoted field; an empty string is written as ``""``.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("quoteAll", "false").csv(path)
