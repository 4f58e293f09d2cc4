"""Mending the catalogue: one spelling for each product name, and an aisle for every product."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.columns import strip_edges

#: The aisle that holds what nobody has sorted yet.
UNSORTED = "unsorted"


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC), which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def tidied(name: Column) -> Column:
    """The name in composed form, without white space and controls at its ends, inner runs of them as one blank."""
    return F.regexp_replace(strip_edges(composed(name)), r"[\x00-\x20]+", " ")


def unify_product_names(products: DataFrame, lines: DataFrame) -> DataFrame:
    """(product_id, product_name, clean_name, n_spellings): one common name for names that differ in case, white space or Unicode form.

    The common name is the tidied form of the spelling on the most order lines, of equal ones
    the first by code point. Products without a name keep none and count 0 spellings.
    """
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    names = products.where("product_name is not null").join(sold, "product_id", "left").groupBy("product_name").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_sold"))
    spellings = names.withColumn("tidy", tidied(F.col("product_name"))).withColumn("same", F.lower("tidy"))
    best = F.min_by("tidy", F.struct(-F.col("n_sold"), F.col("product_name"))).alias("clean_name")
    common = spellings.groupBy("same").agg(best, F.count(F.lit(1)).alias("n_spellings"))
    clean = spellings.select("product_name", "same").join(common, "same").select("product_name", "clean_name", "n_spellings")
    return products.select("product_id", "product_name").join(clean, "product_name", "left").select(
        "product_id", "product_name", "clean_name", F.coalesce("n_spellings", F.lit(0)).cast("long").alias("n_spellings")
    )


def _words(products: DataFrame, *keys: str) -> DataFrame:
    """One row for each product and different word of its name; case doesn't count."""
    words = F.array_distinct(F.split(F.lower("product_name"), r"(?U)\s+"))
    return products.select(*keys, F.explode(words).alias("word")).where("word != ''")


def suggest_aisles(products: DataFrame, aisles: DataFrame) -> DataFrame:
    """(product_id, product_name, aisle_id, aisle) for products without an aisle or in the unsorted one.

    A word speaks for an aisle by the part of the aisle's sorted products that have it, times
    the part of all sorted products with the word that stand there: 1 only if exactly that
    aisle's products have it. The aisle with the strongest single word wins, then the one with
    the highest sum, then the smallest aisle_id. Names without a known word get the aisle with
    the most sorted products.
    """
    known = aisles.where(F.col("aisle").isNull() | (F.col("aisle") != UNSORTED)).select("aisle_id", "aisle")
    stocked = products.join(known, "aisle_id", "left_semi")
    sizes = stocked.groupBy("aisle_id").agg(F.count(F.lit(1)).alias("size"))
    in_aisle = _words(stocked, "aisle_id").groupBy("word", "aisle_id").agg(F.count(F.lit(1)).alias("n")).join(sizes, "aisle_id")
    strength = F.col("n") / F.col("size") * (F.col("n") / F.sum("n").over(Window.partitionBy("word")))
    spoken = in_aisle.select("word", "aisle_id", strength.alias("strength"))

    unsorted = products.join(known, "aisle_id", "left_anti").select("product_id", "product_name")
    scores = _words(unsorted, "product_id").join(spoken, "word").groupBy("product_id", "aisle_id").agg(F.max("strength").alias("top"), F.sum("strength").alias("all"))
    chosen = scores.groupBy("product_id").agg(F.max_by("aisle_id", F.struct("top", "all", -F.col("aisle_id"))).alias("chosen"))
    largest = sizes.agg(F.max_by("aisle_id", F.struct("size", -F.col("aisle_id"))).alias("largest")).where("largest is not null")
    placed = unsorted.join(chosen, "product_id", "left").join(F.broadcast(largest))  # one row, or none if no product is sorted
    return placed.withColumn("aisle_id", F.coalesce("chosen", "largest")).join(known, "aisle_id").select("product_id", "product_name", "aisle_id", "aisle")
