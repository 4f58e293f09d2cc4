"""Correcting typed product names to the catalogue's spelling.

Texts are compared after folding case and white space. Comparing every typed item with every
name would be a cross join. Instead both sides get keys such that two texts within the allowed
distance share at least one: all texts that are left when up to two characters are deleted or,
for long texts, one of three parts that no edit has touched. Only texts that meet on a key are
compared, so the work grows with the items and names, not with their product.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.columns import strip_edges
from basketry.session import ensure_checkpoint_dir

MAX_DISTANCE = 2
#: Longer texts are found by their parts: the number of deletions grows with the square of the length.
LONGEST_BY_DELETIONS = 64
_KEYS_PER_BATCH = 500_000
_BASE = 0x9E3779B97F4A7C15


def folded(name: Column) -> Column:
    """Lower case, no characters up to U+0020 at the ends, one space for every run of them inside."""
    return F.lower(F.regexp_replace(strip_edges(name), r"[\x00-\x20]+", " "))


def _powers(base: int) -> np.ndarray:
    return np.array([pow(base, i, 2**64) for i in range(LONGEST_BY_DELETIONS + MAX_DISTANCE + 1)], np.uint64)


_UP, _DOWN = _powers(_BASE), [np.uint64(pow(_BASE, -i, 2**64)) for i in range(MAX_DISTANCE + 1)]


def deletion_keys(text: str) -> np.ndarray:
    """Hashes of the text and of all texts left when one or two of its characters are deleted.

    A text's hash is the sum of its characters times powers of a base, so that deleting
    characters moves whole parts of the sum and every hash comes from the same running sums.
    """
    codes = np.fromiter(map(ord, text), np.uint64, len(text)) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * _UP[: len(codes)], dtype=np.uint64)])
    before, after = sums[:-1], sums[-1] - sums[1:]
    first, second = np.triu_indices(len(codes), 1)
    twice = before[first] + (before[second] - sums[first + 1]) * _DOWN[1] + after[second] * _DOWN[2]
    return np.unique(np.concatenate([sums[-1:], before + after * _DOWN[1], twice])).view(np.int64)


def _part_key(length: int, part: int, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{length} {part} {text}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def part_keys(text: str, moved: bool) -> list[int]:
    """Keys of a long text's three parts; with ``moved`` also of all places where edits can have moved the parts of a text near it."""
    keys = set()
    lengths = range(max(LONGEST_BY_DELETIONS + 1, len(text) - MAX_DISTANCE), len(text) + MAX_DISTANCE + 1) if moved else [len(text)]
    for length in lengths:
        for part in range(MAX_DISTANCE + 1):
            start, end = (length * p // (MAX_DISTANCE + 1) for p in (part, part + 1))
            for shift in range(-MAX_DISTANCE, MAX_DISTANCE + 1) if moved else [0]:
                if start + shift >= 0 and end + shift <= len(text):
                    keys.add(_part_key(length, part, text[start + shift : end + shift]))
    return list(keys)


def _with_keys(texts: DataFrame, typed: bool) -> DataFrame:
    """(id, key) for every key of every row's ``text``; typed texts look for names that are shorter or longer, too."""
    reach = MAX_DISTANCE if typed else 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, held = [], [], 0
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                own = [deletion_keys(text)] if len(text) <= LONGEST_BY_DELETIONS + reach else []
                if len(text) > LONGEST_BY_DELETIONS - reach:
                    own.append(np.array(part_keys(text, typed), np.int64))
                for found in own:
                    ids.append(np.full(len(found), i))
                    keys.append(found)
                    held += len(found)
                if held >= _KEYS_PER_BATCH:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys))], ["id", "key"])
                    ids, keys, held = [], [], 0
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(keys))], ["id", "key"])

    return texts.select("id", "text").mapInArrow(run, "id long, key long")


def nearest_names(items: DataFrame, names: DataFrame) -> DataFrame:
    """(item, product_name, distance): for each item the nearest name, if one is within two edits.

    ``items`` has distinct non-null values of item, ``names`` has product_name and sales. An edit
    inserts, deletes or replaces one character of the folded text. Ties go to the name with the
    most sales, then to the first by code point.
    """
    ensure_checkpoint_dir(items.sparkSession)
    best = F.min(F.struct((-F.col("sales")).alias("less"), "product_name")).alias("best")
    known = names.groupBy(folded(F.col("product_name")).alias("text")).agg(best).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    typed = items.groupBy(folded(F.col("item")).alias("text")).agg(F.collect_list("item").alias("items")).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    met = _with_keys(typed, True).join(_with_keys(known, False).withColumnRenamed("id", "name_id"), "key").select("id", "name_id").distinct()
    compared = (
        met.join(typed, "id")
        .join(known.select(F.col("id").alias("name_id"), F.col("text").alias("name_text"), "best"), "name_id")
        .withColumn("distance", F.levenshtein("text", "name_text", MAX_DISTANCE))
        .where("distance >= 0")
    )
    first = F.min(F.struct("distance", "best")).alias("nearest")
    return compared.groupBy("id").agg(first, F.first("items").alias("items")).select(
        F.explode("items").alias("item"), F.col("nearest.best.product_name").alias("product_name"), F.col("nearest.distance").alias("distance")
    )


def cart_corrections(carts: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """``nearest_names`` for all cart items that are no catalogue name as they stand.

    ``sales`` has product_name and sales. Items never hold a comma, so a name with more commas
    than edits allowed is no candidate.
    """
    names = products.where("product_name is not null").select("product_name").distinct()
    unknown = carts.select(F.explode("items").alias("item")).distinct().join(names.withColumnRenamed("product_name", "item"), "item", "left_anti")
    near = names.where(F.regexp_count("product_name", F.lit(",")) <= MAX_DISTANCE).join(sales, "product_name", "left").fillna(0, "sales")
    return nearest_names(unknown, near)


def repair_carts(carts: DataFrame, corrections: DataFrame) -> DataFrame:
    """(cart_id, items, n_repaired): every corrected item replaced, later repeats dropped.

    Only corrected items are looked up and grouped by cart; carts without one pass unchanged.
    """
    fixes = (
        carts.select("cart_id", F.explode("items").alias("item"))
        .join(corrections.select("item", "product_name"), "item")
        .groupBy("cart_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("item", "product_name"))).alias("fixes"))
    )
    fixed = F.array_distinct(F.transform("items", lambda i: F.coalesce(F.try_element_at("fixes", i), i)))
    return carts.join(fixes, "cart_id", "left").select(
        "cart_id", F.when(F.col("fixes").isNull(), F.col("items")).otherwise(fixed).alias("items"), F.coalesce(F.size(F.map_keys("fixes")), F.lit(0)).alias("n_repaired")
    )
