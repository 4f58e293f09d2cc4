"""Frequent itemsets of any number of baskets: blocks are mined on their own, then doubtful sets are counted again.

A set that is frequent among all baskets is frequent in at least one block, measured by the
block's part of the baskets. So the sets frequent in some block hold all that are wanted, and
those that a block did not report are counted there exactly. Baskets travel as numbers, about
four bytes for each name, and a block's size is bounded however many baskets there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir

#: Baskets stored in one row.
PIECE = 1 << 16
#: Names, counted with repeats, in the baskets of one block.
BLOCK_ITEMS = 8_000_000
#: A block is not made so small that fewer of its baskets than this make a set frequent there.
BLOCK_COUNT = 200

PIECES = "n long, largest int, n_items long, names {}, sizes binary, ids binary"
COUNTED = "items {}, freq long, spare long, block int"


#: Products up to this many go to every executor as two numbers each, about 100 MB, so that lines need no shuffle to meet them.
SENT_PRODUCTS = 4_000_000


class NumberedBaskets(NamedTuple):
    """Baskets as ``rows`` (order_id, items), with numbers in order, and ``names`` (item, name): what each number stands for."""

    rows: DataFrame
    names: DataFrame


def in_sequence(ordered: DataFrame, number: str) -> DataFrame:
    """The rows of a sorted table with their place in it, from 1, as ``number``.

    They are numbered part by part, and each part starts where those before it end.
    """
    ensure_checkpoint_dir(ordered.sparkSession)
    rows = ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")).checkpoint()
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("start"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.join(F.broadcast(parts.select("part", "start", before.alias("before"))), "part")
    return placed.select(*ordered.columns, (F.col("before") + F.col("at") - F.col("start") + 1).alias(number))


def numbered_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(item, name) and (product_id, item): the different names numbered in their order, and each product's number, null without a name."""
    names = products.where("product_name is not null").select(F.col("product_name").alias("name")).distinct()
    names = in_sequence(names.orderBy("name"), "item").select(F.col("item").cast("int").alias("item"), "name").checkpoint()
    numbers = products.select("product_id", F.col("product_name").alias("name")).join(names, "name", "left").select("product_id", "item")
    return names, F.broadcast(numbers) if products.count() <= SENT_PRODUCTS else numbers


def order_baskets(lines: DataFrame, products: DataFrame) -> NumberedBaskets:
    """The baskets of all orders with a line of a known product; lines travel as two numbers, and names stay behind.

    Spark puts each order's numbers together before Python sees them: handing over one row
    for each line takes longer than the rest of the work on it.
    """
    names, numbers = numbered_products(products)
    rows = lines.select("order_id", "product_id").join(numbers, "product_id").select("order_id", "item")
    items = F.array_sort(F.array_distinct(F.collect_list("item")))
    return NumberedBaskets(rows.repartition("order_id").groupBy("order_id").agg(items.alias("items")), names)


def packed_baskets(baskets: DataFrame | NumberedBaskets) -> DataFrame:
    """The baskets' ``items`` as few rows: ``names`` once, then each basket's size and the places of its names."""
    baskets = baskets.rows if isinstance(baskets, NumberedBaskets) else baskets
    return baskets.select("items").mapInArrow(_packed, PIECES.format(dict(baskets.dtypes)["items"]))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n = [], 0
    for batch in batches:
        held.append(batch.column("items"))
        n += len(batch)
        if n >= PIECE:
            yield _piece(held)
            held, n = [], 0
    if n:
        yield _piece(held)


def _piece(parts: list[pa.ListArray]) -> pa.RecordBatch:
    baskets = pa.concat_arrays(parts)
    sizes = np.nan_to_num(baskets.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int32)
    coded = baskets.flatten().dictionary_encode()
    ids = coded.indices.to_numpy().astype(np.int32)
    row = {"n": len(sizes), "largest": int(sizes.max()), "n_items": len(ids), "names": coded.dictionary.to_pylist(), "sizes": sizes.tobytes(), "ids": ids.tobytes()}
    types = [pa.int64(), pa.int32(), pa.int64(), pa.list_(coded.dictionary.type), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))


def numbered_baskets(baskets: DataFrame | NumberedBaskets) -> tuple[DataFrame, DataFrame]:
    """(items) and (item, name): the baskets' names as sorted numbers, and what each number stands for.

    Numbers follow the order of the names. Baskets without names are left out.
    """
    if isinstance(baskets, NumberedBaskets):
        return baskets.rows.where("size(items) > 0").select("items"), baskets.names
    ensure_checkpoint_dir(baskets.sparkSession)
    pieces = packed_baskets(baskets).withColumn("piece", F.monotonically_increasing_id()).checkpoint()
    names = pieces.select(F.explode("names").alias("name")).distinct().orderBy("name")
    names = names.select(F.monotonically_increasing_id().alias("item"), "name").checkpoint()
    listed = pieces.select("piece", F.posexplode("names").alias("at", "name")).join(names, "name")
    numbers = listed.groupBy("piece").agg(F.array_sort(F.collect_list(F.struct("at", "item")))["item"].alias("numbers"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                sizes = np.frombuffer(piece["sizes"], np.int32)
                items = np.array(piece["numbers"], np.int64)[np.frombuffer(piece["ids"], np.int32)]
                items = items[np.lexsort((items, np.repeat(np.arange(len(sizes)), sizes)))]
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                held = pa.ListArray.from_arrays(pa.array(ends), pa.array(items))
                for start in range(0, len(held), 10_000):
                    yield pa.RecordBatch.from_arrays([held[start : start + 10_000]], names=["items"])

    return pieces.join(numbers, "piece").select("numbers", "sizes", "ids").mapInArrow(run, "items array<long>"), names


class _Block:
    """Baskets one after the other in ``items``, each name as its place in ``names``, rare names before common ones."""

    def __init__(self, pieces: list[dict]):
        place: dict[str | int, int] = {}
        parts = []
        for piece in pieces:
            own = np.array([place.setdefault(name, len(place)) for name in piece["names"]], dtype=np.int32)
            parts.append(own[np.frombuffer(piece["ids"], np.int32)])
        items = np.concatenate(parts)
        sizes = np.concatenate([np.frombuffer(piece["sizes"], np.int32) for piece in pieces])
        self.n = len(sizes)
        rare_first = np.argsort(np.bincount(items, minlength=len(place)), kind="stable")
        rank = np.empty(len(place), np.int64)
        rank[rare_first] = np.arange(len(place))
        names = list(place)
        self.names = [names[i] for i in rare_first]
        basket = np.repeat(np.arange(self.n), sizes)
        keys = np.sort(basket * max(len(place), 1) + rank[items])  # sorts within baskets; a name counts once in each
        keys = keys[np.diff(keys, prepend=-1) > 0]
        self.basket, self.items = np.divmod(keys, max(len(place), 1))
        self.ends = np.searchsorted(self.basket, np.arange(self.n), side="right")

    def frequent(self, bound: int, part: int, parts: int) -> Iterator[tuple[list[int], int]]:
        """Every set in at least ``bound`` baskets with its count; of ``parts`` equal shares only that numbered ``part``.

        A set grows by names that are more common than its last one, looked up in what follows
        that name in the baskets that hold the set.
        """
        first = [x for x in self._grown(np.arange(len(self.items)), bound) if x[0] % parts == part]
        waiting = [([item], at) for item, at in first]
        while waiting:
            found, at = waiting.pop()
            yield found, len(at)
            lengths = self.ends[self.basket[at]] - at - 1
            after = np.repeat(at + 1 - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            waiting.extend(([*found, item], places) for item, places in self._grown(after, bound))

    def _grown(self, at: np.ndarray, bound: int) -> list[tuple[int, np.ndarray]]:
        """The names that stand at no fewer than ``bound`` of the places ``at``, each with its places."""
        if len(at) < bound:
            return []
        items = self.items[at]
        counts = np.bincount(items)
        names = np.flatnonzero(counts >= bound)
        if not len(names):
            return []
        # Only places of these names are sorted, by numbers so short that a radix sort does it.
        number = np.zeros(len(counts), np.min_scalar_type(len(names)))
        number[names] = np.arange(1, len(names) + 1)
        numbers = number[items]
        kept = np.flatnonzero(numbers)
        at = at[kept[np.argsort(numbers[kept], kind="stable")]]
        return list(zip(names.tolist(), np.split(at, np.cumsum(counts[names])[:-1])))

    def counts(self, sets: list[list[str | int]]) -> list[int]:
        """In how many baskets each of the ``sets`` lies."""
        place = {name: i for i, name in enumerate(self.names)}
        order = np.argsort(self.items, kind="stable")
        cuts = np.searchsorted(self.items[order], np.arange(len(self.names) + 1))
        holders = self.basket[order]
        found = []
        for names in sets:
            if any(name not in place for name in names):
                found.append(0)
                continue
            rare, *others = sorted(place[name] for name in names)
            left = holders[cuts[rare] : cuts[rare + 1]]
            for item in others:
                with_item = holders[cuts[item] : cuts[item + 1]]
                at = np.searchsorted(with_item, left)
                left = left[with_item[np.minimum(at, len(with_item) - 1)] == left]
            found.append(len(left))
        return found


def _counted(rows: list[tuple], item: pa.DataType) -> pa.RecordBatch:
    types = {"items": pa.list_(item), "freq": pa.int64(), "spare": pa.int64(), "block": pa.int32()}
    return pa.RecordBatch.from_arrays([pa.array(list(column), t) for column, t in zip(zip(*rows), types.values())], names=list(types))


def _placed(pieces: DataFrame, bound: int) -> tuple[DataFrame, int]:
    """The pieces with their ``block``, and the number of blocks; each gets large and small pieces alike."""
    about = sorted(pieces.select("n", "piece", "n_items").collect(), reverse=True)
    # More blocks than tasks at a time only add sets that are frequent in one of them by chance.
    tasks = pieces.sparkSession.sparkContext.defaultParallelism
    blocks = max(1, math.ceil(sum(p["n_items"] for p in about) / BLOCK_ITEMS), min(bound // BLOCK_COUNT, 2 * tasks))
    blocks = min(blocks, len(about))
    places = pieces.sparkSession.createDataFrame([(p["piece"], i % blocks) for i, p in enumerate(about)], "piece long, block int")
    return pieces.join(F.broadcast(places), "piece").select("block", "names", "sizes", "ids"), blocks


def frequent_sets(pieces: DataFrame, n: int, bound: int) -> DataFrame:
    """(items, freq): every set of names in at least ``bound`` of the ``n`` baskets, ``items`` sorted.

    ``pieces`` are those of ``packed_baskets`` with a number each in ``piece``, stored, as they are read more than once.
    """
    placed, blocks = _placed(pieces, bound)
    kind = dict(pieces.dtypes)["names"]
    item = pa.string() if kind == "array<string>" else pa.int32()
    parts = math.ceil(pieces.sparkSession.sparkContext.defaultParallelism / blocks)

    def mine(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Block([row for batch in batches for row in batch.to_pylist()])
        least = max(1, -(-bound * block.n // n))
        rows = []
        for found, freq in block.frequent(least, key[1].as_py(), parts):
            rows.append(([block.names[i] for i in found], freq, freq - least + 1, key[0].as_py()))
            if len(rows) == 10_000:
                yield _counted(rows, item)
                rows = []
        if rows:
            yield _counted(rows, item)

    shared = placed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = shared.repartition(blocks * parts, "block", "part").groupBy("block", "part").applyInArrow(mine, COUNTED.format(kind))
    found = found.withColumn("items", F.array_sort("items"))
    if blocks == 1:
        return found.select("items", "freq")

    # A block that did not report a set holds it fewer than its own bound of times. ``spare`` is what a
    # block has above that: together it must make up for what the bounds fall short of ``bound``.
    sizes = {r["block"]: r["n"] for r in placed.select("block", (F.length("sizes") / 4).cast("long").alias("n")).groupBy("block").agg(F.sum("n").alias("n")).collect()}
    short = bound - sum(max(1, -(-bound * size // n)) - 1 for size in sizes.values())
    summed = found.groupBy("items").agg(F.sum("freq").alias("freq"), F.sum("spare").alias("spare"), F.collect_set("block").alias("seen"))
    summed = summed.where(F.col("spare") >= short).checkpoint()
    every = F.sequence(F.lit(0), F.lit(blocks - 1))
    unseen = summed.select("items", F.explode(F.array_except(every, "seen")).alias("block"))

    def recount(key: tuple[pa.Scalar, ...], held: pa.Table, asked: pa.Table) -> pa.Table:
        sets = asked.column("items").to_pylist()
        freq = _Block(held.to_pylist()).counts(sets) if sets else []
        return pa.table({"items": pa.array(sets, pa.list_(item)), "freq": pa.array(freq, pa.int64())})

    more = placed.groupBy("block").cogroup(unseen.groupBy("block")).applyInArrow(recount, f"items {kind}, freq long")
    total = summed.select("items", "freq").unionByName(more).groupBy("items").agg(F.sum("freq").alias("freq"))
    return total.where(F.col("freq") >= bound)


def named_sets(sets: DataFrame, names: DataFrame) -> DataFrame:
    """``sets`` (items, freq) of numbers with the names they stand for, sorted."""
    listed = sets.select("items", "freq", F.explode("items").alias("item")).join(names, "item")
    return listed.groupBy("items", "freq").agg(F.array_sort(F.collect_list("name")).alias("named")).select(F.col("named").alias("items"), "freq")
