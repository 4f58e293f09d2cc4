"""Basket mining: baskets, frequent itemsets, association rules and co-occurrence.

A basket is the sorted set of distinct product names of one order. Frequent
itemsets come from blocks of baskets mined side by side; rules are derived from
the itemsets with DataFrame joins, so every measure is computed exactly as

* ``support    = freq(X with y) / N``
* ``confidence = freq(X with y) / freq(X)``
* ``lift       = confidence / (freq(y) / N)``

for ``N`` baskets (empty baskets included) and an itemset is frequent when
``freq >= ceil(min_support * N)``.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import items_key
from basketry.operators.itemsets import NumberedBaskets, frequent_sets, named_sets, numbered_baskets, order_baskets, packed_baskets
from basketry.session import ensure_checkpoint_dir

DEFAULT_MIN_SUPPORT = 0.001
DEFAULT_MIN_CONFIDENCE = 0.4
# Baskets with more names than this have their name pairs generated block by
# block across tasks (see basket_pairs).
PAIR_BLOCK = 512


class ItemsetExplosion(ValueError):
    """The requested support makes more itemsets frequent than can be materialised."""


def build_baskets(lines: DataFrame, products: DataFrame, *keys: str, numbered: bool = False) -> DataFrame | NumberedBaskets:
    """One row per order (and ``keys``) with a joined line: its sorted distinct non-null names.

    Lines with a null or unknown product id drop out; an order whose names are
    all null gets an empty basket. Mining needs no names until it is done: with
    ``numbered`` the baskets hold numbers instead, which takes a fraction of the time.
    """
    if numbered:
        if keys:
            raise ValueError("numbered baskets have no further keys")
        return order_baskets(lines, products)
    named = (
        lines.where(F.col("product_id").isNotNull())
        .select(*keys, "order_id", "product_id")
        .join(products.select("product_id", "product_name", *[k for k in keys if k in products.columns]), "product_id")
    )
    return named.groupBy(*keys, "order_id").agg(F.array_sort(F.collect_set("product_name")).alias("items"))


def department_baskets(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Baskets per (department_id, order_id) from lines whose product has a department."""
    named = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(
            products.where(F.col("department_id").isNotNull()).select("product_id", "product_name", "department_id"),
            "product_id",
        )
    )
    return named.groupBy("department_id", "order_id").agg(F.array_sort(F.collect_set("product_name")).alias("items"))


def min_count(min_support: float, n_baskets: int) -> int:
    """Smallest frequency a frequent itemset may have (the bound is inclusive)."""
    return int(math.ceil(min_support * n_baskets))


def _guard(n_baskets: int, largest: int, min_support: float, max_itemsets: int | None) -> None:
    """With a bound of one basket, every subset of the largest basket is frequent."""
    if max_itemsets is None or min_count(min_support, n_baskets) > 1:
        return
    if largest >= 63 or (1 << largest) - 1 > max_itemsets:
        raise ItemsetExplosion(
            f"min_support={min_support} over {n_baskets} baskets makes a single basket frequent, "
            f"so all 2^{largest}-1 subsets of the largest basket would be returned "
            f"(more than max_itemsets={max_itemsets}); raise min_support"
        )


def frequent_itemsets_with_n(
    baskets: DataFrame | NumberedBaskets,
    min_support: float = DEFAULT_MIN_SUPPORT,
    max_itemsets: int | None = None,
) -> tuple[DataFrame, int]:
    """Frequent itemsets (``items`` sorted, ``freq``) and the basket count ``N``.

    The itemsets are checkpointed to the shared checkpoint folder: they are
    read several times by rule derivation and must not be mined twice. When one
    basket is enough, every subset of the largest is frequent; ``max_itemsets``
    then refuses a larger family instead of starting to list it.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must be in (0, 1], got {min_support}")
    names = baskets.names if isinstance(baskets, NumberedBaskets) else None
    spark = (baskets if names is None else names).sparkSession
    ensure_checkpoint_dir(spark)
    pieces = packed_baskets(baskets).withColumn("piece", F.monotonically_increasing_id()).checkpoint(eager=True)
    n, largest = (int(x or 0) for x in pieces.agg(F.sum("n"), F.max("largest")).first())
    _guard(n, largest, min_support, max_itemsets)
    if n == 0:
        return spark.createDataFrame([], "items array<string>, freq long"), 0
    sets = frequent_sets(pieces, n, min_count(min_support, n))
    return (sets if names is None else named_sets(sets, names)).checkpoint(eager=True), n


def frequent_itemsets(baskets: DataFrame | NumberedBaskets, min_support: float = DEFAULT_MIN_SUPPORT, **kw) -> DataFrame:
    """Every name set held by at least ``ceil(min_support * N)`` baskets, with its frequency."""
    return frequent_itemsets_with_n(baskets, min_support, **kw)[0]


def rules_from_itemsets(
    itemsets: DataFrame, n_baskets: Column, min_confidence: float, keys: tuple = (), with_freq: bool = False
) -> DataFrame:
    """Single-consequent rules from a complete family of frequent itemsets.

    ``itemsets`` holds ``keys``, ``items`` (sorted) and ``freq``; ``n_baskets``
    is the basket count of the row's group. Each itemset of two or more names
    yields one candidate per name as consequent; the antecedent's and the
    consequent's own frequencies are found by equi-joins on the name set.
    ``with_freq`` adds the itemset frequency as ``freq_union``.
    """
    keys = list(keys)
    candidates = (
        itemsets.where(F.size("items") >= 2)
        .select(*keys, "items", F.col("freq").alias("_f_union"), n_baskets.alias("_n"), F.explode("items").alias("_y"))
        .withColumn("antecedent", F.array_remove("items", F.col("_y")))
    )
    antecedents = itemsets.select(*keys, F.col("items").alias("antecedent"), F.col("freq").alias("_f_ante"))
    singles = itemsets.where(F.size("items") == 1).select(*keys, F.col("items")[0].alias("_y"), F.col("freq").alias("_f_y"))
    confidence = F.col("_f_union") / F.col("_f_ante")
    return (
        candidates.join(antecedents, [*keys, "antecedent"])
        .join(singles, [*keys, "_y"])
        .withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(float(min_confidence)))
        .select(
            *keys,
            "antecedent",
            F.array("_y").alias("consequent"),
            "confidence",
            (F.col("confidence") / (F.col("_f_y") / F.col("_n"))).alias("lift"),
            (F.col("_f_union") / F.col("_n")).alias("support"),
            *([F.col("_f_union").alias("freq_union")] if with_freq else []),
        )
    )


def association_rules(
    baskets: DataFrame | NumberedBaskets,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    **kw,
) -> DataFrame:
    """Every rule X -> y with X and y frequent together and confidence >= ``min_confidence``."""
    if not 0 <= min_confidence <= 1:
        raise ValueError(f"min_confidence must be in [0, 1], got {min_confidence}")
    itemsets, n = frequent_itemsets_with_n(baskets, min_support, **kw)
    return rules_from_itemsets(itemsets, F.lit(n).cast("long"), min_confidence)


def rules_inside_carts(
    baskets: DataFrame,
    carts: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    max_itemsets: int | None = None,
) -> DataFrame:
    """The rules of ``association_rules`` whose antecedent lies inside at least one cart.

    Matching a cart only ever uses rules whose antecedent is a subset of it,
    so these are exactly the rules every cart operator needs, and they stay
    few even when the support bound is so low that the whole rule family is
    too large to list. ``baskets`` has ``order_id`` and sorted ``items``;
    ``carts`` has ``cart_id`` and ``items``.

    Names and sets are numbered, and only numbers are shuffled until the rules are complete.
    Antecedents grow level by level inside each cart: a frequent set is extended by a frequent
    name of the same cart whose number is higher than its last one, and the orders that hold a
    set are those among the shorter set's holders that also hold the name. Each level is
    checkpointed, and the levels end at the largest cart. The consequents of every frequent
    antecedent are then counted from the baskets that hold it. Measures are those of
    ``association_rules``. ``max_itemsets`` refuses to go on past so many frequent antecedents.
    """
    if not 0 < min_support <= 1:
        raise ValueError(f"min_support must be in (0, 1], got {min_support}")
    if not 0 <= min_confidence <= 1:
        raise ValueError(f"min_confidence must be in [0, 1], got {min_confidence}")
    spark = baskets.sparkSession
    ensure_checkpoint_dir(spark)
    baskets = baskets.select("order_id", "items").checkpoint(eager=True)
    n = baskets.count()
    if n == 0:
        return spark.createDataFrame([], "antecedent array<string>, consequent array<string>, confidence double, lift double, support double")
    bound = min_count(min_support, n)
    singles = (
        item_frequencies(baskets)
        .where(F.col("freq") >= bound)
        .select(F.monotonically_increasing_id().alias("item"), F.col("item").alias("name"), "freq")
        .checkpoint(eager=True)
    )

    def numbered(rows: DataFrame, key: str) -> DataFrame:
        names = rows.select(key, F.explode(F.array_distinct("items")).alias("name"))
        return names.join(singles.select("name", "item"), "name").select(key, "item").checkpoint(eager=True)

    cart_items, basket_items = numbered(carts, "cart_id"), numbered(baskets, "order_id")
    if bound == 1 and max_itemsets is not None:
        # Every subset of a cart's overlap with a basket is then frequent.
        overlap = (
            cart_items.join(basket_items, "item").groupBy("cart_id", "order_id").agg(F.count(F.lit(1)).alias("_k")).agg(F.max("_k")).first()[0]
        ) or 0
        if overlap >= 63 or (1 << overlap) - 1 > max_itemsets:
            raise ItemsetExplosion(
                f"min_support={min_support} over {n} baskets makes a single basket frequent, and a cart shares "
                f"{overlap} names with one basket: more than max_itemsets={max_itemsets} antecedents"
            )
    # Of one level: the sets with their names, who holds them, and the carts they lie in.
    sets = singles.select(F.col("item").alias("x"), F.array("name").alias("names"))
    in_carts = singles.select("item", "freq").join(cart_items.select("item").distinct(), "item", "left_semi")
    holders = basket_items.join(in_carts, "item").select(F.col("item").alias("x"), F.col("item").alias("last"), "freq", "order_id")
    inside = cart_items.select("cart_id", F.col("item").alias("x"), F.col("item").alias("last"))
    joint, named, total = [], [], 0
    while True:
        # How many holders of each set have each name, too: what both its rules and its extensions need.
        together = holders.join(basket_items, "order_id")
        both = together.groupBy("x", "last", "freq", "item").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= bound).checkpoint(eager=True)
        level = F.lit(len(joint)).alias("level")
        joint.append(both.select(level, "x", "freq", "item", "both"))
        named.append(sets.select(level, "x", "names"))
        grown = inside.join(cart_items, "cart_id").where("item > last").select("cart_id", "x", "item")
        longer = (
            both.where("item > last")
            .join(grown.select("x", "item").distinct(), ["x", "item"], "left_semi")
            .join(sets.select("x", "names"), "x")
            .join(singles.select("item", "name"), "item")
            .select("x", "item", F.monotonically_increasing_id().alias("longer"), F.concat("names", F.array("name")).alias("names"), F.col("both").alias("freq"))
            .checkpoint(eager=True)
        )
        added = longer.count()
        if added == 0:
            return _rules_to_names(reduce(DataFrame.unionByName, joint), reduce(DataFrame.unionByName, named), singles, n, min_confidence)
        total += added
        if max_itemsets is not None and total > max_itemsets:
            raise ItemsetExplosion(
                f"more than max_itemsets={max_itemsets} frequent antecedents inside the carts at min_support={min_support}"
            )
        numbers = longer.select("x", "item", "longer", F.col("freq").alias("freq_longer"))
        holders = (
            together.join(numbers, ["x", "item"])
            .select(F.col("longer").alias("x"), F.col("item").alias("last"), F.col("freq_longer").alias("freq"), "order_id")
            .checkpoint(eager=True)
        )
        inside = grown.join(numbers, ["x", "item"]).select("cart_id", F.col("longer").alias("x"), F.col("item").alias("last")).checkpoint(eager=True)
        sets = longer.select(F.col("longer").alias("x"), "names")


def _rules_to_names(both: DataFrame, sets: DataFrame, singles: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """The rules from the numbered ``sets`` of all levels to single names, from the number of baskets that hold both."""
    confidence = F.col("both") / F.col("freq")
    return (
        both.where(confidence >= F.lit(float(min_confidence)))
        .join(sets, ["level", "x"])
        .join(singles.select("item", "name", F.col("freq").alias("freq_y")), "item")
        .where(~F.array_contains("names", F.col("name")))
        .select(
            F.array_sort("names").alias("antecedent"),
            F.array("name").alias("consequent"),
            confidence.alias("confidence"),
            (confidence / (F.col("freq_y") / F.lit(n))).alias("lift"),
            (F.col("both") / F.lit(n)).alias("support"),
        )
    )


def grouped_association_rules(
    baskets: DataFrame,
    group: str,
    min_support: float = DEFAULT_MIN_SUPPORT,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    **kw,
) -> DataFrame:
    """Rules mined separately within each value of ``group``, each with its own basket count.

    Each group gets its own frequency bound, which a single mining pass
    cannot express, so groups are mined one after another; the group values
    come from a small dimension (departments), never from the baskets' keys.
    """
    baskets = baskets.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = [r[0] for r in baskets.select(group).distinct().orderBy(group).collect()]
        parts = []
        for value in values:
            part = baskets.where(F.col(group) == F.lit(value))
            itemsets, n = frequent_itemsets_with_n(part, min_support, **kw)
            if n:
                parts.append(itemsets.select(F.lit(value).cast(baskets.schema[group].dataType).alias(group), "items", "freq", F.lit(n).cast("long").alias("_n_group")))
    finally:
        baskets.unpersist()
    if not parts:
        spark = baskets.sparkSession
        return spark.createDataFrame([], f"{group} {baskets.schema[group].dataType.simpleString()}, antecedent array<string>, consequent array<string>, confidence double, lift double, support double")
    itemsets = parts[0]
    for part in parts[1:]:
        itemsets = itemsets.unionByName(part)
    return rules_from_itemsets(itemsets, F.col("_n_group"), min_confidence, keys=(group,))


def item_frequencies(baskets: DataFrame) -> DataFrame:
    """Number of baskets holding each name (``item``, ``freq``)."""
    return baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))


def _pairs(items: Column) -> Column:
    """All (a, b) with a before b in a sorted array, as structs."""
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda y: F.struct(x.alias("a"), y.alias("b"))),
        )
    )


def _cross_pairs(left: Column, right: Column) -> Column:
    """Every (a, b) with a from ``left`` and b from ``right``, as structs."""
    return F.flatten(F.transform(left, lambda x: F.transform(right, lambda y: F.struct(x.alias("a"), y.alias("b")))))


def basket_pairs(baskets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """One row ``p`` = (a, b) per pair of different names of each sorted basket, a < b.

    A basket of ``m`` names has ``m * (m - 1) / 2`` pairs. Baskets of at most
    ``block`` names expand where they are. A larger basket is cut into sorted
    blocks of ``block`` names; each of its blocks is sent to its own shuffle
    partition, and there it expands against itself and against every later
    block. So a basket holding much of the catalogue is expanded by many tasks
    at once, never more than ``block**2`` pairs per row, and the counts stay
    exact.
    """
    if block is None or int(block) < 2:
        raise ValueError(f"block must be >= 2, got {block!r}")
    block = int(block)
    items = F.col("items")
    small = baskets.where(F.size(items) <= block).select(F.explode(_pairs(items)).alias("p"))
    n_blocks = F.ceil(F.size(items) / F.lit(block)).cast("int")
    first = baskets.where(F.size(items) > block).select(
        items, F.xxhash64(items).alias("_h"), F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("_i")
    )
    spread = first.repartition(_shuffle_partitions(baskets), "_h", "_i")
    by_block = spread.select(
        items,
        "_i",
        F.slice(items, F.col("_i") * block + 1, F.lit(block)).alias("_l"),
        F.explode(F.sequence(F.col("_i"), n_blocks - 1)).alias("_j"),
    )
    right = F.slice(items, F.col("_j") * block + 1, F.lit(block))
    big = by_block.select(
        F.explode(
            F.when(F.col("_i") == F.col("_j"), _pairs(F.col("_l"))).otherwise(_cross_pairs(F.col("_l"), right))
        ).alias("p")
    )
    return small.unionByName(big)


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pair_counts(baskets: DataFrame | NumberedBaskets, min_orders: int = 1, block: int = PAIR_BLOCK) -> DataFrame:
    """Baskets holding each pair of different names (``item_a < item_b``), if at least ``min_orders``.

    Pairs come from ``basket_pairs`` as numbers and are counted with a partial
    aggregation before the shuffle, so a popular pair is summed map-side. Names
    return once the pairs are counted.
    """
    numbered, names = numbered_baskets(baskets)
    together = _numbered_pairs(numbered, block).where(F.col("n_orders") >= F.lit(int(min_orders)))
    return (
        together.join(names.select(F.col("item").alias("a"), F.col("name").alias("item_a")), "a")
        .join(names.select(F.col("item").alias("b"), F.col("name").alias("item_b")), "b")
        .select("item_a", "item_b", "n_orders")
    )


def _numbered_pairs(numbered: DataFrame, block: int) -> DataFrame:
    return basket_pairs(numbered, block).groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n_orders"))


def similar_products(baskets: DataFrame | NumberedBaskets, k: int = 10, block: int = PAIR_BLOCK) -> DataFrame:
    """For each name, the ``k`` names with the highest co-occurrence score (ties by name).

    ``score = freq(a, b) / sqrt(freq(a) * freq(b))``; the ranking window is
    planned with a group limit, so each partition keeps only its local top
    ``k`` per name before the shuffle, even for a very popular name. Names are
    numbers in their own order until the best are found.
    """
    if k is None or int(k) < 0:
        raise ValueError(f"k must be >= 0, got {k!r}")
    numbered, names = numbered_baskets(baskets)
    freq = item_frequencies(numbered).checkpoint()
    scored = (
        _numbered_pairs(numbered, block)
        .join(freq.select(F.col("item").alias("a"), F.col("freq").alias("_fa")), "a")
        .join(freq.select(F.col("item").alias("b"), F.col("freq").alias("_fb")), "b")
        .withColumn("score", F.col("n_orders") / F.sqrt(F.col("_fa").cast("double") * F.col("_fb").cast("double")))
    )
    ways = F.explode(F.array(F.struct(F.col("a").alias("of"), F.col("b").alias("to")), F.struct(F.col("b").alias("of"), F.col("a").alias("to"))))
    both = scored.select(ways.alias("way"), "n_orders", "score").select("way.of", "way.to", "n_orders", "score")
    best = both.withColumn("rank", F.row_number().over(Window.partitionBy("of").orderBy(F.desc("score"), "to"))).where(F.col("rank") <= int(k))
    return (
        best.join(names.select(F.col("item").alias("of"), F.col("name").alias("product_name")), "of")
        .join(names.select(F.col("item").alias("to"), F.col("name").alias("similar_name")), "to")
        .select("product_name", "similar_name", "rank", F.col("n_orders").alias("n_together"), "score")
    )


def rule_size_summary(rules: DataFrame) -> DataFrame:
    """Rule counts and measure ranges per antecedent size."""
    return rules.groupBy(F.size("antecedent").alias("antecedent_size")).agg(
        F.count(F.lit(1)).alias("n_rules"),
        F.countDistinct(F.col("consequent")[0]).alias("n_consequents"),
        F.min("confidence").alias("min_confidence"),
        F.max("confidence").alias("max_confidence"),
        F.min("lift").alias("min_lift"),
        F.max("lift").alias("max_lift"),
        F.min("support").alias("min_support"),
        F.max("support").alias("max_support"),
    )


def support_threshold_search(
    baskets: DataFrame,
    target_rules: int = 100,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    **kw,
) -> DataFrame:
    """The largest itemset count ``c >= 2`` that still yields ``target_rules`` rules.

    R(c), the number of rules whose itemset count is at least c, reaches
    ``target_rules`` exactly while c is at most the ``target_rules``-th largest
    itemset count, so the answer is that count. Rules are mined from the highest
    pair count downwards, halving it until there are enough, so the many itemsets
    of rare counts are only listed when the answer lies among them.
    """
    if target_rules is None or int(target_rules) < 1:
        raise ValueError(f"target_rules must be >= 1, got {target_rules!r}")
    target = int(target_rules)
    spark = baskets.sparkSession
    n = baskets.count()
    count = pair_counts(baskets, 2).agg(F.max("n_orders")).first()[0]
    if count is None:
        return spark.createDataFrame([(None, None, 0)], "min_count long, min_support double, n_rules long")
    while True:
        # Half a basket less makes ceil(min_support * N) == count without rounding doubt.
        itemsets, _ = frequent_itemsets_with_n(baskets, (count - 0.5) / n, **kw)
        counts = rules_from_itemsets(itemsets, F.lit(n).cast("long"), min_confidence, with_freq=True).select(
            F.col("freq_union").alias("c")
        )
        if count == 2 or counts.count() >= target:
            break
        count = max(2, count // 2)
    top = counts.orderBy(F.desc("c")).limit(target).agg(F.count(F.lit(1)).alias("k"), F.min("c").alias("kth"))
    kth = top.select(F.when(F.col("k") >= target, F.col("kth"))).scalar()
    total = counts.agg(F.count(F.lit(1))).scalar()
    reached = counts.where(F.col("c") >= kth).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        kth.cast("long").alias("min_count"),
        (kth / F.lit(n)).alias("min_support"),
        F.when(kth.isNull(), total).otherwise(reached).cast("long").alias("n_rules"),
    )


def holdout_check(rules: DataFrame, holdout_baskets: DataFrame) -> DataFrame:
    """How often each rule holds in baskets it was not mined from."""
    from basketry.operators.containment import sets_containing

    antecedents = rules.select("antecedent").distinct()
    hits = sets_containing(holdout_baskets, "order_id", antecedents, "antecedent")
    both = hits.join(rules.select("antecedent", "consequent"), "antecedent").where(
        F.array_contains(F.col("items"), F.col("consequent")[0])
    )
    n_ante = hits.groupBy("antecedent").agg(F.count(F.lit(1)).alias("n_antecedent"))
    n_both = both.groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("n_both"))
    return (
        rules.join(n_ante, "antecedent", "left")
        .join(n_both, ["antecedent", "consequent"], "left")
        .select(
            "antecedent",
            "consequent",
            F.col("confidence").alias("train_confidence"),
            F.coalesce("n_antecedent", F.lit(0)).cast("long").alias("n_antecedent"),
            F.coalesce("n_both", F.lit(0)).cast("long").alias("n_both"),
        )
        .withColumn(
            "holdout_confidence",
            F.when(F.col("n_antecedent") > 0, F.col("n_both") / F.col("n_antecedent")),
        )
    )


def rules_with_aisles(rules: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Each rule once per distinct aisle holding its consequent name (nulls if none)."""
    shelves = (
        products.where(F.col("product_name").isNotNull() & F.col("aisle_id").isNotNull())
        .select(F.col("product_name").alias("_y"), "aisle_id")
        .distinct()
    )
    return (
        rules.withColumn("_y", F.col("consequent")[0])
        .join(shelves, "_y", "left")
        .join(aisles, "aisle_id", "left")
        .select("antecedent", "consequent", "confidence", "lift", "support", "aisle_id", "aisle")
    )


def rule_order_key() -> list[Column]:
    """Ranking of rules for a cart: confidence, then antecedent text, then consequent."""
    return [F.desc("confidence"), F.asc(items_key(F.col("antecedent"))), F.asc(F.col("consequent")[0])]


def rules_by_lift(rules: DataFrame, k: int = 10) -> DataFrame:
    """For each consequent, its ``k`` rules with the highest lift.

    Confidence favours consequents that sell everywhere; lift divides that
    popularity out, so the top rules per consequent are its niche pairings.
    Ties are broken by confidence, then antecedent text. The ranking window is
    planned with a group limit, so a consequent shared by most rules keeps only
    ``k`` rows per partition before its shuffle.
    """
    if k is None or int(k) < 0:
        raise ValueError(f"k must be >= 0, got {k!r}")
    w = Window.partitionBy(F.col("consequent")[0]).orderBy(
        F.desc("lift"), F.desc("confidence"), F.asc(items_key(F.col("antecedent")))
    )
    return (
        rules.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(k))
        .select("consequent", "rank", "antecedent", "confidence", "lift", "support")
    )


def order_departments(lines: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with a joined line: the sorted distinct department ids it touches.

    A set holds at most one entry per department, so its size is bounded by the
    department dimension however many lines an order has; ``collect_set`` is
    combined map-side.
    """
    joined = (
        lines.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(products.select("product_id", "department_id"), "product_id")
    )
    return joined.groupBy("order_id").agg(F.array_sort(F.collect_set("department_id")).alias("departments"))


def department_cooccurrence(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Basket counts in one aggregation: ``(dept_a, dept_b, n_baskets)``.

    Both ids null is the number of baskets, ``dept_b`` null the baskets holding
    ``dept_a``, both set (``dept_a < dept_b``) the baskets holding the pair.
    Pairs are of departments, not products, so one basket yields at most
    ``d * (d - 1) / 2`` of them for ``d`` departments.
    """
    per_order = order_departments(lines, products)
    d = F.col("departments")
    null_id = F.lit(None).cast(per_order.schema["departments"].dataType.elementType)
    keys = F.concat(
        F.array(F.struct(null_id.alias("a"), null_id.alias("b"))),
        F.transform(d, lambda x: F.struct(x.alias("a"), null_id.alias("b"))),
        _pairs(d),
    )
    return (
        per_order.select(F.explode(keys).alias("k"))
        .groupBy(F.col("k.a").alias("dept_a"), F.col("k.b").alias("dept_b"))
        .agg(F.count(F.lit(1)).alias("n_baskets"))
    )


def _total_baskets() -> Column:
    # The counts table has one row per department and pair of departments, so a
    # window over all of it is a small single-partition step.
    total = F.when(F.col("dept_a").isNull(), F.col("n_baskets"))
    return F.max(total).over(Window.partitionBy())


def department_basket_share(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Share of baskets holding at least one product of each department."""
    counts = department_cooccurrence(lines, products).withColumn("_n", _total_baskets())
    return (
        counts.where(F.col("dept_a").isNotNull() & F.col("dept_b").isNull())
        .select(
            F.col("dept_a").alias("department_id"),
            F.col("n_baskets").cast("long").alias("n_baskets"),
            (F.col("n_baskets") / F.col("_n")).alias("basket_share"),
        )
        .join(departments, "department_id", "left")
        .select("department_id", "department", "n_baskets", "basket_share")
    )


def department_pairs(lines: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Pairs of departments bought in the same basket, with their share and lift.

    ``lift = n(a, b) * N / (n(a) * n(b))``: above 1 the two departments meet in
    a basket more often than their separate shares would predict.
    """
    counts = department_cooccurrence(lines, products).withColumn("_n", _total_baskets())
    singles = counts.where(F.col("dept_a").isNotNull() & F.col("dept_b").isNull()).select(
        F.col("dept_a").alias("_d"), F.col("n_baskets").alias("_nd")
    )
    names = departments.select(F.col("department_id").alias("_d"), F.col("department").alias("_name"))
    pairs = counts.where(F.col("dept_b").isNotNull())
    return (
        pairs.join(singles.withColumnRenamed("_d", "dept_a").withColumnRenamed("_nd", "_na"), "dept_a")
        .join(singles.withColumnRenamed("_d", "dept_b").withColumnRenamed("_nd", "_nb"), "dept_b")
        .join(names.withColumnRenamed("_d", "dept_a").withColumnRenamed("_name", "department_a"), "dept_a", "left")
        .join(names.withColumnRenamed("_d", "dept_b").withColumnRenamed("_name", "department_b"), "dept_b", "left")
        .select(
            F.col("dept_a").alias("department_id_a"),
            "department_a",
            F.col("dept_b").alias("department_id_b"),
            "department_b",
            F.col("n_baskets").cast("long").alias("n_baskets"),
            (F.col("n_baskets") / F.col("_n")).alias("basket_share"),
            (
                F.col("n_baskets").cast("double") * F.col("_n").cast("double")
                / (F.col("_na").cast("double") * F.col("_nb").cast("double"))
            ).alias("lift"),
        )
    )


def aisle_baskets(lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """One row per order with a line in a known aisle: the sorted set of aisle names it was bought from."""
    shelved = products.join(aisles, "aisle_id").select("product_id", F.col("aisle").alias("product_name"))
    return build_baskets(lines, shelved)
