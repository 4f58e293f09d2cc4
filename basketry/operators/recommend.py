"""Cart parsing, rule matching and product suggestions for whole tables of carts.

A cart is a set of product names. A rule matches a cart when the cart holds
every name of the rule's antecedent (exact, case-sensitive). A cart's
suggestions are the consequents of its ``k`` best matching rules, merged, with
the names the cart already holds removed afterwards: owned or repeated
consequents use up places and nothing back-fills them. Rules rank by
confidence, then by the antecedent's sorted names joined with ``|``, then by
consequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.columns import parse_item_list, strip_edges
from basketry.operators.containment import sets_containing
from basketry.operators.mining import rule_order_key
from basketry.operators.order_lines import line_tasks

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]


def parse_carts(requests: DataFrame, text_col: str = "cart_text", id_col: str = "request_id") -> DataFrame:
    """One cart per distinct request: ``cart_id`` and the distinct trimmed names it lists."""
    distinct = requests.dropDuplicates([id_col])
    return distinct.select(F.col(id_col).alias("cart_id"), parse_item_list(F.col(text_col)).alias("items"))


def _ranked_matches(carts: DataFrame, rules: DataFrame, k: int | None) -> DataFrame:
    """(cart_id, items, rule columns, rule_rank) for matching rules, cut to ``k`` per cart."""
    if k is not None and int(k) < 0:
        raise ValueError(f"k must be >= 0 or None, got {k!r}")
    rules = rules.select(*RULE_COLUMNS)
    hits = sets_containing(carts.where(F.size("items") > 0), "cart_id", rules, "antecedent")
    matched = hits.join(rules, "antecedent")
    w = Window.partitionBy("cart_id").orderBy(*rule_order_key())
    ranked = matched.withColumn("rule_rank", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("rule_rank") <= int(k))
    return ranked


def match_rules(carts: DataFrame, rules: DataFrame, k: int | None = 5) -> DataFrame:
    """Each cart's ``k`` best matching rules (all of them for ``k=None``), ranked 1, 2, ..."""
    return _ranked_matches(carts, rules, k).select("cart_id", *RULE_COLUMNS, "rule_rank")


def _suggestions(matches: DataFrame) -> DataFrame:
    return (
        matches.select("cart_id", "items", F.explode("consequent").alias("suggestion"))
        .where(~F.array_contains(F.col("items"), F.col("suggestion")))
        .select("cart_id", "suggestion")
        .distinct()
    )


def recommend_products(carts: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` suggestions per cart: consequents of its ``k`` best rules minus its own names."""
    if k is None:
        raise ValueError("k must be a whole number >= 0")
    return _suggestions(_ranked_matches(carts, rules, k))


def suggest_all_matching(carts: DataFrame, rules: DataFrame) -> DataFrame:
    """Consequents of every matching rule that the cart does not hold; no cut."""
    return _suggestions(_ranked_matches(carts, rules, None))


def cart_match_stats(carts: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Per cart: parsed size, number of matching rules, number of suggestions with ``k``."""
    ranked = _ranked_matches(carts, rules, None)
    n_matching = ranked.groupBy("cart_id").agg(F.count(F.lit(1)).alias("n_matching_rules"))
    n_suggestions = (
        _suggestions(ranked.where(F.col("rule_rank") <= int(k)))
        .groupBy("cart_id")
        .agg(F.count(F.lit(1)).alias("n_suggestions"))
    )
    return (
        carts.join(n_matching, "cart_id", "left")
        .join(n_suggestions, "cart_id", "left")
        .select(
            "cart_id",
            F.size("items").cast("int").alias("n_items"),
            F.coalesce("n_matching_rules", F.lit(0)).cast("long").alias("n_matching_rules"),
            F.coalesce("n_suggestions", F.lit(0)).cast("long").alias("n_suggestions"),
        )
    )


def suggestion_popularity(suggestions: DataFrame) -> DataFrame:
    """Number of distinct carts each name is suggested to."""
    return suggestions.groupBy("suggestion").agg(F.countDistinct("cart_id").alias("n_carts"))


def unknown_cart_items(carts: DataFrame, products: DataFrame) -> DataFrame:
    """Typed items equal to no catalogue name, with the number of carts holding each."""
    names = products.where(F.col("product_name").isNotNull()).select(F.col("product_name").alias("item")).distinct()
    typed = carts.select("cart_id", F.explode("items").alias("item"))
    return (
        typed.join(names, "item", "left_anti")
        .groupBy("item")
        .agg(F.countDistinct("cart_id").alias("n_carts"))
    )


def recommend_from_text(requests: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Suggestions per distinct request straight from its raw cart text."""
    carts = parse_carts(requests)
    return recommend_products(carts, rules, k).select(F.col("cart_id").alias("request_id"), "suggestion")


def carts_from_last_prior_order(orders: DataFrame, prior: DataFrame, products: DataFrame) -> DataFrame:
    """Per user, the distinct names of their latest prior order, as a cart keyed by user_id."""
    latest = (
        orders.where(F.col("eval_set") == "prior")
        .groupBy("user_id")
        .agg(F.max_by("order_id", "order_number").alias("order_id"))
    )
    # Names join only the lines of these orders, so that the others never travel with them.
    tasks = line_tasks(prior)
    ids = prior.where(F.col("product_id").isNotNull()).select("order_id", "product_id").repartition(tasks, "order_id")
    return (
        ids.join(latest.repartition(tasks, "order_id"), "order_id")
        .join(products.where(F.col("product_name").isNotNull()).select("product_id", "product_name"), "product_id")
        .groupBy("user_id")
        .agg(F.collect_set("product_name").alias("items"))
        .select(F.col("user_id").alias("cart_id"), "items")
    )


def suggest_for_last_order(orders: DataFrame, prior: DataFrame, products: DataFrame, rules: DataFrame, k: int = 5) -> DataFrame:
    """Suggestions per user, taking their latest prior order's names as the cart."""
    carts = carts_from_last_prior_order(orders, prior, products)
    return recommend_products(carts, rules, k).select(F.col("cart_id").alias("user_id"), "suggestion")



def suggestion_hit_rate(suggestions: DataFrame, orders: DataFrame, train: DataFrame, products: DataFrame) -> DataFrame:
    """How many suggestions each customer then bought in their train order, summed over customers.

    ``suggestions`` has (user_id, suggestion). Only customers with a train
    order and at least one suggestion count. One row: ``n_users``,
    ``n_suggestions``, ``n_hits`` (suggestions among the names of the user's
    train order), ``n_bought`` (distinct names of those train orders),
    ``precision = n_hits / n_suggestions``, ``recall = n_hits / n_bought`` and
    ``users_with_hit``. Every step is a join or grouping on user and name, so
    no customer's rows meet in one task beyond their own few names.
    """
    train_orders = orders.where(F.col("eval_set") == "train").select("order_id", "user_id").dropDuplicates(["order_id"])
    bought = (
        train.where(F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .join(products.where(F.col("product_name").isNotNull()).select("product_id", "product_name"), "product_id")
        .join(train_orders, "order_id")
        .select("user_id", F.col("product_name").alias("suggestion"))
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    offered = suggestions.select("user_id", "suggestion").distinct().withColumn("_offered", F.lit(True))
    per_user = (
        offered.join(bought, ["user_id", "suggestion"], "full")
        .groupBy("user_id")
        .agg(
            F.count("_offered").alias("_s"),
            F.count(F.when(F.col("_offered") & F.col("_bought"), 1)).alias("_h"),
            F.count("_bought").alias("_b"),
        )
        .where((F.col("_s") > 0) & (F.col("_b") > 0))
    )
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("n_suggestions"),
        F.coalesce(F.sum("_h"), F.lit(0)).cast("long").alias("n_hits"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("long").alias("n_bought"),
        (F.sum("_h") / F.sum("_s")).alias("precision"),
        (F.sum("_h") / F.sum("_b")).alias("recall"),
        F.count(F.when(F.col("_h") > 0, 1)).alias("users_with_hit"),
    )


def rejoin_cart_names(requests: DataFrame, products: DataFrame) -> DataFrame:
    """(cart_id, items, n_joined): carts whose catalogue names with commas are whole again.

    A cart text is cut at its commas. Read from the left, pieces that are all pieces of a
    catalogue name, in order, become that name as stored; the name with the most pieces wins,
    then the first by code point. Other pieces stay as typed. Later repeats are dropped after
    ``n_joined`` has counted the names put together. Names and carts meet on two neighbouring
    pieces, so no cart is compared with the whole catalogue.
    """

    def pieces(text: str) -> Column:
        return F.filter(F.transform(F.split(text, ","), strip_edges), lambda piece: piece != "")

    names = products.where("product_name is not null").select("product_name", pieces("product_name").alias("parts")).distinct().where("size(parts) > 1")
    names = names.select("product_name", "parts", F.col("parts")[0].alias("first"), F.col("parts")[1].alias("second"))
    carts = requests.dropDuplicates(["request_id"]).select(F.col("request_id").alias("cart_id"), F.coalesce(pieces("cart_text"), F.array().cast("array<string>")).alias("typed"))
    spots = carts.where("size(typed) > 1").select("cart_id", "typed", F.explode(F.sequence(F.lit(1), F.size("typed") - 1)).alias("at"))
    spots = spots.select("cart_id", "typed", "at", F.element_at("typed", F.col("at")).alias("first"), F.element_at("typed", F.col("at") + 1).alias("second"))
    found = spots.join(names, ["first", "second"]).where(F.slice("typed", F.col("at"), F.size("parts")) == F.col("parts"))
    longest = found.groupBy("cart_id", "at").agg(F.min(F.struct((-F.size("parts")).alias("less"), "product_name")).alias("name"))
    joined = longest.groupBy("cart_id").agg(F.map_from_entries(F.collect_list(F.struct("at", "name"))).alias("names"))

    # Read each cart from the left: ``next`` is the first piece that no name has used yet.
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("items"), F.lit(0).alias("n"))

    def read(state: Column, at: Column) -> Column:
        name = F.col("names")[at]
        whole = F.struct((at - name["less"]).alias("next"), F.concat(state["items"], F.array(name["product_name"])).alias("items"), (state["n"] + 1).alias("n"))
        single = F.struct((at + 1).alias("next"), F.concat(state["items"], F.array(F.element_at("typed", at))).alias("items"), state["n"].alias("n"))
        return F.when(at < state["next"], state).when(name.isNotNull(), whole).otherwise(single)

    cart = F.when(F.col("names").isNull(), F.struct(F.lit(1).alias("next"), F.col("typed").alias("items"), F.lit(0).alias("n"))).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.size("typed")), start, read)
    )
    return carts.join(joined, "cart_id", "left").select("cart_id", cart.alias("cart")).select("cart_id", F.array_distinct("cart.items").alias("items"), F.col("cart.n").alias("n_joined"))
