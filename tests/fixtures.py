"""Hand-sized shop tables with ties, nulls, repeated lines and unknown ids."""

from __future__ import annotations

from basketry import schemas


def tiny_shop(spark):
    products = spark.createDataFrame(
        [
            (1, "Apple", 10, 1), (2, "Bread", 20, 2), (3, "Milk", 30, 3), (4, "Pear", 10, 1),
            (5, "Apple", 20, 2), (6, "Salt", 40, 4), (7, None, 50, None),
        ],
        schemas.PRODUCTS,
    )
    orders = spark.createDataFrame(
        [
            (1, 1, "prior", 1, 0, 9, None), (2, 1, "train", 2, 0, 9, 7.0), (3, 2, "train", 1, 1, 18, None),
            (4, 2, "prior", 2, 6, 9, 3.0), (5, 3, "train", 2, 1, 23, 30.0), (6, 3, "prior", 1, 0, 18, None),
        ],
        schemas.ORDERS,
    )
    prior = spark.createDataFrame(
        [(1, 1, 1, 0), (1, 1, 2, 0), (1, 4, 3, 0), (1, 4, 4, 1), (1, 7, 5, 0), (1, 99, 6, 0), (1, None, 7, 0)],
        schemas.ORDER_LINES,
    )
    train = spark.createDataFrame(
        [
            (2, 1, 1, 1), (2, 2, 2, 0), (2, 5, 3, 0), (3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 3, 0),
            (4, 3, 1, 0), (4, 4, 2, 1), (5, 2, 1, 0), (5, 4, 2, 0),
        ],
        schemas.ORDER_LINES,
    )
    return products, orders, prior, train


def letter_rules(spark):
    """Rules over letters with distinct confidences, for the top-five cut."""
    rows = [
        (["A", "Z"], ["F"], 0.99), (["A"], ["B"], 0.9), (["B"], ["A"], 0.85), (["A"], ["C"], 0.8),
        (["A", "B"], ["C"], 0.7), (["B"], ["D"], 0.6), (["A"], ["E"], 0.5),
    ]
    return spark.createDataFrame([(a, c, conf, 1.0, 0.01) for a, c, conf in rows], schemas.RULES)
