"""One saved rule rebuilt from its implied basket counts: squash -> zucchini at the default thresholds."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.operators import mining

SQUASH = "Organic Yellow Squash"
ZUCCHINI = "Organic Zucchini"


def test_golden_rule_measures(spark):
    # 181 baskets with both, 206 squash only, 4,408 zucchini only, 126,414 with one distinct filler item.
    i = F.col("id")
    items = (
        F.when(i < 181, F.array(F.lit(SQUASH), F.lit(ZUCCHINI)))
        .when(i < 181 + 206, F.array(F.lit(SQUASH)))
        .when(i < 181 + 206 + 4408, F.array(F.lit(ZUCCHINI)))
        .otherwise(F.array(F.concat(F.lit("filler "), i.cast("string"))))
    )
    baskets = spark.range(131_209).select(i.alias("order_id"), F.array_sort(items).alias("items"))
    rules = mining.association_rules(baskets).collect()
    assert len(rules) == 1
    rule = rules[0]
    assert rule.antecedent == [SQUASH] and rule.consequent == [ZUCCHINI]
    assert rule.confidence == 0.46770025839793283
    assert rule.lift == 13.372517586431547
    assert rule.support == 0.0013794785418683169
