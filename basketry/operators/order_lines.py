"""Order lines dealt out to tasks: each gets a bounded number of lines, however many there are."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.itemsets import SENT_PRODUCTS

#: Lines that one task sorts and groups, about 100 MB.
LINES_PER_TASK = 1_000_000


def line_tasks(lines: DataFrame) -> int:
    """How many tasks to deal ``lines`` to. Counting stored tables reads no more than their files' ends."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / LINES_PER_TASK))


def sent(products: DataFrame) -> DataFrame:
    """``products`` marked to go to every executor, unless there are very many: lines then need no shuffle to meet them."""
    return F.broadcast(products) if products.count() <= SENT_PRODUCTS else products


def with_order(lines: DataFrame, orders: DataFrame, tasks: int, how: str = "inner") -> DataFrame:
    """``lines``, dealt to ``tasks`` by order_id before, with the columns of their order, whose copies count once."""
    return lines.join(orders.repartition(tasks, "order_id").dropDuplicates(["order_id"]), "order_id", how)
