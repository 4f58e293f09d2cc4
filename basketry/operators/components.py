"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import ensure_checkpoint_dir


def _least_neighbours(links: DataFrame) -> DataFrame:
    """(a, least): for every a the smallest of itself and what it is linked with."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def _state(links: DataFrame) -> tuple:
    """The number of links and a hash of them all, to see whether a round has changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(member, component) for everything that is linked, the component being its smallest member.

    ``links`` has the columns a and b of any one ordered type. Links are rewritten in two
    alternating steps: first everything larger than a node, then everything smaller, is linked
    with the node's smallest neighbour instead. The number of links never grows, and long chains
    are folded in half again and again, so that few rounds are needed; when a round changes
    nothing, all members are linked with their component's smallest one. Every round ends in the
    shared checkpoint folder. Neighbours are never gathered in a row: a node that is linked
    with everything costs no task more than its share.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_least_neighbours(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbours(larger)
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        folded = smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        links, before, state = folded, state, _state(folded)
        if state == before:
            break
    return links.select(F.col("a").alias("member"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("member"), F.col("b").alias("component")).distinct())
