"""Nearest neighbours by inner product, with vantage-point trees over shards of the vectors.

An extra coordinate gives all vectors of a shard the same length, so the largest inner
product is the smallest distance. A tree splits a shard by the distance from a vantage
point; by the triangle inequality a search may leave out a side that lies further away
than the neighbours it already has. A relaxation factor below one leaves out more; how
many neighbours that costs depends on the vectors, so the factor is measured on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table

NEIGHBOURS = 20
#: Relaxation factors to choose from; the last one is exact.
RELAXATIONS = (0.3, 0.5, 0.7, 1.0)
#: The share of true neighbours that a sample of queries must find, and the size of that sample.
MIN_RECALL = 0.97
SAMPLE_QUERIES = 256
LEAF = 1024
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4096
QUERY_STEP = 20


class VantageTree:
    """Vectors of one shard, their ids ascending so that ties go to the smaller one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.leaf = ids[order], vectors[order].astype(np.float64), leaf
        squares = (self.vectors**2).sum(1)
        self.longest = squares.max(initial=0.0)
        self.lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.longest - squares, 0))])
        self.root = self._split(np.arange(len(ids)), np.random.default_rng(11))

    def _split(self, rows: np.ndarray, chance: np.random.Generator) -> tuple:
        if len(rows) > self.leaf:
            point = self.lifted[rows[chance.integers(len(rows))]]
            distance = np.sqrt(((self.lifted[rows] - point) ** 2).sum(1))
            radius = float(np.median(distance))
            inside = distance <= radius
            if 0 < inside.sum() < len(rows):
                return point, radius, self._split(rows[inside], chance), self._split(rows[~inside], chance)
        return (rows,)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relaxation: float) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of each query's k best vectors, best first; ids of -1 fill up. ``own`` ids are left out."""
        self.scores, self.found = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1, np.int64)
        self.queries, self.own, self.relaxation = queries.astype(np.float64), own, relaxation
        self.lifted_queries = np.column_stack([self.queries, np.zeros(len(queries))])
        self.reach = self.longest + (self.queries**2).sum(1)
        self._visit(self.root, np.arange(len(queries)))
        return self.scores, self.found

    def _visit(self, node: tuple, who: np.ndarray) -> None:
        if not len(who):
            return
        if len(node) == 1:
            self._scan(node[0], who)
            return
        point, radius, inside, outside = node
        gap = np.sqrt(((self.lifted_queries[who] - point) ** 2).sum(1)) - radius
        for near, far, side in ((inside, outside, gap <= 0), (outside, inside, gap > 0)):
            self._visit(near, who[side])
            # The distance of a query's worst neighbour so far; a little more keeps ties.
            worst = np.sqrt(np.maximum(self.reach[who[side]] - 2 * self.scores[who[side], -1], 0)) * self.relaxation * (1 + 1e-9)
            self._visit(far, who[side][np.abs(gap[side]) <= worst])

    def _scan(self, rows: np.ndarray, who: np.ndarray) -> None:
        k = self.scores.shape[1]
        for at in range(0, len(who), 512):
            part = who[at : at + 512]
            # einsum adds up every pair in the same order, so equal vectors get equal scores.
            scores = np.einsum("ij,kj->ik", self.queries[part], self.vectors[rows])
            scores[self.ids[rows][None, :] == self.own[part][:, None]] = -np.inf
            self.scores[part], self.found[part] = best(np.hstack([self.scores[part], scores]), np.hstack([self.found[part], np.broadcast_to(self.ids[rows], scores.shape)]), k)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's k largest scores with their ids, ties to the smaller id."""
    if scores.shape[1] > 4 * k:
        edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        width = int((scores >= edge).sum(1).max())
        if width < scores.shape[1] // 2:
            keep = np.argpartition(-scores, width, axis=1)[:, : width + 1]
            scores, ids = np.take_along_axis(scores, keep, 1), np.take_along_axis(ids, keep, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
    return scores, np.where(np.isneginf(scores), -1, ids)


def usable(vector: Column) -> Column:
    """Whether a vector is not null or zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _taking_part(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), "embedding")


def _one_per_id(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated ids count once; if their vectors differ, the smallest vector is taken."""
    if rows["id"].is_unique:
        return rows
    return rows.assign(order=[tuple(v) for v in rows["embedding"]]).sort_values(["id", "order"]).drop_duplicates("id")


def _found(queries: DataFrame, vectors: DataFrame, k: int, relaxations: tuple[float, ...], shard_vectors: int, block_queries: int) -> DataFrame:
    """(relaxation, query_id, hits): the k best vectors of each query for every factor, merged from all shards."""
    shards, blocks = max(1, -(-vectors.count() // shard_vectors)), max(1, -(-queries.count() // block_queries))

    def dealt(rows: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(own)).cast("int")
        return rows.select("id", "embedding", place.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other - 1))).alias(names[1]))

    left = dealt(vectors, shards, blocks, ("shard", "block")).groupBy("shard", "block")
    right = dealt(queries, blocks, shards, ("block", "shard")).groupBy("shard", "block")

    def run(members: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"relaxation": [], "query_id": [], "vec_id": [], "score": []})]
        if not members.empty and not asked.empty:
            members, asked = _one_per_id(members), _one_per_id(asked)
            tree = VantageTree(members["id"].to_numpy(), np.stack(members["embedding"].to_list()))
            own, wanted = asked["id"].to_numpy(), np.stack(asked["embedding"].to_list())
            for relaxation in relaxations:
                scores, ids = tree.search(wanted, own, k, relaxation)
                hit = ids >= 0
                parts.append(pd.DataFrame({"relaxation": relaxation, "query_id": np.repeat(own, hit.sum(1)), "vec_id": ids[hit], "score": scores[hit]}))
        return pd.concat(parts[1:] or parts)

    found = left.cogroup(right).applyInPandas(run, "relaxation double, query_id long, vec_id long, score double")
    hit = F.struct((-F.col("score")).alias("far"), "vec_id", "score")
    return found.groupBy("relaxation", "query_id").agg(F.slice(F.sort_array(F.collect_list(hit)), 1, k).alias("hits"))


def measured_relaxation(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> float:
    """The smallest of RELAXATIONS with which a sample of queries finds MIN_RECALL of its true neighbours.

    The sample's queries search all vectors with every factor; factor 1 gives the true ones.
    """
    sample = _taking_part(queries).orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES)
    found = _found(sample, _taking_part(vectors), k, RELAXATIONS, shard_vectors, block_queries).select("relaxation", "query_id", F.transform("hits", lambda h: h["vec_id"]).alias("ids"))
    by_factor = F.map_from_entries(F.collect_list(F.struct("relaxation", "ids")))
    lists = found.groupBy("query_id").agg(by_factor.alias("ids"))
    true = F.col("ids")[F.lit(1.0)]
    shares = [(F.sum(F.size(F.array_intersect(F.col("ids")[F.lit(r)], true))) / F.sum(F.size(true))).alias(str(i)) for i, r in enumerate(RELAXATIONS)]
    recalls = lists.agg(*shares).first()
    return next((r for r, recall in zip(RELAXATIONS, recalls, strict=True) if recall is not None and recall >= MIN_RECALL), 1.0)


def nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS, relaxation: float | None = None, shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Each query's k vectors with the largest inner product: (query_id, rank, vec_id, score).

    Both inputs hold vec_id and embedding, of one length. Vectors that are null, zero or not
    finite throughout take no part, nor do rows without vec_id or a query's own id; a repeated
    id counts once. Every block of queries meets every shard, in tasks of bounded size, and the
    shards' best are merged. With ``relaxation`` 1 the result is exact, without one the factor
    is measured first; fewer than k candidates are all returned.
    """
    if relaxation is None:
        relaxation = measured_relaxation(queries, vectors, k, shard_vectors, block_queries)
    ranked = _found(_taking_part(queries), _taking_part(vectors), k, (relaxation,), shard_vectors, block_queries)
    return ranked.select("query_id", F.posexplode("hits")).select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", "col.score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest embeddings of every QUERY_STEPth embedding, to study how the corpus clusters."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
