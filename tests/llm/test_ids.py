"""Hashed 64-bit ids, null ids and repeated rows through the corpus operators."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import jaccard_join, language, neighbours, quality, warc

BIG = 2**60


def test_archived_pages_keep_large_ids(spark, scratch_dir):
    """Invented pages: one without page_id, one row twice, ids that differ in their last bits only."""
    pages = [(BIG + 1, "u", "a"), (BIG + 2, "u", "a"), (BIG + 3, "u", "b"), (BIG + 3, "u", "b"), (None, "u", "a"), (-5, None, None)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.stored(warc.write_bundles(warc.with_responses(rows), f"file://{scratch_dir}", "2026-01-01T00:00:00Z"))
    found = sorted((str(r.page_id), r.record_type, r.refers_to) for r in warc.read_bundles(index, f"file://{scratch_dir}").collect())
    assert found == sorted([(str(BIG + 1), "revisit", BIG + 2), (str(BIG + 2), "response", None), *[(str(BIG + 3), "response", None)] * 2, ("None", "response", None), ("-5", "response", None)])
    empty = warc.stored(warc.write_bundles(warc.with_responses(rows.limit(0)), f"file://{scratch_dir}", "2026-01-01T00:00:00Z"))
    assert warc.read_bundles(empty, f"file://{scratch_dir}").collect() == []


def test_large_ids_beside_null_ones(spark):
    ids = [BIG + 1, BIG + 3, None, BIG + 3]
    docs = spark.createDataFrame([(i, "one two three four five six") for i in ids], "doc_id long, text string")
    for found in (
        jaccard_join.similar_groups(docs),
        quality.score_quality(docs, np.zeros(quality.BUCKETS)),
        language.predict_languages(docs, language.learn_languages(docs.withColumn("lang", F.lit("aa")))),
    ):
        assert sorted(map(str, (r.doc_id for r in found.collect()))) == sorted(map(str, ids))


def test_columns_named_like_the_pipelines_own(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7), (2, "a b c d e f", 8), (3, "g", 9)], "doc_id long, text string, row_key int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, "a b c d e f", 7), (3, "g", 9)]


@pytest.mark.parametrize("size", [8, 64])
def test_recall_on_clustered_vectors(spark, size):
    """Made-up vectors of unequal length in 100 clusters, where strong pruning loses neighbours."""
    chance = np.random.default_rng(size)
    centres = chance.normal(size=(100, size)) * chance.uniform(0.3, 3, (100, 1))
    vectors = centres[chance.integers(0, 100, 6000)] + 0.2 * chance.normal(size=(6000, size))
    rows = spark.createDataFrame([(BIG + i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows.where(f"vec_id % 20 = {BIG % 20}"), rows, 20)
    got = {}
    for r in found.collect():
        got.setdefault(r.query_id - BIG, set()).add(r.vec_id - BIG)
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(got[20 * i] & set(t)) / 20 for i, t in enumerate(true.tolist())]) >= 0.95


def test_repeated_vectors_are_one_neighbour(spark):
    chance = random.Random(1)
    vectors = [(BIG + i, [chance.random(), chance.random()]) for i in range(30)]
    rows = spark.createDataFrame([*vectors, *vectors[:10], (None, [1.0, 1.0]), (BIG, [9.0, 9.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows.where(F.col("vec_id") < BIG + 5), rows, 40).collect()
    assert len(found) == 5 * 29 == len({(r.query_id, r.vec_id) for r in found})
    assert neighbours.nearest(rows.limit(0), rows, 5).collect() == [] == neighbours.nearest(rows, rows.limit(0), 5).collect()
