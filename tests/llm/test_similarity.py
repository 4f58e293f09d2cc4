"""Similar documents and near vectors against brute force."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from basketry.llm import fingerprints, jaccard_join, neighbours


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies with changed words, a shared passage, short, empty and null ones."""
    chance = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    passage = chance.choices(words, k=30)
    out = [None, "", " \t", "one two", "ONE  two", "one two three", "one"]
    for size in (8, 40, 120):
        base = chance.choices(words, k=size)
        out += [" ".join(base)] * 3
        for edits in (1, 1, 2, 2, 3, 4, 6):
            copy = list(base)
            for _ in range(edits):
                copy[chance.randrange(size)] = chance.choice(words)
            out.append(" ".join(copy))
    out += [" ".join(chance.choices(words, k=60) + passage) for _ in range(20)]
    chance.shuffle(out)
    return out


def groups_by_brute_force(texts: list) -> dict:
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    component = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            component[i] = component[j] = min(component[i], component[j])
    return {i * 3: (len(s), component[i] * 3) for i, s in enumerate(sets)}


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, group int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == groups_by_brute_force(texts)


@pytest.mark.parametrize("seed", [1, 2])
def test_large_family_equals_brute_force(spark, seed):
    """Invented near copies of one text, many at the edge of the threshold; some share edits, some are cut short."""
    chance = random.Random(seed)
    base = [f"w{i}" for i in range(100)]
    edits = [(chance.randrange(100), f"x{i}") for i in range(25)]
    texts = []
    for k in range(150):
        copy = list(base)
        for _ in range(chance.randint(1, 6)):
            at, word = chance.choice(edits) if k % 3 else (chance.randrange(100), f"y{chance.random()}")
            copy[at] = word
        texts.append(" ".join(copy[: chance.choice([100, 100, 95, 80])]))
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == groups_by_brute_force(texts)


def test_texts_within_longer_ones_equal_brute_force(spark):
    """Invented texts, each with one or two others that hold all of it and 10 to 36% of new text."""
    texts = []
    for family, (size, more) in enumerate((s, m) for s in (24, 84, 204) for m in (10, 20, 25, 30, 33, 36)):
        base = [f"f{family}w{i}" for i in range(size)]
        new = [f"f{family}x{i}" for i in range(size * more // 100)]
        texts += [" ".join(base), " ".join(base + new)]
        if more % 20 == 0:
            texts.append(" ".join([w.replace("x", "y") for w in new] + base))
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs).collect()}
    assert got == groups_by_brute_force(texts)


def test_no_documents(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_of_each_group_needs_no_doc_id(spark):
    """Invented documents: different texts with null or equal doc_ids stay, copies go."""
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(20)) for x in "abcde")
    rows = [(None, a), (None, b), (None, b), (7, c), (7, d), (9, e), (8, e), (None, e)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(None, a), (None, b), (7, c), (7, d), (8, e)]))


def test_fingerprints_estimate_similarity(texts):
    found = fingerprints.signatures([t or "" for t in texts])
    for i, a in enumerate(texts):
        for j, b in enumerate(texts[:i]):
            s, t = shingles(a), shingles(b)
            exact = 1.0 if s == t else len(s & t) / len(s | t)
            assert abs(fingerprints.likeness(found[i : i + 1], found[j : j + 1])[0] - exact) < 0.25


def test_near_duplicate_links_are_real(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    links = fingerprints.near_duplicates(docs).collect()
    assert links
    for a, b, similarity in links:
        s, t = shingles(texts[a]), shingles(texts[b])
        assert similarity == pytest.approx(len(s & t) / len(s | t)) and similarity >= 0.75


def test_near_duplicate_links_join_whole_families(spark):
    """Invented excerpts of one text, many less similar to the first of their band than to each other."""
    chance = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(20):
        at = chance.randrange(100)
        texts.append(" ".join(words[at : at + chance.randint(60, 100)]))
    docs = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    component = {i * 3: texts.index(t) * 3 for i, t in enumerate(texts)}  # equal texts are not linked
    links = fingerprints.near_duplicates(docs).collect()
    for _ in texts:
        for a, b, _ in links:
            component[a] = component[b] = min(component[a], component[b])
    component = {i * 3: component[texts.index(t) * 3] for i, t in enumerate(texts)}
    assert component == {i: c for i, (_, c) in groups_by_brute_force(texts).items()}


def test_exact_search_equals_brute_force(spark):
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(300, 6)).astype(np.float32)
    vectors[50:90] = vectors[50]  # equal vectors tie
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] + [1.0] * 5), (1003, [None] + [1.0] * 5)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(rows.where("vec_id % 10 = 0"), rows, 5, relaxation=1, shard_vectors=100, block_queries=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    wide = vectors.astype(np.float64)
    for q in range(0, 300, 10):
        scores = np.einsum("j,kj->k", wide[q], wide)
        assert got.pop(q) == sorted((i for i in range(300) if i != q), key=lambda i: (-round(scores[i], 12), i))[:5]
    assert not got
