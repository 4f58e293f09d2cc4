"""The audit of filters against applying every order to every document."""

import random
from itertools import permutations

import numpy as np
import pytest

from basketry.llm import filter_audit

COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failures(docs):
    """(part, failed filters, doc_id) of each (doc_id, text, lang) by plain Python."""
    for doc_id, text, lang in docs:
        text = text or ""
        words = text.encode().split()
        failed = {"A"} if len(words) < 100 else set()
        failed |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        failed |= {"C"} if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text) else set()
        failed |= {"D"} if set(text) & set("#$%&*|") else set()
        failed |= {"E"} if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs) else set()
        yield lang or "", failed, doc_id


def applied(docs, good, toxic):
    """Every order applied document by document."""
    rows, judged = {}, list(failures(docs))
    for part in {p for p, _, _ in judged}:
        for order in permutations("ABCDE"):
            left = [(f, i) for p, f, i in judged if p == part]
            for step, name in enumerate(order, 1):
                out = [(f, i) for f, i in left if name in f]
                left = [(f, i) for f, i in left if name not in f]
                failing = [f for p, f, _ in judged if p == part and name in f]
                rows[part, "".join(order), step] = [len(left), len(out), len(failing) - len(out), failing.count({name}), sum(i in good for _, i in out), sum(i in toxic for _, i in out)]
        total = {n: sum(r[1] for (p, o, s), r in rows.items() if p == part and o[s - 1] == n) for n in "ABCDE"}
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_all_orders(spark):
    chance = random.Random(4)
    vocabulary = ["alpha", "Beta", "GAMMA", "#tag", "é", "x|y", *(f"w{i}" for i in range(300))]
    texts = [None, "", " \t\n", "a b", *("\r\x0b ".join(chance.choices(vocabulary[chance.choice([0, 6]) :], k=chance.choice([5, 99, 100, 101, 300]))) for _ in range(40))]
    docs = [(i, chance.choice(texts), chance.choice(["en", "de", None, ""])) for i in range(150)] + [(None, texts[5], "en"), (3, texts[6], "fr"), (3, texts[6], "fr")]
    labels = [(i, chance.choice([0, 1, None]), chance.choice([0, 1, None])) for i in range(0, 120)] + [(7, 1, 1), (None, 1, 1)]
    good, toxic = ({i for i, *marks in labels if i is not None and marks[k] == 1} for k in (0, 1))
    judged = filter_audit.judged_documents(spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.filter_interactions(judged, tuple("ABCDE"), ("good", "toxic")).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in found} == applied(docs, good, toxic)
    assert len(found) == 4 * 120 * 5
    assert filter_audit.filter_interactions(judged.limit(0), tuple("ABCDE"), ("good", "toxic")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 8, 1000])
def test_position_counts(n):
    words = np.random.default_rng(n).integers(0, 2**32, n, np.uint32)
    assert filter_audit.position_counts(words).tolist() == [int(np.sum(words >> np.uint32(i) & 1)) for i in range(32)]
