"""License phrases against a plain search, and notices with changed words."""

import random
import re

from basketry.llm import license_scan

MIT = next(t for t, label in license_scan.NOTICES.items() if label == "mit")


def plain_scan(text):
    """(words, phrase places, first, last, labels) by comparing every place with every phrase."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def scanned(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return license_scan.scan_licenses(docs).collect()


def test_phrases(spark):
    chance = random.Random(2)
    bits = ["MIT", "license", "License,", "apache", "general", "Public", "licensé", "the", "mit-license", "GENERAL public.license", "É", "1"]
    texts = [None, "", "...", "license", "mit", "mit license", *(" ".join(chance.choices(bits, k=chance.choice([3, 30, 200]))) for _ in range(60))]
    rows = [*enumerate(texts), (8, texts[8]), (8, texts[9]), (None, texts[10]), (None, texts[10])]
    found = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_base, r.first_word or 0, r.last_word or 0, r.base_labels) for r in scanned(spark, rows))
    assert found == sorted((i is None, i or 0, w, n, a or 0, b or 0, labels) for i, t in rows for w, n, a, b, labels in [plain_scan(t)])
    assert all(0 <= r.score <= 1 and (r.score == 1 or not r.n_base) and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in scanned(spark, rows))
    assert license_scan.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_notices_with_changed_words(spark):
    words = MIT.split()
    added = " ".join([*words[:9], "very", "own", *words[9:]])
    missing = " ".join([*words[:6], *words[8:]])
    scattered = " and then some more words stand here ".join(" ".join(words[i : i + 2]) for i in range(0, len(words), 2))
    rows = [(1, f"x y {MIT} z"), (2, added), (3, missing), (4, scattered), (5, "Licensed under the law. By 4.0 we mean nothing."), (6, "Licensed under CC BY-NC 4.0. " * 3)]
    found = {r.doc_id: (r.labels, r.base_labels) for r in scanned(spark, rows)}
    assert found == {1: ("mit", ""), 2: ("mit", ""), 3: ("mit", ""), 4: ("", ""), 5: ("", ""), 6: ("cc-by-nc", "")}
    spans = license_scan.license_spans(spark.createDataFrame([(1, 0, rows[0][1]), (6, 0, rows[5][1])], "doc_id long, text_key long, text string"))
    assert sorted((r.doc_id, r.first, r["last"]) for r in spans.where("covered = 1").collect()) == [(1, 2, len(words) + 1), (6, 0, 6), (6, 7, 13), (6, 14, 20)]
