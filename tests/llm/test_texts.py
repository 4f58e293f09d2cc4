"""Chats and archives read back as they were; classifiers on texts they have not seen."""

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketry.llm import chat, language, quality, warc


def test_chats_read_back(spark):
    # Invented turns full of the template's own marks.
    turns = [(1, 0, "user", "<|end|> <\\|turn|>"), (1, 1, "assistant", "<|<\\\\|text|>$1 \\"), (2, 0, None, None), (2, None, "assistant", ""), (3, 0, "assistant", "x"), (3, 0, "assistant", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    chats = chat.format_chats(rows)
    read = chats.select("conv_id", "valid_order", chat.read_turns(chat.joined(F.col("segments"))).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    got = {r.conv_id: (r.valid_order, [tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert got == {
        1: (True, [t[2:] for t in turns[:2]], turns[1][3]),
        2: (False, [("assistant", ""), ("", "")], ""),
        3: (False, [("assistant", "x")] * 2, "xx"),
    }


def test_archives_read_back(spark, scratch_dir):
    pages = [(1, "http://a/ b\n", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>"), (5, "u", "x\r\n\r\nWARC/1.1\r\n" * 50)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.stored(warc.write_bundles(warc.with_responses(rows), f"file://{scratch_dir}", "2026-01-01T00:00:00Z", frame_bytes=600))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_bundles(index, f"file://{scratch_dir}").collect()}
    leader = {1: 4, 2: 3}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert got[page_id] == (len(data), warc.payload_digest(data), "revisit" if page_id in leader else "response", leader.get(page_id))
    for name, in index.select("bundle").distinct().collect():
        data = open(f"{scratch_dir}/{name}", "rb").read()
        frames = warc.read_seek_table(data)
        assert sum(size for size, _ in frames) == len(data) - 8 - 8 * len(frames) - 9


def words(chance: random.Random, syllables: str, n: int) -> str:
    return " ".join("".join(chance.choices(syllables.split(), k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    chance = random.Random(1)
    kinds = {"aa": "ka lo mi ra su te", "bb": "sch ung ein ver ber zu", "cc": "eau oux ment que elle ai"}
    rows = [(i, words(chance, kinds[k], 30), k) for i, k in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 34", None), (902, "", "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, language.learn_languages(docs)).collect()}
    assert [found.pop(i) for i in (900, 901, 902)] == ["und"] * 3
    assert np.mean([found[i] == k for i, _, k in rows]) > 0.95
    assert {r.lang_pred for r in language.predict_languages(docs, language.learn_languages(docs.limit(0))).collect()} == {"und"}


def test_copies_take_one_landmark():
    """Invented texts: the alphabetically first ones are copies or begin alike."""
    chance = random.Random(3)
    own = [words(chance, "ka lo mi ra su te", 30) for _ in range(60)]
    alike = ["a common opening " * 20 + str(i) for i in range(30)]
    texts = ["a copy"] * 40 + alike + own
    model = language.fit_languages(pd.DataFrame({"text": texts, "lang": "aa"}))
    landmarks = {c.tobytes() for c in model.landmarks.T}
    assert len(landmarks) == language.LANDMARKS_PER_LANGUAGE
    assert len(landmarks & {g.tobytes() for g in language.presence(own)[0]}) >= 10


def test_quality_of_unseen_texts(spark):
    chance = random.Random(4)
    good = [words(chance, "ka lo mi ra su te", 50) for _ in range(80)]
    bad = [" ".join(w + "$$" for w in t.split()) if i % 2 else " ".join(t.split()[:2] * 20) for i, t in enumerate(good)]
    rows = [(i, t, label) for i, (t, label) in enumerate([*((t, 1) for t in good), *((t, 0) for t in bad)])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    table = quality.train_quality(docs.where("doc_id % 2 = 0"), updates=2000)
    scores = quality.quality_scores([t for i, t, _ in rows if i % 2], table)
    assert np.mean((scores >= 0.5) == [label == 1 for i, _, label in rows if i % 2]) > 0.95
    assert quality.quality_scores([], table).size == 0 and not quality.train_quality(docs.limit(0)).any()
