"""Token jobs against the tokenizers library and simple packing laws."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import bpe_automaton, packing, token_counts
from basketry.llm.words import safe_parts, split_pieces

# Invented texts with odd white space, contractions, special strings, other scripts and repeats.
ODD = [
    None, "", " ", "it's we'll  'sand ..'s 're  ' s", "a\n b\t\tc d  ", "don't'll x'", "x 12'd34 ½²", "\x1c\x1d a\x85b", "İstanbul ΑΣ ΣΑΣ",
    "é e <|endoftext|> <|ENDOFTEXT|>x<|startoftext|><|endoftext|>", "a" * 3000, "abab" * 900, "日本語 テキスト 한국어 😀", "same text", "same text",
]


@pytest.fixture(scope="module")
def docs(spark):
    chance = random.Random(3)
    rows = ODD + ["".join(chance.choice("aabcdeeinorst'.-! é"[:k]) for _ in range(60)) for k in range(2, 19) for _ in range(5)]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(rows)], "doc_id long, text string, n_tokens string")


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_counts_and_ids_are_the_librarys(docs):
    definition, tokenizer = token_counts.tokenizer_file("word_bpe_49k.json"), library("word_bpe_49k.json")
    counts = {r.doc_id: r for r in token_counts.count_tokens(docs, definition, limit=50).collect()}
    coded = {r.doc_id: r for r in bpe_automaton.encode_and_decode(docs, definition).collect()}
    for row in docs.collect():
        want = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(coded[row.doc_id].ids), "<u4").tolist() == want, row.text
        assert coded[row.doc_id].decoded == tokenizer.decode(want, skip_special_tokens=False)
        assert counts[row.doc_id][1:] == (len((row.text or "").encode()), len(want), len(want) > 50)


def test_pieces_hold_each_document_and_fit_their_sequences(docs):
    tokenizer, definition = library("byte_bpe_50k.json"), token_counts.tokenizer_file("byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, definition, capacity=64)
    ids: dict[int, bytes] = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        assert r.start * 4 == len(ids.get(r.doc_id, b"")) and (r.piece == 0 or r.length == 64)
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    for row in docs.collect():
        assert np.frombuffer(ids[row.doc_id], "<u4").tolist() == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
    placed = packing.pack_sequences(pieces.drop("ids"), 64, per_partition=40).toPandas().sort_values(["sequence_id", "offset"])
    assert len(placed) == pieces.count()
    room = placed.groupby("sequence_id")["length"]
    assert (placed["offset"] == room.cumsum() - placed["length"]).all() and room.sum().max() <= 64


def test_bound_never_exceeds_a_packing():
    chance = np.random.default_rng(5)
    for _ in range(200):
        lengths = chance.integers(1, 101, chance.integers(0, 60))
        bins, _, free = packing.best_fit_decreasing(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.fewest_bins(lengths, 100) <= len(free)
        assert (np.bincount(bins, lengths, len(free)) + free == 100).all()


def test_cut_texts_have_the_same_pieces():
    text = "one  two, three's four\n five " * 50
    parts, counts = safe_parts([text, ""], 40)
    assert "".join(parts) == text and counts.tolist() == [len(parts) - 1, 1] and len(parts) > 10

    def pieces(texts):
        found = split_pieces(texts, True)
        return [found.joined[a:b] for a, b in zip(found.starts, found.ends, strict=True)]

    assert pieces(parts) == pieces([text])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, token_counts.tokenizer_file("word_bpe_49k.json")).count() == 0
    assert packing.pack_documents(none).count() == 0
