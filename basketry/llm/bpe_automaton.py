"""BPE encoding and decoding by search among tokens.

A word's tokens are looked up in the vocabulary, the longest first. A token is accepted if
it may follow the one before: if the merge list, applied to both together, leaves them
apart. That is found by walking back through the merges of the two tokens and is kept for
every pair that texts reach.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table
from basketry.llm.token_counts import tokenizer_file
from basketry.llm.words import PieceMemo, encoded, normalise_lower, special_splitter, text_runs

MAX_ARCS = 2_000_000


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it prints, else the next from U+0100."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TokenAutomaton:
    """Encodes single words by their only accepted path and decodes ids by the arcs' labels."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = dict(model["vocab"])
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.labels = {i: t for t, i in (self.ids | self.specials).items()}
        self.parts: dict[int, tuple[int, int, int]] = {}  # merged token: when it was made, from what
        self.merged_at: dict[tuple[int, int], int] = {}
        for time, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            u, v = self.ids[left], self.ids[right]
            self.merged_at.setdefault((u, v), time)
            self.parts.setdefault(self.ids[left + right], (time, u, v))
        self.longest = max(len(t.removesuffix(self.suffix)) for t in self.ids)
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        self.arcs: dict[tuple[int, int], bool] = {}
        self.starts: dict[int, bool] = {}

    def _joined(self, x: int, y: int, before: int) -> bool:
        """Whether y could follow x once all merges made before that time were applied."""
        while self.merged_at.get((x, y), before) >= before:
            made_x, made_y = self.parts.get(x, (-1,))[0], self.parts.get(y, (-1,))[0]
            if made_x < 0 and made_y < 0:
                return True
            before = max(made_x, made_y)
            if x == y:
                _, u, v = self.parts[x]
                x, y = v, u
                if u == v:  # a run of u pairs up from the left, so two pairs may meet
                    before = self.merged_at[u, v]
            elif made_y > made_x:
                _, u, v = self.parts[y]
                if x == u == v:  # of an odd run the single one comes last
                    return False
                y = u
            else:
                x = self.parts[x][2]
        return False

    def arc(self, x: int, y: int) -> bool:
        known = self.arcs.get((x, y))
        if known is None:
            if len(self.arcs) > MAX_ARCS:
                self.arcs.clear()
            known = self.arcs[x, y] = self._joined(x, y, len(self.merged_at) + 1)
        return known

    def start(self, token: int) -> bool:
        """Whether the merges ever make this token: its two parts met when it was their turn."""
        known = self.starts.get(token)
        if known is None:
            made, *parts = self.parts.get(token, (-1,))
            known = self.starts[token] = made < 0 or (self._joined(*parts, made) and all(map(self.start, parts)))
        return known

    def encode_word(self, word: str) -> list[int]:
        """The word's token ids; a special string gives its own id."""
        if word in self.specials:
            return [self.specials[word]]
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        whole = self.ids.get(text + self.suffix)
        if whole is not None and self.start(whole):
            return [whole]
        n, ids, longest = len(text), self.ids, self.longest
        last: list[int | None] = [None] * (n + 1)  # the state after each prefix
        begin = [0] * (n + 1)
        for end in range(1, n + 1):
            tail = self.suffix if end == n else ""
            for at in range(max(0, end - longest), end):
                token = ids.get(text[at:end] + tail)
                if token is None or not self.start(token):
                    continue
                if at == 0 or (last[at] is not None and self.arc(last[at], token)):
                    last[end], begin[end] = token, at
                    break
        out, end = [], n
        while end:
            out.append(last[end])
            end = begin[end]
        return out[::-1]

    def decode(self, ids: Iterable[int]) -> str:
        """The labels with blanks between, as a vocabulary without a decoder gives them."""
        return " ".join(self.labels[i] for i in ids)


@lru_cache(1)
def _encoder(definition: str) -> tuple[TokenAutomaton, PieceMemo]:
    automaton = TokenAutomaton(definition)

    def encode(words: list[str]) -> list[bytes]:
        return [array("I", automaton.encode_word(w)).tobytes() for w in words]

    return automaton, PieceMemo(encode, False, special_splitter(list(automaton.specials)), normalise_lower)


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """Encode every text and decode its ids again: (doc_id, n_tokens, ids, decoded).

    ``definition`` is the text of a tokenizer file with lower-cased words and a word-end
    mark; ``ids`` holds little-endian 32-bit numbers. Null texts count as empty and give
    no ids and an empty text; repeated rows are encoded each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, memo = _encoder(definition)
        label = automaton.labels.__getitem__
        for batch in batches:
            for rows, texts in text_runs(batch.column("text")):
                ids, sizes = encoded(memo, texts)
                own = np.split(ids, np.cumsum(sizes)[:-1])
                columns = [batch.column("doc_id")[rows], pa.array(sizes, pa.int64()), pa.array([x.tobytes() for x in own], pa.binary()), pa.array([" ".join(map(label, x.tolist())) for x in own], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, decoded string")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document and return the digests, to check that tokenised corpora hold what they should."""
    coded = encode_and_decode(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
