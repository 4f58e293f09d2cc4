"""Vectorised splitting of texts into the pieces that a BPE tokenizer encodes one by one.

BPE tokenizers split a text by a pattern and never merge across the pieces, so a
text's ids are its pieces' ids in a row. A corpus repeats most pieces: here numpy
splits a batch of texts at once and each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

LETTER, NUMBER, OTHER, SPACE, END, SPECIAL = range(6)
# Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CHUNK_CHARS = 500_000
MEMO_PIECES = 600_000
_SAFE = re.compile(r"(?<=\S) (?=\S)")
_STEP = 0x9E3779B97F4A7C15 | 1
_KEPT_POWERS = 1 << 19


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers whose results look random."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _char_values() -> np.ndarray:
    return mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(_STEP))


def _new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    base = 0xD1342543DE82EF95
    out = []
    for b in (base, pow(base, -1, 2**64)):
        p = np.full(size, b, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    return _new_powers(_KEPT_POWERS)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of a value sequence; equal spans get equal hashes."""
    # Longer tables, for the few texts that need them, don't stay in memory.
    up, down = _powers() if len(values) < _KEPT_POWERS else _new_powers(len(values) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[: len(values)], dtype=np.uint64)])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64) * np.uint64(_STEP))


@dataclass
class Pieces:
    joined: str
    starts: np.ndarray
    ends: np.ndarray
    per_text: np.ndarray  # pieces of each text


def split_pieces(texts: list[str], keep_spaces: bool, special: re.Pattern | None = None, normalise: Callable[[str], str] | None = None) -> Pieces:
    """Split texts as the usual byte-level pattern does.

    The pattern takes contractions ('s 't 're 've 'm 'll 'd), runs of letters, of
    numbers and of other marks. With ``keep_spaces`` a run takes the blank before it
    and the other white space forms pieces too; without, white space is dropped and
    each number character stands alone. Strings that ``special`` matches are pieces of
    their own, found before ``normalise`` changes the text around them.
    """
    if special or normalise:
        texts, spans = _prepared(texts, special, normalise or str)
    else:
        spans = []
    joined = "\0".join(texts) + "\0"
    chars = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _classes()[chars]
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kind[stops] = END
    for a, b in spans:
        kind[a:b] = SPECIAL
    start = np.ones(len(chars), bool)
    start[1:] = kind[1:] != kind[:-1]
    if keep_spaces:
        after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE)) + 1
        start[after - 1] = True
        start[after[chars[after - 1] == 32]] = False
    else:
        start |= kind == NUMBER
    for a, b in spans:
        start[a] = True
        start[a + 1 : b] = False
    quote = np.flatnonzero((chars[:-1] == 39) & start[:-1] & (kind[1:] == LETTER))
    first, second = chars[quote + 1], chars[np.minimum(quote + 2, len(chars) - 1)]
    taken = np.isin(first, [ord(c) for c in "stmd"]).astype(np.int64)
    for a, b in ("re", "ve", "ll"):
        taken[(first == ord(a)) & (second == ord(b))] = 2
    quote, taken = quote[taken > 0], taken[taken > 0]
    start[quote + 1] = False
    rest = quote + 1 + taken
    start[rest[kind[rest] == LETTER]] = True
    bounds = np.flatnonzero(start | (kind == END))
    begin, finish = bounds[:-1], bounds[1:]
    real = (kind[begin] != END) & (keep_spaces | (kind[begin] != SPACE))
    begin, finish = begin[real], finish[real]
    upto = np.searchsorted(begin, stops)
    return Pieces(joined, begin, finish, np.diff(upto, prepend=0))


def _prepared(texts: list[str], special: re.Pattern | None, normalise: Callable[[str], str]) -> tuple[list[str], list]:
    """The texts, normalised outside special strings, and those strings' spans in the joined text."""
    out, spans, offset = [], [], 0
    for text in texts:
        parts = special.split(text) if special else [text]
        parts[::2] = [normalise(x) for x in parts[::2]]
        at = offset
        for i, part in enumerate(parts):
            if i % 2:
                spans.append((at, at + len(part)))
            at += len(part)
        out.append("".join(parts))
        offset = at + 1
    return out, spans


def safe_parts(texts: list[str], limit: int = CHUNK_CHARS) -> tuple[list[str], np.ndarray]:
    """(parts, parts per text): texts over ``limit`` characters are cut before a single blank between marks.

    A piece always ends there, so the parts' pieces are the text's pieces.
    """
    parts, counts = [], []
    for text in texts:
        at, n = 0, len(parts)
        while len(text) - at > limit and (cut := _SAFE.search(text, at + limit)):
            parts.append(text[at : cut.start()])
            at = cut.start()
        parts.append(text[at:])
        counts.append(len(parts) - n)
    return parts, np.array(counts, np.int64)


def chunked(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts with about ``limit`` characters each."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        if chunk and size + len(text) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


class PieceMemo:
    """Remembers what ``encode`` gave for each distinct piece, up to a bounded number of pieces."""

    def __init__(self, encode: Callable[[list[str]], list], keep_spaces: bool, special: re.Pattern | None = None, normalise: Callable[[str], str] | None = None):
        self.encode, self.rules, self.known = encode, (keep_spaces, special, normalise), {}

    def lookup(self, texts: list[str]) -> tuple[np.ndarray, list, np.ndarray]:
        """(pieces per text, values of the distinct pieces, each piece's place among them)."""
        pieces = split_pieces(texts, *self.rules)
        values = _char_values()[np.frombuffer(pieces.joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
        places, distinct = pd.factorize(span_hashes(values, pieces.starts, pieces.ends))
        example = np.empty(len(distinct), np.int64)
        example[places] = np.arange(len(places))
        keys = distinct.tolist()
        if len(self.known) > MEMO_PIECES:
            self.known = {}
        new = [i for i, k in enumerate(keys) if k not in self.known]
        if new:
            spans = zip(pieces.starts[example[new]].tolist(), pieces.ends[example[new]].tolist(), strict=True)
            found = self.encode([pieces.joined[a:b] for a, b in spans])
            self.known.update(zip((keys[i] for i in new), found, strict=True))
        return pieces.per_text, [self.known[k] for k in keys], places


def per_text_sums(per_text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum the pieces' values of each text; texts without pieces get 0."""
    total = np.concatenate([[0], np.cumsum(values)])
    upto = np.cumsum(per_text)
    return total[upto] - total[upto - per_text]


def flat_ids(values: list[bytes], places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all pieces in a row, number of ids of each piece) from little-endian uint32 bytes."""
    table = np.frombuffer(b"".join(values), "<u4")
    sizes = np.fromiter(map(len, values), np.int64, len(values)) // 4
    begins = np.cumsum(sizes) - sizes
    counts = sizes[places]
    shift = np.repeat(begins[places] - (np.cumsum(counts) - counts), counts)
    return table[shift + np.arange(len(shift))], counts


def special_splitter(contents: list[str]) -> re.Pattern | None:
    """Matches the tokenizer's special strings, longest first; None without any."""
    found = sorted(contents, key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, found)) + ")") if found else None


def normalise_lower(text: str) -> str:
    """NFC, then each character lower-cased by itself (so no final sigma)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def row_runs(texts: list[str], limit: int = CHUNK_CHARS) -> Iterator[slice]:
    """Slices of rows whose texts together have about ``limit`` characters."""
    at = 0
    for chunk in chunked(texts, limit):
        yield slice(at, at + len(chunk))
        at += len(chunk)


def text_runs(column: pa.Array, limit: int = CHUNK_CHARS) -> Iterator[tuple[slice, list[str]]]:
    """As ``row_runs``, with each slice's texts, so that few of a batch are Python strings at a time; null texts are empty."""
    run = np.cumsum(pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)) // limit
    bounds = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(column)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b > a:
            yield slice(a, b), [t or "" for t in column[a:b].to_pylist()]


def encoded(memo: PieceMemo, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts in a row, number of ids of each text)."""
    parts, per_text = safe_parts(texts)
    ids, counts = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
    for chunk in chunked(parts):
        per_part, values, places = memo.lookup(chunk)
        own, sizes = flat_ids(values, places)
        ids.append(own)
        counts.append(per_text_sums(per_part, sizes))
    return np.concatenate(ids), per_text_sums(per_text, np.concatenate(counts))
