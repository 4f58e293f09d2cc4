"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

from basketry.llm.words import _char_values, chunked, mix, span_hashes

WORDS = 5
MIN_SIMILARITY = 0.75
# White space that parts words here: the blank and the controls from tab to carriage return.
_PARTING = np.zeros(0x110000, bool)
_PARTING[[*range(9, 14), 32]] = True
_LOWER = np.arange(0x110000, dtype=np.uint32)
_LOWER[65:91] += 32


def shingle_hashes(texts: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(64-bit hashes of all texts' shingles in a row, shingles of each text).

    A-Z count as a-z; words are parted by blanks, tabs and line ends. A text with fewer
    than ``words`` words is one shingle as a whole; one without words has none. Repeated
    shingles are repeated.
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for chunk in chunked(texts):
        chars = np.frombuffer(("\0".join(chunk) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        stops = np.cumsum(np.fromiter(map(len, chunk), np.int64, len(chunk)) + 1) - 1
        gap = _PARTING[chars]
        gap[stops] = True
        before = np.concatenate([[True], gap[:-1]])
        starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
        word = span_hashes(_char_values()[_LOWER[chars]], starts, ends)
        upto = np.searchsorted(starts, stops)
        per_text = np.diff(upto, prepend=0)
        own = np.where(per_text == 0, 0, np.maximum(per_text - words + 1, 1))
        text = np.repeat(np.arange(len(chunk)), own)
        first = np.arange(len(text)) - np.repeat(np.cumsum(own) - own, own) + (upto - per_text)[text]
        hashes.append(span_hashes(mix(word), first, np.minimum(first + words, upto[text])))
        counts.append(own)
    return np.concatenate(hashes), np.concatenate(counts)
