"""Hashed character n-grams and words of many texts at once."""

from __future__ import annotations

import numpy as np

from basketry.llm.words import SPACE, _char_values, _classes, span_hashes


class TextCodes:
    """The code points of several texts in a row, each text followed by one stop."""

    def __init__(self, texts: list[str]):
        self.chars = np.frombuffer(("\0".join(texts) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
        self.stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
        self.text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(self.stops, prepend=-1))

    def char_buckets(self, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, bucket) of every run of ``size`` characters inside a text."""
        n = len(self.chars) - size + 1
        if n <= 0:
            return np.zeros(0, np.int32), np.zeros(0, np.uint32)
        mixed = np.full(n, size, np.uint32)
        for i in range(size):
            mixed = (mixed ^ self.chars[i : i + n]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        inside = np.ones(n, bool)
        for i in range(size):
            at = self.stops - i
            inside[at[(at >= 0) & (at < n)]] = False
        return self.text[:n][inside], (mixed * np.uint32(0x85EBCA6B) >> np.uint32(32 - bits))[inside]

    def word_buckets(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, bucket, whether it repeats the word before) of every word, words being parted by white space."""
        gap = _classes()[self.chars] == SPACE
        gap[self.stops] = True
        before = np.concatenate([[True], gap[:-1]])
        starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(gap & ~before)
        hashes = span_hashes(_char_values()[self.chars], starts, ends)
        text = self.text[starts]
        repeats = np.zeros(len(starts), bool)
        repeats[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
        return text, (hashes >> np.uint64(64 - bits)).astype(np.uint32), repeats
