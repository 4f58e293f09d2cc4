"""Packing tokenised documents into as few fixed-length training sequences as possible.

Documents are dealt over partitions, each packed best-fit decreasing. A lower bound
from dual feasible functions tells whether a partition could do with fewer sequences.
Those that might hand the documents of their unfilled sequences on to be dealt anew,
over fewer partitions, and packed again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.tables import read_table, stored
from basketry.llm.token_counts import tokenizer_file
from basketry.llm.words import PieceMemo, encoded, special_splitter, text_runs

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
PIECES_PER_PARTITION = 50_000
REPACK_ROUNDS = 3


@lru_cache(1)
def _encoder(definition: str) -> PieceMemo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceMemo(encode, True, special_splitter([t.content for t in tokenizer.get_added_tokens_decoder().values()]))


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise documents and cut the long ones: (doc_id, piece, start, length, ids).

    ``definition`` is the text of a byte-level tokenizer file; ``ids`` holds little-endian
    32-bit numbers. Each document ends with ``end_id``, so a null or empty text is one
    piece of one id. Of a document over ``capacity`` only the first piece is shorter.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _encoder(definition)
        for batch in batches:
            for rows, texts in text_runs(batch.column("text")):
                ids, sizes = encoded(memo, texts)
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                sizes, begins = sizes + 1, ends - sizes + np.arange(len(sizes))
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (sizes - (pieces - 1) * capacity)[doc]
                start = np.where(piece == 0, 0, first + (piece - 1) * capacity)
                length = np.where(piece == 0, first, capacity)
                at = begins[doc] + start
                own = [ids[a : a + n].tobytes() for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                columns = [batch.column("doc_id")[rows].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat.

    For each threshold t the function that takes lengths over capacity - t as full, those
    under t as nothing and others as they are is dual feasible: the values in a bin never
    sum to more than its capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    full = number[capacity] - number[capacity - t]
    between = total[capacity - t] - np.where(t > 0, total[t - 1], 0)
    return int(np.max(full - (-between // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of each length, its offset there, free room of each bin)."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, b = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = b, capacity - room
        free[b] = room - size
        if free[b]:
            with_room[free[b]].append(b)
            rooms |= 1 << free[b]
    return bins, offsets, np.array(free, np.int64)


def _pack_partitions(pieces: DataFrame, partitions: int, turn: int, capacity: int) -> DataFrame:
    columns = [c for c in pieces.columns if c != "part"]

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[columns].sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        first = (turn << 56) + (int(key[0]) << 32)
        gap = len(free) > fewest_bins(lengths, capacity)
        return rows.assign(sequence_id=first + bins, offset=offsets, open=gap & (free[bins] > 0))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long").add("open", "boolean")
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(partitions)))
    return dealt.groupBy("part").applyInPandas(pack, schema)


def _bins(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, per_partition: int = PIECES_PER_PARTITION, rounds: int = REPACK_ROUNDS) -> DataFrame:
    """Place pieces of 1 to ``capacity`` tokens: the rows of ``pieces`` with sequence_id and offset.

    ``pieces`` has doc_id, piece and length, and maybe more columns. Full sequences, and all
    of a partition that needs no fewer by its bound, stay as they are. The other pieces are
    dealt and packed anew, over fewer partitions, up to ``rounds`` times in all, as long as
    that saves sequences.
    """
    packed = stored(_pack_partitions(pieces, max(1, -(-pieces.count() // per_partition)), 0, capacity))
    done = packed.where("not open")
    left = packed.where("open")
    for turn in range(1, rounds):
        partitions = -(-left.count() // per_partition)
        if not partitions or left.select(F.shiftright("sequence_id", 32)).distinct().count() < 2:
            break
        again = stored(_pack_partitions(left.drop("sequence_id", "offset", "open"), partitions, turn, capacity))
        if _bins(again) >= _bins(left):
            break
        done, left = done.unionByName(again.where("not open")), again.where("open")
    return done.unionByName(left).drop("open")


def pack_documents(docs: DataFrame, definition: str | None = None) -> DataFrame:
    """Tokenise documents and place them: (doc_id, piece, start, length, ids_crc32, sequence_id, offset)."""
    tokens = token_pieces(docs, definition or tokenizer_file("byte_bpe_50k.json"))
    pieces = stored(tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack_sequences(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_table(spark, folder, "documents"))
