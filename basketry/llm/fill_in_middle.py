"""Fill-in-the-middle training texts: documents cut in three and rearranged so that the middle comes last.

A document's lines are its units. Pieces of whole units are keyed by document and position,
shuffled once and sorted within their partitions. Whatever reads them then sees each text in
output order, piece by piece, and never holds more than a few pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
#: The order of the parts in the output of each form; a plain text is one part without a mark.
FORMS = {"plain": (b"",), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Where a part stands in the original text.
PLACES = {b"": 0, PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_BYTES = 64 * 1024
ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
DIGESTS = f"{ABOUT}, output_sha256 string, restored_sha256 string"


def _draws(seed: int, doc_id: int | None) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def _cut(data: bytes, ends: np.ndarray, start: int, stop: int) -> Iterator[bytes]:
    """The bytes from start to stop, cut at unit ends; only a unit that is longer than a piece is cut inside."""
    while stop - start > PIECE_BYTES:
        end = int(ends[np.searchsorted(ends, start + PIECE_BYTES, "right") - 1])
        end = end if start < end <= start + PIECE_BYTES else start + PIECE_BYTES
        yield data[start:end]
        start = end
    yield data[start:stop]


def _characters(data: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def arranged(data: bytes, doc_id: int | None, seed: int, share: int, suffix_first: int) -> tuple[tuple, Iterator[bytes]]:
    """((n, form, prefix_chars, middle_chars), pieces of the output in order) for one text in UTF-8."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    if data and data[-1] != 10:
        ends = np.append(ends, len(data))
    n = len(ends)
    one, two, three, four = _draws(seed, doc_id)
    if not data or any(mark in data for mark in MARKS) or three % 100 >= share:
        return (n, "plain", None, None), _cut(data, ends, 0, len(data))
    low, high = (int(ends[k - 1]) if k else 0 for k in sorted((one % (n + 1), two % (n + 1))))
    form = "spm" if four % 100 < suffix_first else "psm"
    spans = {PREFIX: (0, low), MIDDLE: (low, high), SUFFIX: (high, len(data))}

    def pieces() -> Iterator[bytes]:
        for mark in FORMS[form]:
            for i, piece in enumerate(_cut(data, ends, *spans[mark])):
                yield piece if i else mark + piece

    return (n, form, _characters(data[:low]), _characters(data[low:high])), pieces()


def rearranged(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """The pieces of all output texts: (row, position, piece) and what is known of their document.

    ``docs`` has doc_id and text. ``share`` per cent of the documents are rearranged, of these
    ``suffix_first`` per cent with the suffix in front. Empty texts and texts that hold a mark
    stay plain; a null text is empty. Every row is a document of its own, also a repeated one or
    one without doc_id. A document's pieces are in one partition, next to each other and in order.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"), F.xxhash64("doc_id", "text").alias("dealt"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            for doc_id, data, *keys in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["row"].to_pylist(), batch["dealt"].to_pylist()):
                about, pieces = arranged(data.as_py(), doc_id, seed, share, suffix_first)
                for position, piece in enumerate(pieces):
                    out.append((*keys, position, piece, doc_id, *about))
                    held += len(piece)
                    if held > 16 * PIECE_BYTES:
                        yield _batch(out, PIECES)
                        out, held = [], 0
            yield _batch(out, PIECES)

    pieces = rows.mapInArrow(run, f"row long, dealt long, position int, piece binary, {ABOUT}")
    return pieces.repartition("dealt").drop("dealt").sortWithinPartitions("row", "position")


_ABOUT = [("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
PIECES = pa.schema([("row", pa.int64()), ("dealt", pa.int64()), ("position", pa.int32()), ("piece", pa.binary()), *_ABOUT])
_RESTORING = pa.schema([("row", pa.int64()), ("place", pa.int32()), ("position", pa.int32()), ("piece", pa.binary()), ("output_sha256", pa.string()), *_ABOUT])
_TEXTS = pa.schema([*_ABOUT, ("text", pa.string())])
_DIGESTS = pa.schema([*_ABOUT, ("output_sha256", pa.string()), ("restored_sha256", pa.string())])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def output_texts(pieces: DataFrame) -> DataFrame:
    """One row per document with its whole output as ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        about, parts = None, []
        for batch in batches:
            done = []
            for row in zip(*(batch[name].to_pylist() for name in ("position", "piece", *(n for n, _ in _ABOUT)))):
                if row[0] == 0 and about is not None:
                    done.append((*about, b"".join(parts).decode()))
                    parts = []
                about = row[2:]
                parts.append(row[1])
            yield _batch(done, _TEXTS)
        if about is not None:
            yield _batch([(*about, b"".join(parts).decode())], _TEXTS)

    return pieces.mapInArrow(run, f"{ABOUT}, text string")


def _output_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces as read from the output, without marks and with their place in the original; after each text a row with its digest."""
    digest, last, place = None, None, 0
    for batch in batches:
        out = []
        for row, position, piece, *about in zip(*(batch[name].to_pylist() for name in ("row", "position", "piece", *(n for n, _ in _ABOUT)))):
            if position == 0:
                if last is not None:
                    out.append((last[0], 3, 0, b"", digest.hexdigest(), *last[1]))
                digest, last, place = hashlib.sha256(), (row, about), 0
            digest.update(piece)
            mark = piece[:3] if about[2] != "plain" and piece[:3] in MARKS else b""
            place = PLACES[mark] if mark else place
            out.append((row, place, position, piece[len(mark) :], None, *about))
        yield _batch(out, _RESTORING)
    if last is not None:
        yield _batch([(last[0], 3, 0, b"", digest.hexdigest(), *last[1])], _RESTORING)


def _restored_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest = hashlib.sha256()
    for batch in batches:
        done = []
        for piece, output, *about in zip(*(batch[name].to_pylist() for name in ("piece", "output_sha256", *(n for n, _ in _ABOUT)))):
            if output is None:
                digest.update(piece)
            else:
                done.append((*about, output, digest.hexdigest()))
                digest = hashlib.sha256()
        yield _batch(done, _DIGESTS)


def output_digests(pieces: DataFrame) -> DataFrame:
    """Per document the SHA-256 of its output and of the text restored from that output.

    Restoring finds the parts by their marks alone and sorts the pieces again within their
    partitions, this time by where they stood in the original; nothing is shuffled again.
    """
    read = pieces.mapInArrow(_output_digests, f"row long, place int, position int, piece binary, output_sha256 string, {ABOUT}")
    return read.sortWithinPartitions("row", "place", "position").mapInArrow(_restored_digests, DIGESTS)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents and check that each can be restored from its output."""
    return output_digests(rearranged(read_table(spark, folder, "documents")))
