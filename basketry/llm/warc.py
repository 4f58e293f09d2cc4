"""Web pages as WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own; a seek table at the end of
each bundle lists them, and an index maps every record to its frame and its offset there.
Pages with equal payloads are stored once: the others are revisit records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table, stored
from basketry.session import store_root

FRAME_BYTES = 1 << 20
REVISIT_FROM_BYTES = 0
FRAMES_PER_READER = 16
# Numbers of the Zstandard seekable format: the skippable frame that holds the table, and its last four bytes.
SKIPPABLE_FRAME, SEEK_TABLE_END = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame_at long, frame_bytes long, record_at long, record_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    """Rows as Arrow columns, in which numbers stay exact beside nulls."""
    fields = [f.split() for f in ddl.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64() if kind == "long" else pa.string()) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def _urn(page_id: int | None) -> str:
    """A record's id; that of a page without page_id ends in nothing."""
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str) -> int | None:
    return None if urn == _urn(None) else int(urn[len("<urn:page:") : -1])


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if ``refers_to`` names another page."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _urn(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of each record in a decompressed frame."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        head = dict(line.split(": ", 1) for line in data[at:body].decode().split("\r\n")[1:-2])
        size = int(head["Content-Length"])
        yield head, data[body : body + size]
        at = body + size + 4


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The bundle's last, skippable frame: each frame's compressed and decompressed size."""
    body = b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEK_TABLE_END)
    return struct.pack("<II", SKIPPABLE_FRAME, len(body)) + body


def read_seek_table(end: bytes) -> list[tuple[int, int]]:
    """The frames' sizes from a bundle's last bytes."""
    count, _, mark = struct.unpack("<IBI", end[-9:])
    if mark != SEEK_TABLE_END:
        raise ValueError("no seek table at the end of the bundle")
    return list(struct.iter_unpack("<II", end[-9 - 8 * count : -9]))


def with_responses(pages: DataFrame, revisit_from: int = REVISIT_FROM_BYTES) -> DataFrame:
    """Add ``refers_to``: for equal payloads of that size or more, the largest page_id, and null for that page itself.

    Repeated rows of that page and pages without page_id refer to nothing either, so their payload is stored again.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256)
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", digest.alias("same"))
    leaders = rows.groupBy("same").agg(F.max("page_id").alias("leader"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    refers = (F.col("leader") != F.col("page_id")) & (F.coalesce(F.octet_length("html"), F.lit(0)) >= revisit_from)
    return rows.join(leaders, "same", "left").select("page_id", "url", "html", F.when(refers, F.col("leader")).alias("refers_to"))


def write_bundles(pages: DataFrame, folder: str, date: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write (page_id, url, html, refers_to) rows as bundles into the shared ``folder`` and return the record index.

    Each task writes bundles of its own name and reports them only when they are whole, so
    what a lost task leaves behind is never read. A null html is an empty payload.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name = f"{uuid.uuid4().hex}.warc.zst"
        packer = zstandard.ZstdCompressor(level=3)
        frames: list[tuple[int, int]] = []
        index: list[tuple] = []
        waiting: list[tuple[int, bytes]] = []
        out, at = None, 0

        def flush() -> None:
            nonlocal out, at
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            data = b"".join(r for _, r in waiting)
            frame = packer.compress(data)
            out.write(frame)
            begin = 0
            for page_id, record in waiting:
                index.append((page_id, name, at, len(frame), begin, len(record)))
                begin += len(record)
            frames.append((len(frame), len(data)))
            at += len(frame)
            waiting.clear()

        size = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = warc_record(page_id, url, (html or "").encode(), refers_to, date)
                waiting.append((page_id, record))
                size += len(record)
                if size >= frame_bytes:
                    flush()
                    size = 0
        if waiting:
            flush()
        if out is not None:
            out.write(seek_table(frames))
            out.close()
            yield _batch(index, INDEX)

    return pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, INDEX)


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back and describe their payloads: the columns of RECORDS."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for bundle, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(f"{root}/{bundle}") as file:
                    data = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
                rows = []
                for head, block in read_records(data):
                    page_id = _page_of(head["WARC-Record-ID"])
                    http, _, payload = block.partition(b"\r\n\r\n")
                    told = head["WARC-Payload-Digest"].removeprefix("sha1:")
                    if head["WARC-Type"] == "response" and payload_digest(payload) != told:
                        raise ValueError(f"the payload of page {page_id} does not match its digest")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    rows.append((page_id, length, told, head["WARC-Type"], _page_of(head.get("WARC-Refers-To", _urn(None)))))
                yield _batch(rows, RECORDS)

    frames = index.select("bundle", "frame_at", "frame_bytes").distinct()
    # The list of frames is small however large they are, so the number of tasks is set by their count.
    return frames.repartition(1 + frames.count() // FRAMES_PER_READER).mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared folder and list what the archives hold."""
    target = f"{store_root(spark)}/warc-{uuid.uuid4().hex}"
    target = target if "://" in target or target.startswith("file:") else f"file://{target}"
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = stored(write_bundles(with_responses(read_table(spark, folder, "pages")), target, date))
    return read_bundles(index, target)
