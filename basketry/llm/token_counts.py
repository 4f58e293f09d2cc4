"""Token counts of whole texts, encoded in batches on the executors."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm.tables import read_table
from basketry.llm.words import PieceMemo, chunked, normalise_lower, per_text_sums, safe_parts, special_splitter

CONTEXT_TOKENS = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The file's text; the driver reads it once and ships it with the tasks."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@lru_cache(1)
def _counter(definition: str) -> PieceMemo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = special_splitter([t.content for t in tokenizer.get_added_tokens_decoder().values()])

    def lengths(pieces: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceMemo(lengths, False, special, normalise_lower)


def count_tokens(docs: DataFrame, definition: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Each document's UTF-8 size and token count: (doc_id, n_bytes, n_tokens, over_limit).

    ``definition`` is the text of a tokenizer file whose normaliser is NFC and lower case
    and whose words are runs of letters or marks and single numbers. Texts are split where
    words end, which no token crosses; batches of about equal size go to the tokenizer,
    which sees each distinct word once and returns only lengths. A null text counts as
    empty: 0 bytes, 0 tokens. Repeated rows are counted each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _counter(definition)
        for batch in batches:
            parts, per_text = safe_parts([t or "" for t in batch.column("text").to_pylist()])
            counts = []
            for chunk in chunked(parts):
                per_part, lengths, places = memo.lookup(chunk)
                counts.append(per_text_sums(per_part, np.array(lengths, np.int64)[places]))
            totals = per_text_sums(per_text, np.concatenate([*counts, np.zeros(0, np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, to plan training runs and find texts over the context length."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
