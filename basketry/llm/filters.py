"""Keeping or dropping whole documents by their text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.words import text_runs


def keep_texts(docs: DataFrame, wanted: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """The rows, with all their columns, for whose text ``wanted`` gives true; null texts are shown to it as empty."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, bool), *(wanted(texts) for _, texts in text_runs(batch["text"]))]
            yield batch.filter(pa.array(np.concatenate(kept), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
