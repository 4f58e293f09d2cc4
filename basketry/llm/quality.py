"""A quality classifier of subword embeddings, trained on labelled documents.

Every word and character n-gram hashes to a learned vector; a document is the mean of
its vectors, and a softmax layer over that mean gives the class. Words also count as
"repeats the word before" or "new", which tells texts that say one thing again and again. Training is stochastic
gradient descent in numpy on a bounded sample; scoring runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.ngrams import TextCodes
from basketry.llm.samples import class_sample, fold
from basketry.llm.tables import read_table
from basketry.llm.words import chunked

BITS = 17
CHAR_SIZES = (1, 3)
DIMENSIONS = 8
SAMPLE_PER_CLASS = 2000
UPDATES = 10_000
LEARNING_RATE = 0.2
BUCKETS = ((len(CHAR_SIZES) + 1) << BITS) + 2
HELD_OUT = (3, 1)  # of three folds, the one numbered 1


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of all words and n-grams; each kind has buckets of its own."""
    codes = TextCodes(texts)
    text, words, repeats = codes.word_buckets(BITS)
    kinds = [(text, words), *(codes.char_buckets(n, BITS) for n in CHAR_SIZES), (text, repeats)]
    return np.concatenate([k[0] for k in kinds]), np.concatenate([k[1].astype(np.int64) + (i << BITS) for i, k in enumerate(kinds)])


def _bags(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            buckets, counts = np.unique(_features([text or ""])[1], return_counts=True)
            rows.append((label, buckets.astype(np.int32).tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
        yield pd.DataFrame(rows, columns=["label", "buckets", "weights"])


def train_quality(labelled: DataFrame, updates: int = UPDATES, seed: int = 7) -> np.ndarray:
    """Fit on (doc_id, text, label 0 or 1) and return what each bucket adds to class 1's log-odds.

    The last entry is the bias. The scores are means of these entries, because the
    softmax layer is linear in the mean vector. Without rows of both labels all are 0.
    """
    bags = labelled.select("text", F.col("label").cast("int").alias("label")).mapInPandas(_bags, "label int, buckets binary, weights binary").toPandas()
    table = np.zeros(BUCKETS + 1, np.float32)
    if bags["label"].nunique() < 2:
        return table
    chance = np.random.default_rng(seed)
    vectors = chance.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = chance.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    of_class = [np.flatnonzero(bags["label"] == k) for k in (0, 1)]
    buckets = [np.frombuffer(b, np.int32) for b in bags["buckets"]]
    weights = [np.frombuffer(w, np.float32) for w in bags["weights"]]
    for step in range(updates):
        label = step % 2  # both classes count alike, however rare one is
        i = chance.choice(of_class[label])
        own, weight = vectors[buckets[i]], weights[i]
        mean = weight @ own
        logits = mean @ layer + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[label] -= 1
        rate = LEARNING_RATE * (1 - step / updates)
        back = layer @ error
        layer -= 0.1 * rate * np.outer(mean, error)
        bias -= 0.1 * rate * error
        # Divided by the weights' square sum, a step moves long and short texts alike.
        vectors[buckets[i]] = own - (rate * weight / max(weight @ weight, 1e-9))[:, None] * back
    table[:-1] = vectors @ (layer[:, 1] - layer[:, 0])
    table[-1] = bias[1] - bias[0]
    return table


def quality_scores(texts: list[str], table: np.ndarray) -> np.ndarray:
    """The chance that each text is of class 1; empty texts get the bias alone."""
    sums = [np.zeros(0)]
    for chunk in chunked(texts):
        text, buckets = _features(chunk)
        found = np.bincount(text, minlength=len(chunk))
        sums.append(np.bincount(text, table[buckets], len(chunk)) / np.maximum(found, 1))
    return 1 / (1 + np.exp(-np.clip(np.concatenate(sums) + table[-1], -500, 500)))


def score_quality(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """(doc_id, score) of every document; null texts count as empty, repeated rows are scored each."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": quality_scores([t or "" for t in batch["text"]], table)})

    # Beside a null, pandas would round large ids, so they travel as text.
    scored = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def learn_from_labels(spark: SparkSession, folder: str, docs: DataFrame | None = None) -> np.ndarray:
    """Train on the labelled documents outside the held-out fold, at most about SAMPLE_PER_CLASS of each label."""
    labels = read_table(spark, folder, "labels").where(F.col("quality").isin(0, 1) & (fold("doc_id", HELD_OUT[0]) != HELD_OUT[1]))
    chosen = class_sample(labels.select("doc_id", F.col("quality").alias("label")), "label", SAMPLE_PER_CLASS)
    texts = (read_table(spark, folder, "documents") if docs is None else docs).select("doc_id", "text")
    return train_quality(texts.join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, with the fold that tells which were never trained on."""
    scored = score_quality(read_table(spark, folder, "documents"), learn_from_labels(spark, folder))
    return scored.select("doc_id", (fold("doc_id", HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
