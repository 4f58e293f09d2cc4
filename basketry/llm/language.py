"""Language identification by string kernels.

Two texts are alike as far as they share character n-grams of one to three characters,
each counted once and in lower case (a blended-spectrum presence kernel). Nyström landmarks, a few texts of
each language, stand for the whole kernel; one ridge regression per language against the
rest learns on them. Texts are scored by products of batch matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.ngrams import TextCodes
from basketry.llm.samples import class_sample, fold
from basketry.llm.tables import read_table
from basketry.llm.words import LETTER, _classes

BITS = 14
SIZES = (1, 2, 3)
SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 24
RIDGE = 1e-3
BATCH = 128
HELD_OUT = (5, 0)  # of five folds, the one numbered 0
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # n-gram presence by landmark, scaled to unit length
    weights: np.ndarray  # landmark similarities to language scores


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(texts by n-gram buckets: 1 where present, over the root of the row's sum; which texts have a letter)."""
    codes = TextCodes([t.lower() for t in texts])
    table = np.zeros(len(texts) << BITS, np.float32)
    for n in SIZES:
        text, bucket = codes.char_buckets(n, BITS)
        table[(text.astype(np.int64) << BITS) | bucket] = 1
    table = table.reshape(len(texts), -1)
    letters = np.zeros(len(texts), bool)
    is_letter = _classes()[codes.chars] == LETTER
    letters[codes.text[is_letter]] = True
    return table / np.sqrt(np.maximum(table.sum(1, keepdims=True), 1)), letters


def fit_languages(rows: pd.DataFrame) -> LanguageModel:
    """Fit on a sample with columns text and lang.

    Repeated texts count once and a hash orders the rest, so that copies or texts with one
    common opening do not take all of a language's landmarks.
    """
    rows = rows.drop_duplicates(["lang", "text"])
    rows = rows.assign(order=[crc32(t.encode("utf-8", "surrogatepass")) for t in rows["text"]]).sort_values(["lang", "order", "text"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros((0, 0)))
    grams = presence(rows["text"].tolist())[0]
    place = rows.groupby("lang").cumcount().to_numpy()
    landmarks = grams[place < LANDMARKS_PER_LANGUAGE]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])  # similarities to landmarks -> Nyström features
    x = (grams @ landmarks.T) @ root
    y = (rows["lang"].to_numpy()[:, None] == np.array(languages, object)).astype(float)
    balance = (1 / y.sum(0))[y.argmax(1)]
    xb = x * balance[:, None]
    solved = np.linalg.solve(xb.T @ x + RIDGE * np.eye(x.shape[1]), xb.T @ y)
    return LanguageModel(languages, landmarks.T.copy(), (root @ solved).astype(np.float32))


def text_languages(texts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """(language, score from 0 to 1) of each text; ``und`` and 0 for texts without a letter.

    The regression gives a text like those of its language about 1 and others about 0. All
    texts are ``und`` when the model has learned no language.
    """
    names = np.array([*model.languages, UNDETERMINED], object)
    found, best = [np.zeros(0, object)], [np.zeros(0)]
    for at in range(0, len(texts), BATCH):
        grams, letters = presence(texts[at : at + BATCH])
        scores = np.hstack([(grams @ model.landmarks) @ model.weights, np.full((len(grams), 1), -np.inf)])
        top = np.where(letters, scores.argmax(1), len(names) - 1)
        found.append(names[top])
        best.append(scores[np.arange(len(top)), top].clip(0, 1))
    return np.concatenate(found), np.concatenate(best)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every document; null texts are ``und``, repeated rows are judged each."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names, scores = text_languages([t or "" for t in batch["text"]], model)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    # Beside a null, pandas would round large ids, so they travel as text.
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, "doc_id string, lang_pred string, score double")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def learn_languages(docs: DataFrame) -> LanguageModel:
    """Fit on documents with a known language outside the held-out fold, about SAMPLE_PER_LANGUAGE of each."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold("doc_id", HELD_OUT[0]) != HELD_OUT[1]))
    return fit_languages(class_sample(known.select("doc_id", "text", "lang"), "lang", SAMPLE_PER_LANGUAGE).select("text", "lang").toPandas())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with the fold that tells which were never learned from."""
    docs = read_table(spark, folder, "documents")
    found = predict_languages(docs, learn_languages(docs))
    return found.select("doc_id", (fold("doc_id", HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"), "lang_pred", "score")
