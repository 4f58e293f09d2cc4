"""How document filters interact: what each removes in every order in which they can be applied.

Which of the 2^n subsets of n filters a document survives is a word of 2^n bits. Counting the
set bits at every position of all words gives the survivors of every subset, and what a filter
removes at any step of any order is the difference of two of these counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table, stored

MOST_FILTERS = 5  # 2^5 subsets fill a word of 32 bits
BLANKS = " \t\n\x0b\f\r"


def text_failures(text: Column) -> dict[str, Column]:
    """The conditions under which a text fails: A, too short; B, repetitive; C, capitals; D, special characters."""
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.split(trimmed, r"[\x20\x09-\x0D]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    return {
        "A": n_words < 100,
        "B": (n_words > 0) & (100 * F.size(F.array_distinct(words)) < 80 * n_words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its part (lang), one boolean column for each of the filters A to E, true where it fails, and good and toxic.

    E fails texts that a smaller doc_id has too. A null text is empty, a null lang the part ''.
    Rows without doc_id have no smaller one and pass E, as do repeated rows of the smallest
    doc_id. A document is good or toxic if any of its label rows says so. Only digests of the
    texts are shuffled, and the smallest doc_id of each text is found map-side first.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), *(c.alias(k) for k, c in text_failures(text).items())))
    firsts = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.lit(True).alias("first"))
    said = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = rows.join(firsts, ["doc_id", "digest"], "left").join(said, "doc_id", "left")
    return found.select("part", "A", "B", "C", "D", (F.col("doc_id").isNotNull() & F.col("first").isNull()).alias("E"), *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def position_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have a one at each position.

    Carry-save adders turn three words into a sum and a carry of twice the weight until at most
    two words of each weight are left, so only those are taken apart into bits.
    """
    totals, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while (third := len(words) // 3) > 0:
            a, b, c = words[: 3 * third].reshape(3, third)
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third :]])
        totals += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return totals


def subset_survivors(judged: DataFrame, filters: tuple[str, ...], cohorts: tuple[str, ...]) -> DataFrame:
    """(part, subset, documents, a column for each cohort): the documents that pass all filters of the subset.

    ``subset`` has a bit for each filter. ``judged`` has part, a boolean column for each filter,
    true where the document fails, and one for each cohort. Every subset has a row, also with 0.
    """
    if len(filters) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters, got {len(filters)}")
    subsets = np.arange(2 ** len(filters))
    survival = np.array([sum(1 << int(s) for s in subsets if not s & failed) for failed in subsets], np.uint32)
    failed = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    names = ["part", "subset", "documents", *cohorts]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            of, words = parts.indices.to_numpy(), survival[batch["failed"].to_numpy()]
            order = np.argsort(of, kind="stable")
            flags = [np.ones(len(of), bool), *(batch[c].to_numpy(zero_copy_only=False) for c in cohorts)]
            for part, rows in zip(parts.dictionary.to_pylist(), np.split(order, np.cumsum(np.bincount(of))[:-1])):
                counts = [position_counts(words[rows[flag[rows]]])[: len(subsets)] for flag in flags]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(subsets)), pa.array(subsets, pa.int32()), *map(pa.array, counts)], names)

    counted = judged.select("part", failed.alias("failed"), *cohorts).mapInArrow(run, "part string, subset int, documents long" + "".join(f", {c} long" for c in cohorts))
    return counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in names[2:]))


def filter_interactions(judged: DataFrame, filters: tuple[str, ...], cohorts: tuple[str, ...]) -> DataFrame:
    """One row for every part, order of the filters and step.

    kept: documents left after the step; removed: taken by it; redundant: failing its filter but
    removed before; unique_fails: failing its filter only; <cohort>_lost: documents of the cohort
    taken by it; shapley: what its filter removes, summed over all orders. No documents, no rows.
    """
    everything = 2 ** len(filters) - 1
    lost = [f"{c}_lost" for c in cohorts]
    columns = ["kept", "removed", "redundant", "unique_fails", *lost]

    def report(survivors: pd.DataFrame) -> pd.DataFrame:
        left = survivors.sort_values("subset")
        documents, others = left["documents"].to_numpy(), [left[c].to_numpy() for c in cohorts]
        rows = []
        for order in permutations(range(len(filters))):
            before = 0
            for step, f in enumerate(order, 1):
                after = before | 1 << f
                removed = documents[before] - documents[after]
                failing = documents[0] - documents[1 << f]
                alone = documents[everything ^ 1 << f] - documents[everything]
                rows.append((filters[f], "".join(filters[i] for i in order), step, documents[after], removed, failing - removed, alone, *(o[before] - o[after] for o in others)))
                before = after
        table = pd.DataFrame(rows, columns=["filter", "filter_order", "step", *columns])
        table["shapley"] = table.groupby("filter")["removed"].transform("sum")
        return table.assign(part=left["part"].iloc[0])[["part", "filter_order", "step", *columns, "shapley"]]

    return subset_survivors(judged, filters, cohorts).groupBy("part").applyInPandas(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in [*columns, "shapley"]))


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How five text filters interact over all documents, for each language."""
    judged = judged_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_interactions(judged, ("A", "B", "C", "D", "E"), ("good", "toxic"))
