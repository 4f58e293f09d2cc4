"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of
``documents``. ``folder`` holds the corpus tables; only labels are read from it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.filters import keep_texts
from basketry.llm.jaccard_join import similar_groups
from basketry.llm.language import UNDETERMINED, learn_languages, text_languages
from basketry.llm.packing import pack_documents
from basketry.llm.quality import learn_from_labels, quality_scores
from basketry.llm.tables import read_table
from basketry.session import store_root

MIN_QUALITY = 0.5
#: Below this a text is like none of the corpus's languages.
MIN_LANGUAGE = 0.1


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier finds likelier bad than good."""
    table = learn_from_labels(spark, folder, docs)
    return keep_texts(docs, lambda texts: quality_scores(texts, table) >= MIN_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents without letters and those like none of the languages that the corpus names."""
    model = learn_languages(docs)

    def known(texts: list[str]):
        names, scores = text_languages(texts, model)
        return (names != UNDETERMINED) & (scores >= MIN_LANGUAGE)

    return keep_texts(docs, known)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that link by their shingles keep the one with the smallest doc_id, of rows equal in all columns one.

    Rows are told apart by a hash of their values, so null and repeated doc_ids lose no text.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    groups = similar_groups(keyed.select(F.col(key).alias("doc_id"), "text")).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key")))
    chosen = keyed.select(key, "doc_id").distinct().join(groups.distinct(), key).groupBy("component_id").agg(first.alias("first")).select(F.col("first.key").alias(key))
    return keyed.join(chosen, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and place it in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, keeping each stage's result in the shared folder."""
    target = f"{store_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
