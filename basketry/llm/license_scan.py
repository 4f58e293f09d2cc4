"""License notices inside documents, found by voting on diagonals; DataFrame functions only.

Every pair of neighbouring words in a document is joined with the places where it stands in
the templates. Pairs that belong to one copy of a template have the same distance between both
places, their diagonal, so a copy shows as a diagonal with many votes. Words that were added or
left out move the rest of the copy to a diagonal near by; such neighbours are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.tables import read_table

#: Phrases that count wherever their words stand one after the other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Opening sentences of common license notices; most of their words must be there.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "licensed under CC BY 4.0": "cc-by",
    "licensed under CC BY-SA 4.0": "cc-by-sa",
    "licensed under CC BY-NC 4.0": "cc-by-nc",
}
#: The share of a notice's word pairs that a copy must have, and that one diagonal must have to count.
MIN_COVERED = 0.7
MIN_VOTES = 0.2
#: How far added or missing words may move the rest of a copy; half of a template at most.
DRIFT = 8
#: Templates go to every executor whole.
MOST_TEMPLATE_WORDS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scanned_words(text: Column) -> Column:
    """Runs of letters, digits and characters outside ASCII, with A-Z as a-z; null texts have none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def word_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """(keys, place, word, next, gram) for every two neighbouring words; ``rows`` has the array words."""
    zipped = rows.select(*keys, "words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("next"))
    pairs = zipped.select(*keys, F.posexplode(F.arrays_zip("words", "next")).alias("place", "pair")).where("pair.next is not null")
    return pairs.select(*keys, "place", F.col("pair.words").alias("word"), F.col("pair.next").alias("next"), F.xxhash64("pair.words", "pair.next").alias("gram"))


def template_pairs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """The word pairs of all templates with their number in ``n_pairs``."""
    if sum(len(t.split()) for t in [*phrases, *notices]) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"templates of more than {MOST_TEMPLATE_WORDS} words in all")
    rows = [F.struct(F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact")) for kind, exact in ((phrases, True), (notices, False)) for t, label in kind.items()]
    templates = spark.range(1).select(F.posexplode(F.array(*rows)).alias("template", "t")).select("template", "t.label", "t.exact", scanned_words(F.col("t.text")).alias("words"))
    return word_pairs(templates.withColumn("n_pairs", F.size("words") - 1), "template", "label", "exact", "n_pairs")


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """(doc_id, text_key, label, exact, first, last, covered) for every copy of a template.

    ``docs`` has doc_id, text_key and text. first and last are words of the document, counted
    from 0; ``covered`` is the share of the template's word pairs that the copy has, 1 for a
    phrase. Rows with equal doc_id and text_key are taken for one document.
    """
    keys = ["doc_id", "text_key", "template", "label", "exact", "n_pairs"]
    known = F.broadcast(template_pairs(docs.sparkSession, phrases, notices)).alias("t")
    pairs = word_pairs(docs.select("doc_id", "text_key", scanned_words(F.col("text")).alias("words")), "doc_id", "text_key").alias("d")
    same = (F.col("d.gram") == F.col("t.gram")) & (F.col("d.word") == F.col("t.word")) & (F.col("d.next") == F.col("t.next"))
    votes = pairs.join(known, same).select(*keys, F.col("t.place"), (F.col("d.place") - F.col("t.place")).alias("diagonal"))
    wanted = F.when(F.col("exact"), F.col("n_pairs")).otherwise(F.greatest(F.lit(2), F.col("n_pairs") * MIN_VOTES))
    diagonals = votes.groupBy(*keys, "diagonal").agg(F.collect_set("place").alias("places")).where(F.size("places") >= wanted)
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    drift = F.least(F.lit(DRIFT), F.col("n_pairs") / 2)
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True))
    copies = diagonals.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along))
    merged = copies.groupBy(*keys, "copy").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"),
        F.min(F.col("diagonal") + F.array_min("places")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("places") + 1).alias("last"),
    )
    covered = F.col("found") / F.col("n_pairs")
    compact = F.col("last") - F.col("first") <= F.col("n_pairs") + 2 * drift
    return merged.where((covered >= MIN_COVERED) & compact).select("doc_id", "text_key", "label", "exact", F.col("first").cast("long"), F.col("last").cast("long"), covered.alias("covered"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: its words, the places of phrases, and the labels of phrases and notices.

    n_base, first_word, last_word and base_labels come from phrases alone; labels has those of
    notices too. ``score`` is the highest share of a template that was found, 0 without one.
    Documents without text or license have counts of 0, null places and empty labels. Repeated
    rows and rows without doc_id each keep a row of their own.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    label, exact = F.col("label"), F.col("exact")

    def labels(of: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(of)), ",")

    found = license_spans(rows, phrases, notices).groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("first"))).alias("first_word"),
        F.max(F.when(exact, F.col("first"))).alias("last_word"),
        labels(F.when(exact, label)).alias("base_labels"),
        labels(label).alias("labels"),
        F.max("covered").alias("score"),
    )
    counted = rows.select("doc_id", "text_key", F.size(scanned_words(F.col("text"))).cast("long").alias("n_words"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left")
    empty = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return joined.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score").fillna(empty)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
