"""MinHash fingerprints of documents, and near-duplicate pairs found by them.

A fingerprint keeps, for each of several universal hash functions, the smallest value over
the document's word shingles. Two documents agree in about as many places as their
shingle sets overlap. Bands of the fingerprint joined in Spark bring likely pairs together,
and their exact Jaccard similarity is then computed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import connected
from basketry.llm.shingles import MIN_SIMILARITY, shingle_hashes
from basketry.llm.tables import stored
from basketry.llm.words import row_runs

PERMUTATIONS = 128
BAND_ROWS = 4
_BLOCK = 1 << 16


@lru_cache(4)
def _functions(permutations: int) -> tuple[np.ndarray, np.ndarray]:
    chance = np.random.default_rng(20)
    return chance.integers(0, 2**63, permutations, np.uint64) * np.uint64(2) + np.uint64(1), chance.integers(0, 2**63, permutations, np.uint64)


def signatures(texts: list[str], permutations: int = PERMUTATIONS) -> np.ndarray:
    """One row of 16-bit minima per text; texts without words get the largest value everywhere."""
    hashes, counts = shingle_hashes(texts)
    factors, shifts = _functions(permutations)
    out = np.full((len(texts), permutations), 2**32 - 1, np.uint32)
    ends = np.cumsum(counts)
    filled = np.flatnonzero(counts)
    # Whole texts are taken together up to a block of shingles, a longer one block by block.
    at = 0
    while at < len(filled):
        stop = max(at + 1, int(np.searchsorted(ends[filled], ends[filled[at]] - counts[filled[at]] + _BLOCK, "right")))
        rows = filled[at:stop]
        first, last = int(ends[rows[0]] - counts[rows[0]]), int(ends[rows[-1]])
        for begin in range(first, last, _BLOCK):
            own = hashes[begin : min(begin + _BLOCK, last)]
            heads = np.maximum(ends[rows] - counts[rows] - begin, 0) if len(rows) > 1 else np.zeros(1, np.int64)
            for k in range(permutations):
                values = ((own * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32)
                out[rows, k] = np.minimum(out[rows, k], np.minimum.reduceat(values, heads))
        at = stop
    # The minima are small numbers; mixing spreads them before 16 bits are kept.
    mixed = out * np.uint32(0x9E3779B1)
    return np.where(counts[:, None] > 0, ((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(8)).astype(np.uint16), np.uint16(2**16 - 1)).astype("<u2")


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal places of two arrays of signatures, row by row."""
    return (left == right).mean(1)


def compare_texts(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint a text column and columns to compare it with.

    ``others`` maps column names to the suffix of their results: the columns of ``rows``
    except the texts stay, and ``fingerprint``, ``fingerprint_<suffix>`` and
    ``near_<suffix>`` (0 to 1) follow. Null texts count as empty; equal texts have equal
    fingerprints and a likeness of 1.
    """
    texts = [text, *others]
    kept = [f for f in rows.schema.fields if f.name not in texts]
    schema = rows.select(*[f.name for f in kept]).schema.add("fingerprint", "string")
    for suffix in others.values():
        schema = schema.add(f"fingerprint_{suffix}", "string").add(f"near_{suffix}", "double")

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [t or "" for t in batch[text]]
            for part in row_runs(own):
                frame = batch.iloc[part]
                distinct, places = {}, []
                for column in texts:
                    places.append(np.array([distinct.setdefault(t or "", len(distinct)) for t in frame[column]], np.int64))
                found = signatures(list(distinct))
                names = np.array([base64.b64encode(s.tobytes()).decode() for s in found], object)
                out = frame[[f.name for f in kept]].assign(fingerprint=names[places[0]])
                for suffix, place in zip(others.values(), places[1:], strict=True):
                    out[f"fingerprint_{suffix}"] = names[place]
                    out[f"near_{suffix}"] = likeness(found[places[0]], found[place])
                yield out

    return rows.select(*[f.name for f in kept], *texts).mapInPandas(run, schema)


def _bands(docs: DataFrame, permutations: int, rows: int) -> DataFrame:
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = signatures(batch["text"].tolist(), permutations)
            bands = found.reshape(len(found), -1, rows).copy().view(f"V{2 * rows}")[:, :, 0]
            yield pd.DataFrame({"id": batch["id"], "bands": [[i.to_bytes(2, "big") + b.tobytes() for i, b in enumerate(r)] for r in bands]})

    return docs.mapInPandas(run, "id long, bands array<binary>").select("id", F.explode("bands").alias("band"))


def near_duplicates(docs: DataFrame, similarity: float = MIN_SIMILARITY, permutations: int = PERMUTATIONS, band_rows: int = BAND_ROWS) -> DataFrame:
    """Links between different texts whose shingle sets overlap enough: (left_id, right_id, jaccard).

    ``docs`` has doc_id and text. Equal texts are one class under its smallest doc_id and are
    not linked with each other. Within a band each text is first compared with the band's
    smallest id, so large groups of near copies give about as many links as texts, not pairs.
    Then further members, 16 times as many each round, are compared with those that the links
    so far leave in other components, until no band has such a pair left. Texts without
    words are left out.
    """
    texts = docs.where(F.col("text").rlike(r"[^ \t-\r]")).groupBy(F.sha2("text", 256).alias("same")).agg(F.min("doc_id").alias("id"), F.first("text").alias("text")).select("id", "text")
    bands = _bands(texts, permutations, band_rows)
    shared = bands.groupBy("band").count().where("count > 1").select("band")
    order = F.row_number().over(Window.partitionBy("band").orderBy("id"))
    open_spots = stored(bands.join(shared, "band").select("band", "id", order.alias("place"), F.col("id").alias("component")))
    links, first, heads = None, 1, 1
    while True:
        left, right = (open_spots.select("band", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "place", "component")]) for side in ("left", "right"))
        pairs = left.where(F.col("left_place") < first + heads).join(right, "band").where("left_place < right_place and left_component != right_component")
        found = stored(_compared(pairs.select("left_id", "right_id").distinct(), texts, similarity))
        links = found if links is None else links.union(found)
        first, heads = first + heads, 16 * heads
        left_over = open_spots.where(F.col("place") >= first).drop("component")
        if left_over.isEmpty():
            return links
        placed = left_over.join(connected(links), "id", "left").select("band", "id", "place", F.coalesce("component", "id").alias("component"))
        mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_spots = stored(placed.join(mixed, "band", "left_semi"))


def _compared(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    sided = pairs.join(texts.select(F.col("id").alias("left_id"), F.col("text").alias("left_text")), "left_id")
    both = sided.join(texts.select(F.col("id").alias("right_id"), F.col("text").alias("right_text")), "right_id")
    return both.select("left_id", "right_id", jaccard(F.col("left_text"), F.col("right_text")).alias("jaccard")).where(F.col("jaccard") >= similarity)


def jaccard(left: Column, right: Column) -> Column:
    """Exact similarity of two texts' shingle sets; 0 if either has no words."""

    @F.pandas_udf("double")
    def run(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b, strict=True):
            s, t = (np.unique(shingle_hashes([v or ""])[0]) for v in (x, y))
            common = len(np.intersect1d(s, t, assume_unique=True))
            out.append(common / max(1, len(s) + len(t) - common))
        return pd.Series(out, dtype="float64")

    return run(left, right)
