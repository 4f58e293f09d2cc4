"""Groups of documents that share most of their word shingles: a grouped prefix join.

Two sets can only be similar enough if they share shingles among the first few of each,
in one order for all sets. So:

1. Documents with equal sets form a class, and classes whose first shingles and sizes are
   equal form a group; only one member of each goes through the filters.
2. Shingles are ordered from rare to frequent, by counts in a table of fixed size. Groups
   too few of whose first shingles occur in another group have no partner at all.
3. In each list of groups with a common shingle all are compared with the list's fullest
   group. That links large groups of near copies by as many comparisons as members.
4. In short lists that still hold several components all pairs across components are compared.
5. In long ones each member is split by what it shares with the list's head. Of two similar
   sets that are not both similar to the head, neither is in reach of the other unless they
   also share shingles that the head lacks, so only those are joined on (see _beyond_heads).

Candidates are expanded to the groups' members and their exact similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.components import connected
from basketry.llm.shingles import shingle_hashes
from basketry.llm.tables import read_table, stored
from basketry.llm.words import mix, text_runs

PERCENT = 75
COUNTER_BITS = 20
_SLOT_BITS = 14
#: A prefix holds one more in so many shingles than the smallest that misses no partner.
EXTRA = 16
#: Lists of more groups than this are joined by what their members have beyond the list's head.
LONG_LIST = 32


def _sets(texts: list[str]) -> Iterator[np.ndarray]:
    hashes, counts = shingle_hashes(texts)
    for own in np.split(hashes, np.cumsum(counts)[:-1]):
        yield np.unique(own)


def frequency_levels(docs: DataFrame) -> np.ndarray:
    """How often shingles occur, in eighths of a doubling, in 2**COUNTER_BITS counters that shingles share by hash."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint32)
        for batch in batches:
            for _, texts in text_runs(batch["text"]):
                total += np.bincount((shingle_hashes(texts)[0] >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total)).astype(np.uint32)
        slots = total.reshape(-1, 1 << _SLOT_BITS)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(np.arange(len(slots), dtype=np.int32)), "counts": [s.tobytes() for s in slots]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1 << _SLOT_BITS, np.uint64)
        for counts in rows["counts"]:
            total += np.frombuffer(counts, np.uint32)
        return pd.DataFrame({"slot": rows["slot"].iloc[:1], "counts": [np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8).tobytes()]})

    summed = docs.select("text").mapInArrow(count, "slot int, counts binary").groupBy("slot").applyInPandas(add, "slot int, counts binary")
    levels = np.zeros((1 << COUNTER_BITS - _SLOT_BITS, 1 << _SLOT_BITS), np.uint8)
    for slot, counts in summed.collect():
        levels[slot] = np.frombuffer(counts, np.uint8)
    return levels.ravel()


def _prefix(own: np.ndarray, levels: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles in the common order: any partner shares at least one in EXTRA of the smaller set's size with them."""
    n = len(own)
    size = n - -(-percent * n // 100) + max(1, n // EXTRA)
    order = np.lexsort((own, levels[(own >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
    return own[order[: min(n, size)]]


def _prefix_size(percent: int, n: str = "n") -> Column:
    return F.least(n, F.expr(f"{n} - ceil({percent} * {n} / 100) + greatest(1, {n} div {EXTRA})"))


def _group(first: np.ndarray, n: int) -> int:
    """One number for all sets of a size that begin alike."""
    return int((mix(np.array([n])) + mix(first).sum(dtype=np.uint64)).view(np.int64)[0])


def _last(first: np.ndarray, levels: np.ndarray) -> int:
    """Where first shingles end in the common order, in 31 bits."""
    return int(levels[int(first[-1]) >> 64 - COUNTER_BITS]) << 23 | int(first[-1]) >> 41 if len(first) else 0


def _signed(docs: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """(doc_id, n, set_a, set_b, group, last): a set's size, 128 bits that tell sets apart, its group and where its first shingles end."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_runs(batch["text"]):
                found = []
                for own in _sets(texts):
                    marks = np.array([mix(own).sum(dtype=np.uint64), mix(own + np.uint64(1)).sum(dtype=np.uint64)]).view(np.int64)
                    first = _prefix(own, levels, percent)
                    found.append((len(own), *marks.tolist(), _group(first, len(own)), _last(first, levels)))
                columns = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 4 + [pa.int32()])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][rows], *columns], ["doc_id", "n", "set_a", "set_b", "group", "last"])

    return docs.mapInArrow(run, "doc_id long, n long, set_a long, set_b long, group long, last int")


def _shared_postings(docs: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """(shingle, group, n) for the first shingles that at least two groups have.

    Most shingles occur once, so they travel packed: 32 bits each, in one block per batch
    and part of the hash range. With as many parts as the table has partitions, chance
    equals within a part stay rare at any size; they only cost a comparison later.
    """
    parts = max(8, docs.rdd.getNumPartitions())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()  # of copies within a task one is enough
        for batch in batches:
            for _, texts in text_runs(batch["text"]):
                groups, sizes, firsts = [], [], []
                for own in _sets(texts):
                    first = _prefix(own, levels, percent)
                    group = _group(first, len(own))
                    if len(own) and group not in sent:
                        sent.add(group)
                        groups.append(group)
                        sizes.append(len(own))
                        firsts.append(first)
                if not groups:
                    continue
                shingles = np.concatenate(firsts)
                place = np.repeat(np.arange(len(groups), dtype=np.uint16 if len(groups) < 2**16 else np.uint32), [len(f) for f in firsts])
                part = ((shingles >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                packed = []
                for k in range(parts):
                    own = order[cuts[k] : cuts[k + 1]]
                    there, back = np.unique(place[own], return_inverse=True)
                    who = np.array(groups, np.int64)[there]
                    packed.append((k, (shingles[own] & np.uint64(2**32 - 1)).astype("<u4").tobytes(), np.bincount(back, minlength=len(there)).astype("<u4").tobytes(), who.tobytes(), np.array(sizes, "<u4")[there].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*packed), [pa.int32()] + [pa.binary()] * 4)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "shingles", "counts", "groups", "sizes"])

    def match(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shingles, counts, groups, sizes = (np.frombuffer(b"".join(rows[c]), t) for c, t in (("shingles", "<u4"), ("counts", "<u4"), ("groups", "<i8"), ("sizes", "<u4")))
        place = np.repeat(np.arange(len(counts)), counts)
        order = np.lexsort((groups[place], shingles))
        shingles, place = shingles[order], place[order]
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (groups[place[1:]] != groups[place[:-1]])
        shingles, place = shingles[new], place[new]
        same = shingles[1:] == shingles[:-1]
        shared = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(shingles) else np.zeros(0, bool)
        return pd.DataFrame({"shingle": (int(key[0]) << 32) + shingles[shared].astype(np.int64), "group": groups[place[shared]], "n": sizes[place[shared]].astype(np.int64)})

    packed = docs.select("text").mapInArrow(pack, "part int, shingles binary, counts binary, groups binary, sizes binary")
    return packed.groupBy("part").applyInPandas(match, "shingle long, group long, n long")


def _shingle_sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_runs(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["id"][rows], pa.array([s.tobytes() for s in _sets(texts)], pa.binary())], ["id", "hashes"])

    return docs.select("id", "text").mapInArrow(run, "id long, hashes binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (left_id, right_id) whose sets really are similar enough."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * common >= percent * (len(a) + len(b) - common))
        return pd.Series(out, dtype=bool)

    left = sets.select(F.col("id").alias("left_id"), F.col("hashes").alias("left_set"))
    right = sets.select(F.col("id").alias("right_id"), F.col("hashes").alias("right_set"))
    both = pairs.join(left, "left_id").join(right, "right_id")
    return both.where(alike("left_set", "right_set")).select("left_id", "right_id")


def _may_match(a: str, b: str, percent: int) -> Column:
    """Whether sets of sizes n_a and n_b can be similar enough, by what each may share with any other.

    Of the set whose first shingles end earlier in the common order, all that both share is
    counted, but not always of the other. If both end alike the larger number is the bound.
    """
    earlier = F.when(F.col(f"last_{a}") < F.col(f"last_{b}"), F.col(f"shared_{a}")).when(F.col(f"last_{a}") > F.col(f"last_{b}"), F.col(f"shared_{b}"))
    needed = percent * (F.col(f"n_{a}") + F.col(f"n_{b}"))
    return (100 + percent) * earlier.otherwise(F.greatest(f"shared_{a}", f"shared_{b}")) >= needed


def _enough_in_common(percent: int) -> Column:
    """Whether ``common`` first shingles leave room for sets of n_a and n_b shingles to be similar enough.

    All that two sets share besides lies behind the first shingles of one of them.
    """
    behind = F.greatest(F.col("n_a") - _prefix_size(percent, "n_a"), F.col("n_b") - _prefix_size(percent, "n_b"))
    fewest = F.greatest(F.lit(1), F.floor(F.least("n_a", "n_b") / EXTRA))
    return (F.col("common") >= fewest) & ((100 + percent) * (F.col("common") + behind) >= percent * (F.col("n_a") + F.col("n_b")))


def _beyond_heads(met: DataFrame, sets: DataFrame, levels: np.ndarray, percent: int) -> DataFrame:
    """Similar pairs (left_id, right_id) among sets that were met at one head, and some that only may be similar.

    ``met`` has (id, n, component, head). Let sets a and b meet at head h. What they share
    lies in h, at most min(|a & h|, |b & h|) shingles, or beyond it. Being similar takes a
    known number of common shingles, so what h does not give must be shared beyond h. Near
    copies of one text hardly share their edits, which keeps these lists short where the
    text's own shingles would bring all copies together. If h alone can give enough and a is
    not similar to h, then b is smaller than h; such pairs are joined by head and size.
    """
    reach = 100 + percent

    @F.pandas_udf("common long, beyond array<long>")
    def split(own: pd.Series, head: pd.Series, fewest: pd.Series) -> pd.DataFrame:
        commons, beyond = [], []
        for a, h, least in zip(own, head, fewest, strict=True):
            a, h = np.frombuffer(a, np.uint64), np.frombuffer(h, np.uint64)
            inside = np.isin(a, h, assume_unique=True)
            common, rest = int(inside.sum()), a[~inside]
            needed = max(1, -(-percent * (len(a) + int(least)) // reach) - common)
            order = np.lexsort((rest, levels[(rest >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]))
            commons.append(common)
            beyond.append(rest[order[: max(0, len(rest) - needed + 1)]].view(np.int64))
        return pd.DataFrame({"common": commons, "beyond": beyond})

    smallest = met.groupBy("head").agg(F.min("n").alias("smallest"))
    fewest = F.greatest("smallest", F.ceil(percent * F.col("n") / 100)).alias("fewest")
    own = sets.select("id", F.col("hashes").alias("own_set"))
    heads = sets.select(F.col("id").alias("head"), F.col("hashes").alias("head_set"), (F.length("hashes") / 8).cast("long").alias("n_head"))
    both = met.join(smallest, "head").select("*", fewest).join(own, "id").join(heads, "head")
    both = both.withColumn("found", split("own_set", "head_set", "fewest"))
    linked = reach * F.col("found.common") >= percent * (F.col("n") + F.col("n_head"))
    both = stored(both.select("head", "id", "n", "n_head", "component", "fewest", "found.common", "found.beyond", linked.alias("linked")))

    def side(rows: DataFrame, x: str) -> DataFrame:
        return rows.withColumnsRenamed({c: f"{c}_{x}" for c in ("id", "n", "component", "common", "linked")})

    new = (F.col("component_a") != F.col("component_b")) & (F.col("linked_b") | (F.col("id_a") < F.col("id_b")))
    spread = both.select("head", "id", "component", "linked", F.explode("beyond").alias("shingle"))
    edits = side(spread.where("not linked"), "a").join(side(spread, "b"), ["head", "shingle"]).where(new)
    slack = both.where(reach * F.col("common") >= percent * (F.col("n") + F.col("fewest"))).drop("beyond", "fewest")
    enough = reach * F.least("common_a", "common_b") >= percent * (F.col("n_a") + F.col("n_b"))
    within = side(slack.where("not linked").drop("n_head"), "a").join(side(slack.where("n < n_head or not linked"), "b"), "head")
    within = within.where((F.col("component_a") != F.col("component_b")) & enough)
    to_heads = both.where("linked and id != head").select(F.col("id").alias("left_id"), F.col("head").alias("right_id"))
    return to_heads.union(edits.select("id_a", "id_b")).union(within.select("id_a", "id_b"))


def similar_groups(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per document its set size and component: (doc_id, n_shingles, component_id).

    ``docs`` has doc_id and text. Documents link when their sets' common shingles are at
    least ``percent`` hundredths of all; a component is named by its smallest doc_id.
    Documents without words, null ones too, have no shingles and no links. Repeated rows of
    one doc_id are returned each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    levels = frequency_levels(docs)
    signed = stored(_signed(docs, levels, percent))
    classes = stored(signed.where("n > 0").groupBy("set_a", "set_b", "n", "group").agg(F.min("doc_id").alias("id"), F.min("last").alias("last")))
    members = classes.select("group", "id", "n")
    leaders = members.groupBy("group").agg(F.min("id").alias("leader"), F.count("*").alias("size"))

    # Filter groups: those with too few shared shingles among their first have no partner.
    postings = stored(_shared_postings(docs, levels, percent))
    shared = F.col("n") - _prefix_size(percent) + F.count("*")
    hopeful = postings.groupBy("group", "n").agg(shared.alias("shared")).where(100 * F.col("shared") >= percent * F.col("n"))
    hopeful = hopeful.select("group", "shared").join(classes.groupBy("group").agg(F.min("last").alias("last")), "group")
    lists = stored(postings.join(hopeful, "group"))

    candidates = lists.select("group").union(leaders.where("size > 1").select("group")).distinct()
    chosen = members.join(candidates, "group", "left_semi").select("id")
    sets = stored(_shingle_sets(docs.withColumnRenamed("doc_id", "id").join(chosen, "id", "left_semi").dropDuplicates(["id"])))

    # Compare with the fullest group of each list, each group with the one it shares most lists with.
    fullest = F.max(F.struct((F.col("shared") / F.col("n")).alias("part"), (-F.col("group")).alias("order"), F.col("n").alias("n_b"), F.col("shared").alias("shared_b"), F.col("last").alias("last_b")))
    heads = lists.groupBy("shingle").agg(fullest.alias("head"), F.count("*").alias("times")).where("times > 1")
    heads = heads.select("shingle", (-F.col("head.order")).alias("head"), "head.n_b", "head.shared_b", "head.last_b")
    met = lists.withColumnsRenamed({"n": "n_a", "shared": "shared_a", "last": "last_a"}).join(heads, "shingle").where((F.col("group") != F.col("head")) & _may_match("a", "b", percent))
    near = met.groupBy("group", "head", "n_a", "n_b").agg(F.count("*").alias("common")).where(_enough_in_common(percent))
    closest = near.groupBy("group").agg(F.max_by("head", F.struct("common", -F.col("head"))).alias("head"))
    to_head = closest.join(leaders.select(F.col("group").alias("head"), "leader"), "head")
    stars = members.join(to_head, "group").select(F.col("id").alias("left_id"), F.col("leader").alias("right_id"))
    within = members.join(leaders, "group").where("id != leader").select(F.col("id").alias("left_id"), F.col("leader").alias("right_id"))
    links = stored(_verified(stars.union(within).distinct(), sets, percent))
    components = connected(links)

    # What is left: pairs across components, in lists and in groups.
    placed = stored(members.join(components, "id", "left").select("group", "id", "n", F.coalesce("component", "id").alias("component")))
    spots = lists.join(placed.select("group", "component").distinct(), "group")
    mixed = spots.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length")).where("low < high")
    long = F.col("length") > LONG_LIST
    at_heads = lists.join(mixed.where(long), "shingle").join(heads.select("shingle", "head"), "shingle").select("group", "head").distinct()
    crowded = leaders.where(F.col("size") > LONG_LIST).select("group")
    at_heads = at_heads.union(crowded.select("group", F.col("group").alias("head"))).distinct()
    at_heads = at_heads.join(leaders.select(F.col("group").alias("head"), "leader"), "head").select("group", F.col("leader").alias("head"))
    beyond = _beyond_heads(placed.join(at_heads, "group").select("id", "n", "component", "head"), sets, levels, percent)
    spots = spots.join(mixed.where(~long), "shingle", "left_semi")
    a, b = (spots.select("shingle", F.col("group").alias(f"group_{x}"), F.col("component").alias(f"component_{x}"), F.col("n").alias(f"n_{x}"), F.col("shared").alias(f"shared_{x}"), F.col("last").alias(f"last_{x}")) for x in "ab")
    across = a.join(b, "shingle").where((F.col("component_a") < F.col("component_b")) & _may_match("a", "b", percent))
    often = across.groupBy("group_a", "group_b", "component_a", "component_b", "n_a", "n_b").agg(F.count("*").alias("common")).where(_enough_in_common(percent))
    left, right = (placed.select(F.col("group").alias(f"group_{x}"), F.col("component").alias(f"component_{x}"), F.col("id").alias(i)) for x, i in (("a", "left_id"), ("b", "right_id")))
    pairs = often.join(left, ["group_a", "component_a"]).join(right, ["group_b", "component_b"]).select("left_id", "right_id")
    few = placed.join(crowded, "group", "left_anti")
    inside = few.alias("a").join(few.alias("b"), "group").where("a.component < b.component").select(F.col("a.id").alias("left_id"), F.col("b.id").alias("right_id"))
    more = stored(_verified(pairs.union(inside).union(beyond).distinct(), sets, percent))
    components = connected(links.union(more))

    keys = ["set_a", "set_b", "n", "group"]
    named = classes.join(components, "id", "left").select(*keys, F.coalesce("component", "id").alias("component"))
    return signed.join(named, keys, "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents belong together as near copies, over whole texts."""
    return similar_groups(read_table(spark, folder, "documents"))
