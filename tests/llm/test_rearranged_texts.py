"""Rearranged documents against a plain version of the same rule, and back again."""

import hashlib
import re

from basketry.llm import fill_in_middle


def plain_version(doc_id, text, seed=7):
    """(n, form, prefix_chars, middle_chars, output) by slicing a list of lines."""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, _, four = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if four % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [
    "", "\n", "\n\n\n", "one line", "a\nb\nc\n", "é\nß😀\n\r\nx", "marks <P> inside\nb", "<\nP>\n<S\n>", "line <M\n>\n" * 7,
    "long line of words " * 9000 + "\n" + "é" * 70_001 + "\nend", "many\nlines of text\n" * 20_000,
]


def test_outputs_and_restored_texts(spark):
    rows = [(i * 2**40, t) for i, t in enumerate(TEXTS * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    pieces = fill_in_middle.rearranged(docs)
    outputs = {r.doc_id: (r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in fill_in_middle.output_texts(pieces).collect()}
    assert outputs == {i: plain_version(i, t) for i, t in rows}
    assert {o[1] for o in outputs.values()} == {"plain", "psm", "spm"}
    digests = {r.doc_id: (r.output_sha256, r.restored_sha256) for r in fill_in_middle.output_digests(pieces).collect()}
    assert digests == {i: tuple(hashlib.sha256(t.encode()).hexdigest() for t in (outputs[i][4], text)) for i, text in rows}


def test_odd_rows(spark):
    """Null ids and texts, repeated rows and a foreign column named like one of the operator's own."""
    docs = spark.createDataFrame([(None, "a\nb", 1), (None, "a\nb", 1), (5, None, 1), (5, None, 1), (5, "c\nd\n", 2)], "doc_id long, text string, row int")
    found = fill_in_middle.output_digests(fill_in_middle.rearranged(docs)).collect()
    assert sorted((r.doc_id or 0, r.n, r.restored_sha256) for r in found) == sorted(
        (i or 0, n, hashlib.sha256(t.encode()).hexdigest()) for i, n, t in [(None, 2, "a\nb")] * 2 + [(5, 0, "")] * 2 + [(5, 2, "c\nd\n")]
    )
    assert fill_in_middle.output_digests(fill_in_middle.rearranged(docs.limit(0))).collect() == []
    shares = fill_in_middle.output_texts(fill_in_middle.rearranged(docs, share=0)).collect()
    assert {r.form for r in shares} == {"plain"}
