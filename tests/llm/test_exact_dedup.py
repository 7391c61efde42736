"""Block naming against a plain dictionary of texts."""

import hashlib

from trendlens.llm import block_naming
from trendlens.llm.block_naming import drop_exact_duplicates, exact_duplicates

LONG = "lorem Ipsum\n" * 1500
ROWS = [
    (1, "Same text", "x"), (2, "same TEXT", None), (3, "other", "x"), (4, None, "x"), (5, "", "y"), (6, LONG, "x"),
    (7, LONG.upper(), "x"), (8, LONG + "!", "x"), (9, LONG[1:] + "l", "x"), (10, "ÄÖ", "x"), (11, "äÖ", "x"),
    (3, "other", "x"), (None, "alone", "x"), (12, LONG[:4096], "x"), (13, LONG[:8192], "x"), (14, LONG[:8192], "y"),
]


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_same_groups_as_a_dictionary(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, name string")
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(lowered(text), []).append(doc_id)
    want = sorted(
        (str(i), str(max(ids, key=lambda x: (x is not None, x))), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    )
    for block in (4096, 700):
        monkeypatch.setattr(block_naming, "BLOCK", block)
        got = exact_duplicates(docs).collect()
        assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == want
        assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_dropping_keeps_one_whole_row_a_text(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, name string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(lowered(r.text) for r in kept.collect()) == sorted({lowered(t) for _, t, _ in ROWS})


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
