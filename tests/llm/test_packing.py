"""Packing: exact cover of all ids, gapless sequences, and little padding."""

import os
import zlib

import numpy as np
import pytest

from trendlens.llm.packing import best_pattern, cutting_stock, packed_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_knapsack_and_patterns():
    value, pattern = best_pattern(np.array([3.0, 4.0, 5.1]), np.array([3, 4, 5]), 10)
    assert value == pytest.approx(10.2) and pattern.tolist() == [0, 0, 2]
    sizes, counts = np.array([3, 5, 7, 10]), np.array([100, 300, 100, 10])
    patterns = cutting_stock(sizes, counts, 10)
    assert (sum(c * n for c, n in patterns) == counts).all() and all(c @ sizes <= 10 for c, _ in patterns)
    assert sum(n for _, n in patterns) <= 262


@pytest.mark.parametrize("rows", [0, 400])
def test_pieces_cover_every_text(spark, rows):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(5)
    texts = [" ".join(f"word{x}" for x in rng.integers(0, 99, int(n))) for n in rng.lognormal(5, 1.2, rows)]
    data = [(i, t, "x") for i, t in enumerate(texts)] + ([(3, None, "y"), (None, "", "y"), (1, texts[1], "x")] if rows else [])
    got = packed_documents(spark.createDataFrame(data, "doc_id long, text string, length string"), TOKENIZER).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    want = []
    for doc_id, text, _ in data:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(str(doc_id), a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes()), len(ids)) for a in range(0, len(ids), 2048)]
    assert sorted((str(r.doc_id), r.start, r.length, r.ids_crc32, r.doc_tokens) for r in got) == sorted(want)
    ends = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(n <= 2048 for n in ends.values())
    if rows:
        assert sum(ends.values()) > 0.95 * 2048 * len(ends)
