"""Huffman code lengths, block decoding, and the written files against plain tokenizer calls."""

import os
import zlib

import numpy as np
import pytest

from trendlens.llm.token_files import Code, code_lengths, encoded_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_code_lengths_are_optimal_and_limited():
    assert code_lengths(np.array([8, 4, 2, 1, 1]), 16).tolist() == [1, 2, 3, 4, 4]
    fibonacci = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    lengths = code_lengths(fibonacci, 5)
    assert lengths.max() == 5 and sum(2.0**-lengths) == 1
    assert code_lengths(np.array([7]), 16).tolist() == [1]


def test_blocks_round_trip():
    rng = np.random.default_rng(0)
    docs = [rng.zipf(1.3, n).clip(1, 3000).astype("<u4") for n in (1, 255, 256, 257, 5000, 2)]
    ids, counts = np.unique(np.concatenate(docs), return_counts=True)
    code = Code(ids, code_lengths(counts, 12))
    bits, marks = code.encode(docs)
    back = code.decode(bits, marks, [len(d) for d in docs])
    assert all((a == b).all() for a, b in zip(docs, back))


@pytest.mark.parametrize("rows", [[], [(5, "a  b\n c", 1), (3, None, 1), (9, "", 2), (9, "", 2), (None, "x" * 9000, 3), (4, "Ünï don't\t!! 12", 0)]])
def test_files_hold_what_the_tokenizer_gives(spark, rows):
    from tokenizers import Tokenizer

    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = [tuple(r) for r in encoded_documents(spark, docs, TOKENIZER).collect()]
    plain, want, start = Tokenizer.from_file(TOKENIZER), [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(got, key=str) == sorted(want, key=str)
