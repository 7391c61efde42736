"""Ids put together from words equal those of the whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from trendlens.llm.word_tokenizer import WordTokenizer

PIECES = ["a", "b", "Z", "é", "É", "ß", "ª", "²", " ", "\n", "\t", "'s", "'ll", ",", ".", "|", "_", "7", "́", " ", " ", "中", "İ", "Σ", " the", "\r\n", "<|endoftext|>", "<|startoftext|>", "</w>"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    own = WordTokenizer(path, most_words=500)
    draw = random.Random(5)
    texts = ["", " ", "hello <|endoftext|> world", "Plain words, and more.\nLines"] + ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(5000)]
    whole = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    assert own.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]
