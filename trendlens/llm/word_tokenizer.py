"""Whole-text token ids from a tokenizers file, each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: A space that no word follows.
_LOOSE = re.compile(r" (?:\s|\Z)")
#: The letters of ASCII and Latin-1: tokenizers treat each by itself, whatever stands beside it.
_LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\u00aa\u00b5\u00ba")
#: The plain letters that begin a word, if punctuation, a line end or nothing follows them.
_PLAIN = re.compile(rf"[{_LETTERS}]+(?=[!-/:-@\[-`{{-~\n]|\Z)")


class _Pieces:
    """Ids of known pieces of text, all in one array; a piece is found by its number.

    ``words`` and ``stems`` have a space before them, ``others`` are as they stand.
    """

    def __init__(self):
        self.words: dict[str, int] = {}
        self.stems: dict[str, int] = {}
        self.others: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.begin, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, names: dict[str, int], pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        names.update(zip(pieces, range(len(self.size), len(self.size) + len(pieces))))
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(sizes) - sizes])
        self.size, self.ids = np.concatenate([self.size, sizes]), np.concatenate([self.ids, ids])

    def gather(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of these pieces, one after another, and where each piece ends."""
        size = self.size[numbers]
        ends = np.cumsum(size)
        at = np.repeat(self.begin[numbers] - ends + size, size)
        at += np.arange(len(at))
        return self.ids[at], ends


class WordTokenizer:
    """Encodes texts as the tokenizer would, remembering the ids of words already seen.

    A text is cut before each space, which stays with the word after it. This is
    exact for tokenizers that never join what stands on both sides of such a
    space, as byte-level and word-end BPE do. Plain letters that begin a word
    go straight to the tokenizer's model, in the form that its other steps would
    give them; all else passes through the whole tokenizer, as do texts with a
    space that no word follows. ``most_words`` bounds the memory: beyond it,
    only the words of the texts at hand are kept.
    """

    def __init__(self, path: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._space = self._form(" a").removesuffix("a")
        self._forms = {ord(c): self._form(" " + c).removeprefix(self._space) for c in _LETTERS}
        self._most = most_words
        self._known = _Pieces()

    def _form(self, text: str) -> str:
        """One word as the model gets to see it."""
        steps = self._tokenizer.normalizer
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(steps.normalize_str(text) if steps else text)[0][0]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _plain(self, stems: list[str]) -> list[list[int]]:
        tokenize, forms, space = self._model.tokenize, self._forms, self._space
        return [[token.id for token in tokenize(space + stem.translate(forms))] for stem in stems]

    def _numbers(self, names: dict[str, int], pieces: list[str], encode) -> list[int]:
        """The numbers of pieces, which are encoded if they are new."""
        new = [piece for piece in dict.fromkeys(pieces) if piece not in names]
        for at in range(0, len(new), 65536):
            found = encode(new[at : at + 65536])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter(itertools.chain.from_iterable(found), np.uint32, int(sizes.sum()))
            self._known.add(names, new[at : at + 65536], flat, sizes)
        return list(map(names.__getitem__, pieces))

    def _learn(self, words: list[str]) -> np.ndarray:
        """Put new words together from their plain letters and what follows these; returns their numbers."""
        known, ends = self._known, [m.end() if (m := _PLAIN.match(word)) else 0 for word in words]
        parts = np.empty((len(words), 2), np.int64)
        with_stem = np.flatnonzero(ends)
        parts[:, 1] = self._numbers(known.others, [word[end:] if end else " " + word for word, end in zip(words, ends)], self._whole)
        parts[:, 0] = self._numbers(known.others, [""], self._whole)[0]
        parts[with_stem, 0] = self._numbers(known.stems, [word[:end] for word, end in zip(words, ends) if end], self._plain)
        known.add(known.words, words, known.gather(parts.reshape(-1))[0], known.size[parts].sum(axis=1))
        return np.arange(len(known.size) - len(words), len(known.size))

    def _forget(self, words: list[str]) -> None:
        old, self._known = self._known, _Pieces()
        kept = [word for word in words if word in old.words]
        numbers = np.array([old.words[word] for word in kept], np.int64)
        self._known.add(self._known.words, kept, old.gather(numbers)[0], old.size[numbers])

    def _encode_cut(self, texts: list[str]) -> list[bytes]:
        cut = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        first = np.asarray(cut.offsets)[:-1].astype(np.int64)
        coded = cut.values.dictionary_encode()
        words, place = coded.dictionary.to_numpy(zero_copy_only=False), np.asarray(coded.indices)
        if len(self._known.words) > self._most:
            self._forget(words)
        heads = self._numbers(self._known.others, [words[i] for i in place[first].tolist()], self._whole)
        follows = np.ones(len(place), bool)
        follows[first] = False
        used = np.zeros(len(words), bool)
        used[place[follows]] = True
        numbers = np.fromiter(map(self._known.words.get, words, itertools.repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(used & (numbers < 0))
        if len(new):
            numbers[new] = self._learn(words[new].tolist())
        numbers = numbers[place]
        numbers[first] = heads
        ids, ends = self._known.gather(numbers)
        raw, stops = ids.astype("<u4").tobytes(), ends[np.append(first[1:], len(place)) - 1].tolist()
        return [raw[4 * a : 4 * b] for a, b in zip([0, *stops], stops)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        loose = [i for i, text in enumerate(texts) if _LOOSE.search(text)]
        found = {i: np.array(ids, "<u4").tobytes() for i, ids in zip(loose, self._whole([texts[i] for i in loose]))}
        rest = [i for i in range(len(texts)) if i not in found]
        found.update(zip(rest, self._encode_cut([texts[i] for i in rest]) if rest else []))
        return [found[i] for i in range(len(texts))]


def runs(texts: pd.Series, most: int = 1 << 22) -> Iterator[slice]:
    """Neighbouring texts of about ``most`` characters together: the more at once, the fewer words are looked up again."""
    if len(texts):
        run = (texts.str.len().cumsum() // most).to_numpy()
        ends = [*(np.flatnonzero(np.diff(run)) + 1).tolist(), len(texts)]
        yield from map(slice, [0, *ends], ends)


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per file and Python worker, kept between tasks."""
    return WordTokenizer(path)
