"""Toxicity from boosted trees over dense text features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trendlens.llm.samples import labelled_sample

WORD = re.compile(r"[^\W_]+(?:[@$!*.\-'][^\W_]+)*")
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine sie ihr tu te toi ton ta vous votre usted tú ti tuyo vosotros".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi", "*.-'")
STEMS = (4, 5)
#: Stands for a second-person word among the weights of words.
ADDRESS = 1e-9


def keys(word: str) -> list[str]:
    """A word in lower case and its stems, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)]


def learn_lexicon(texts: list[str], toxic: np.ndarray, share: float = 0.02, odds: float = 20.0) -> dict[str, float]:
    """Words and stems found in a ``share`` of toxic texts (5 at least) and ``odds`` times likelier there, with log odds."""
    sides = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        words = set(WORD.findall(text.lower()))
        sides[int(label)].update({key for word in words for key in keys(word)})
    n0, n1 = (toxic == 0).sum() + 1, (toxic == 1).sum() + 1
    support = max(5, share * n1)
    ratio = {k: (n / n1) / ((sides[0][k] + 0.5) / n0) for k, n in sides[1].items() if n >= support}
    return {k: float(np.log(r)) for k, r in ratio.items() if r >= odds}


class Features:
    """Dense features of whole texts: lexicon densities, nearness to the second person, capitals, signs, disguises."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self._known: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        lowered = word.lower()
        found = ADDRESS if lowered in SECOND_PERSON else max(self.lexicon.get(k, 0.0) for k in keys(lowered))
        if not found and not lowered.isalpha():
            plain = lowered.translate(DISGUISE)
            found = -max(self.lexicon.get(k, 0.0) for k in keys(plain))
        if len(self._known) > 500_000:
            self._known.clear()
        self._known[word] = found
        return found

    def __call__(self, text: str) -> np.ndarray:
        words = WORD.findall(text)
        known = self._known
        weights = np.fromiter((known[w] if w in known else self._weight(w) for w in words), float, len(words))
        n, chars = max(len(words), 1), max(len(text), 1)
        addressed = np.flatnonzero(weights == ADDRESS)
        weights[addressed] = 0
        hits = np.flatnonzero(weights)
        near = (np.searchsorted(addressed, hits + 5) > np.searchsorted(addressed, hits - 4)).sum()
        octets = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
        strength = np.abs(weights)
        return np.array([
            len(hits), 100 * len(hits) / n, strength.sum(), strength.max(initial=0), near,
            (weights < 0).sum(), octets[65:91].sum() / chars, octets[[33, 63]].sum() / chars,
            octets[33:48].sum() / chars, np.log1p(n),
        ])


class BoostedTrees:
    """Gradient boosting on the logistic loss; each tree asks the same question of all nodes at a depth."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.2, bins: int = 32):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins
        self.start, self.grown = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        cells = [np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)]
        margin = np.full(len(y), self.start)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, curve = y - p, p * (1 - p) + 1e-6
            leaf, asked = np.zeros(len(y), np.int64), []
            for _ in range(self.depth):
                best = max((self._gain(leaf, 1 << len(asked), cells[f], len(cuts[f]), slope, curve) + (f,) for f in range(x.shape[1])), default=None)
                _, cut, f = best
                asked.append((f, float(cuts[f][cut])))
                leaf = 2 * leaf + (cells[f] > cut)
            values = np.bincount(leaf, slope, 1 << self.depth) / (np.bincount(leaf, curve, 1 << self.depth) + 1)
            self.grown.append((asked, self.rate * values))
            margin += self.rate * values[leaf]
        return self

    @staticmethod
    def _gain(leaf, leaves, cell, cuts, slope, curve) -> tuple[float, int]:
        """The best cut of one feature, summed over all current leaves."""
        at, size = leaf * (cuts + 1) + cell, leaves * (cuts + 1)
        g = np.bincount(at, slope, size).reshape(leaves, -1).cumsum(1)
        h = np.bincount(at, curve, size).reshape(leaves, -1).cumsum(1)
        left, right = g[:, :-1] ** 2 / (h[:, :-1] + 1), (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)
        gains = (left + right).sum(0)
        return float(gains.max()), int(gains.argmax())

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for asked, values in self.grown:
            leaf = np.zeros(len(x), np.int64)
            for f, cut in asked:
                leaf = 2 * leaf + (x[:, f] > cut)
            total += values[leaf]
        return total


def isotonic(margins: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step curve nearest to the labels (pool adjacent violators)."""
    order = np.argsort(margins, kind="stable")
    levels: list[list[float]] = []
    for m, y in zip(margins[order], labels[order]):
        levels.append([y, 1.0, m])
        while len(levels) > 1 and levels[-2][0] / levels[-2][1] >= levels[-1][0] / levels[-1][1]:
            y, n, m = levels.pop()
            levels[-1] = [levels[-1][0] + y, levels[-1][1] + n, m]
    share, edge = np.array([y / n for y, n, _ in levels]), 0.5 / (len(labels) + 1)
    return np.array([m for *_, m in levels]), np.clip(share, edge, 1 - edge)


class ToxicityModel:
    """Lexicon, trees and calibration learned from disjoint parts of the labelled sample."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        part = np.arange(len(texts)) % 4
        words, rest, held = part < 2, part == 2, part == 3
        self.constant = None
        if any(len(set(toxic[p])) < 2 for p in (words, rest, held)):
            self.constant = float(toxic.mean()) if len(texts) else 0.5
            return
        self.features = Features(learn_lexicon([t for t, w in zip(texts, words) if w], toxic[words]))
        x = np.array([self.features(t) for t in texts])
        self.trees = BoostedTrees().fit(x[rest], toxic[rest])
        self.knots, self.levels = isotonic(self.trees.margin(x[held]), toxic[held])

    def __call__(self, texts: list[str]) -> np.ndarray:
        if self.constant is not None or not texts:
            return np.full(len(texts), self.constant)
        margins = self.trees.margin(np.array([self.features(t) for t in texts]))
        calibrated = np.interp(margins, self.knots, self.levels)
        # A trace of the margin orders texts within a step of the curve.
        return np.clip(0.999 * calibrated + 0.001 / (1 + np.exp(-margins)), 0, 1)


def train(docs: DataFrame, labels: DataFrame, use: Column, rows: int = 8000, longest: int = 20_000) -> ToxicityModel:
    """A model of ``labels.toxic`` from at most ``rows`` labelled documents for which ``use`` holds.

    With too few rows, or rows of one kind only, every text scores their mean
    (one half without any).
    """
    sample = labelled_sample(docs, labels, "toxic", rows, longest, use)
    shuffled = sample.sample(frac=1.0, random_state=0)
    return ToxicityModel(shuffled["text"].tolist(), shuffled["label"].to_numpy(float))


def score(text: Column, model: ToxicityModel) -> Column:
    """The calibrated probability that a whole text is toxic; null counts as empty."""

    @pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model(texts.tolist()), dtype=float)

    return apply(F.coalesce(text, F.lit("")))
