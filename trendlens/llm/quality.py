"""Text quality from a byte-level convolutional network written in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trendlens.llm.samples import labelled_sample

#: Bytes a filter sees, number of filters, and half the length of a chunk; chunks overlap by half.
WIDTH, FILTERS, HALF, HIDDEN = 7, 16, 192, 16
#: Bytes convolved at once inside a task.
SPAN = 1 << 19


class ByteNetwork:
    """Learned byte filters, max-pooled in overlapping chunks; chunks' means and maxima combine into one probability."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.w1 = rng.normal(0, 0.3, (2 * FILTERS, HIDDEN))
        self.b1 = np.zeros(HIDDEN)
        self.w2 = np.zeros(HIDDEN)
        self.b2 = np.zeros(1)

    @staticmethod
    def _padded(text: bytes) -> np.ndarray:
        halves = max(2, -(-len(text) // HALF))
        out = np.full(halves * HALF + WIDTH - 1, 32, np.uint8)
        out[: len(text)] = np.frombuffer(text, np.uint8)
        return out

    def _responses(self, octets: np.ndarray) -> np.ndarray:
        n = len(octets) - WIDTH + 1
        total = self.filters[0].take(octets[:n], axis=0)
        for k in range(1, WIDTH):
            total += self.filters[k].take(octets[k : k + n], axis=0)
        return total.reshape(-1, HALF, FILTERS)

    def pooled(self, text: bytes) -> np.ndarray:
        """Mean and maximum over all chunks of each filter's largest response."""
        octets = self._padded(text)
        step = SPAN // HALF * HALF
        peaks = np.concatenate([self._responses(octets[at : at + step + WIDTH - 1]).max(1) for at in range(0, len(octets) - WIDTH + 1, step)])
        chunks = np.tanh(np.maximum(peaks[:-1], peaks[1:]) / 4)
        return np.concatenate([chunks.mean(0), chunks.max(0)])

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.tanh(pooled @ self.w1 + self.b1) @ self.w2 + self.b2[0], -30, 30)))

    def fit(self, texts: list[bytes], labels: np.ndarray, passes: int = 8, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the logistic loss; gradients reach a filter where its response was largest."""
        rng = np.random.default_rng(1)
        weights = [self.filters, self.w1, self.b1, self.w2, self.b2]
        first, second, step = [np.zeros(w.shape) for w in weights], [np.zeros(w.shape) for w in weights], 0
        for _ in range(passes):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                part, step = order[at : at + batch], step + 1
                grads = self._gradients([texts[i] for i in part], labels[part])
                for i, (w, g) in enumerate(zip(weights, grads)):
                    first[i] += 0.1 * (g - first[i])
                    second[i] += 0.01 * (g * g - second[i])
                    w -= (rate * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(w.dtype)

    def _gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        padded = [self._padded(t) for t in texts]
        pooled, kept, lanes = [], [], np.arange(FILTERS)
        for octets in padded:
            found = self._responses(octets)
            where = found.argmax(1)
            peaks = np.take_along_axis(found, where[:, None], 1)[:, 0]
            later = peaks[1:] > peaks[:-1]
            spot = np.where(later, where[1:] + HALF, where[:-1]) + np.arange(len(later))[:, None] * HALF
            chunks = np.tanh(np.maximum(peaks[:-1], peaks[1:]) / 4)
            pooled.append(np.concatenate([chunks.mean(0), chunks.max(0)]))
            kept.append((spot, chunks))
        pooled = np.array(pooled)
        hidden = np.tanh(pooled @ self.w1 + self.b1)
        error = (self.scores(pooled) - labels) / len(labels)
        back = np.outer(error, self.w2) * (1 - hidden**2)
        inputs = back @ self.w1.T
        cells, amounts = [], []
        for octets, (spot, chunks), g in zip(padded, kept, inputs):
            share = np.broadcast_to(g[:FILTERS] / len(chunks), chunks.shape).copy()
            share[chunks.argmax(0), lanes] += g[FILTERS:]
            share *= (1 - chunks**2) / 4
            for k in range(WIDTH):
                cells.append(((k * 256 + octets[spot + k].astype(np.int64)) * FILTERS + lanes).ravel())
                amounts.append(share.ravel())
        filters = np.bincount(np.concatenate(cells), np.concatenate(amounts), minlength=self.filters.size)
        return [filters.reshape(self.filters.shape), pooled.T @ back, back.sum(0), hidden.T @ error, np.array([error.sum()])]


def train(docs: DataFrame, labels: DataFrame, use: Column, rows: int = 4000, longest: int = 20_000) -> ByteNetwork:
    """A network fitted to ``labels.quality`` on at most ``rows`` labelled documents for which ``use`` holds.

    With no labelled rows, every text scores one half.
    """
    sample = labelled_sample(docs, labels, "quality", rows, longest, use)
    network = ByteNetwork()
    if len(sample):
        network.fit([t.encode() for t in sample["text"]], sample["label"].to_numpy(float))
    return network


def score(text: Column, network: ByteNetwork) -> Column:
    """The probability that a whole text is of good quality; null counts as empty."""

    @pandas_udf("double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            pooled = [network.pooled(t.encode()) for t in texts]
            yield pd.Series(network.scores(np.array(pooled)) if pooled else [], dtype=float)

    return apply(F.coalesce(text, F.lit("")))
