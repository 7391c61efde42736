"""Packing documents into training sequences by cutting-stock column generation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from trendlens.llm.storage import stored
from trendlens.llm.word_tokenizer import runs, word_tokenizer

#: Tokens in a sequence, and the step to which lengths are rounded up in patterns.
LENGTH, STEP = 2048, 8


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits into ``room`` (knapsack by dynamic programming)."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        fit = int(np.searchsorted(sizes, c, side="right"))
        value[c] = value[c - 1]
        if fit:
            gains = value[c - sizes[:fit]] + values[:fit]
            best = int(gains.argmax())
            if gains[best] > value[c] + 1e-12:
                value[c], last[c] = gains[best], best
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return float(value[room]), pattern


def cutting_stock(sizes: np.ndarray, counts: np.ndarray, room: int, rounds: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size in a sequence) and how often to use each, covering ``counts`` exactly.

    The linear program over patterns starts from one pattern per size; its dual
    prices pick the next column until none saves anything. Multiplicities are
    rounded down, and the few pieces left over are packed first-fit, largest
    first. ``sizes`` ascend and are at most ``room``.
    """
    basis = np.diag((room // sizes).astype(float))
    for _ in range(rounds if len(sizes) else 0):
        value, column = best_pattern(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, room)
        if value <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, np.stack([counts, column], 1)).T
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    left, patterns = counts.astype(np.int64).copy(), []
    for column, amount in zip(basis.T, np.linalg.solve(basis, counts) if len(sizes) else []):
        column = column.astype(np.int64)
        times = max(0, min(int(amount + 1e-9), int((left[column > 0] // column[column > 0]).min())))
        if times:
            patterns.append((column, times))
            left -= times * column
    space, contents = [], []
    for at in np.repeat(np.arange(len(sizes)), left)[::-1].tolist():
        spot = next((i for i, free in enumerate(space) if free >= sizes[at]), len(space))
        if spot == len(space):
            space.append(room)
            contents.append(np.zeros(len(sizes), np.int64))
        space[spot] -= sizes[at]
        contents[spot][at] += 1
    return patterns + [(c, 1) for c in contents]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = LENGTH) -> DataFrame:
    """Pieces of at most ``length`` ids: doc_id, start, length, doc_tokens and ids (little-endian 32-bit).

    Every whole text is encoded and ``end_id`` appended; null counts as empty.
    Only texts longer than a sequence are cut. ``part`` and ``rank`` number the
    pieces of a rounded length within the task that made them.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), np.zeros(length // STEP + 2, np.int64)
        for batch in batches:
            for run in runs(batch["text"]):
                chunk = batch.iloc[run]
                rows = []
                for doc_id, raw in zip(chunk["doc_id"], word_tokenizer(tokenizer).encode(chunk["text"].tolist())):
                    raw += end_id.to_bytes(4, "little")
                    for at in range(0, len(raw), 4 * length):
                        piece = raw[at : at + 4 * length]
                        size = -(-len(piece) // (4 * STEP))
                        rows.append((doc_id, at // 4, len(piece) // 4, len(raw) // 4, piece, size, part, int(seen[size])))
                        seen[size] += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids", "size", "part", "rank"])

    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    schema = "doc_id string, start long, length long, doc_tokens long, ids binary, size long, part long, rank long"
    return texts.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``pieces`` (stored rows of ``token_pieces``, with any columns added or dropped) with sequence_id and offset.

    Only the histogram of rounded lengths reaches the driver. Within a length,
    pieces are ranked over all tasks, and a rank's place in the patterns gives
    its sequence; offsets then run gapless from 0.
    """
    per_part = stored(pieces.groupBy("size", "part").count(), "piece_counts")
    histogram = per_part.groupBy("size").agg(F.sum("count").alias("n")).orderBy("size").toPandas()
    sizes, counts = histogram["size"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)
    patterns = cutting_stock(sizes, counts, -(-length // STEP))
    times = np.array([n for _, n in patterns], np.int64)
    first = np.cumsum(times) - times
    slots = {}
    for i, size in enumerate(sizes.tolist()):
        used = np.array([p for p, (column, _) in enumerate(patterns) if column[i]], np.int64)
        each = np.array([patterns[p][0][i] for p in used.tolist()], np.int64)
        slots[size] = (np.cumsum(each * times[used]), each, first[used])

    @pandas_udf("long")
    def sequence(size: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(size), np.int64)
        ranks, kinds = rank.to_numpy(), size.to_numpy()
        for kind in np.unique(kinds).tolist():
            here = np.flatnonzero(kinds == kind)
            ends, each, base = slots[kind]
            at = np.searchsorted(ends, ranks[here], side="right")
            begin = np.concatenate([[0], ends[:-1]])[at]
            out[here] = base[at] + (ranks[here] - begin) // each[at]
        return pd.Series(out)

    # A row per task and length: few, though a length may hold a third of all pieces.
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    placed = pieces.join(stored(offsets, "piece_offsets"), ["size", "part"]).withColumn(
        "sequence_id", sequence("size", F.col("rank") + F.col("before"))
    )
    inside = Window.partitionBy("sequence_id").orderBy("size", "part", "rank")
    offset = F.coalesce(F.sum("length").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.withColumn("offset", offset).drop("size", "part", "rank", "before")


def packed_documents(docs: DataFrame, tokenizer: str, end_id: int = 1) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    An empty table gives no rows; rows with equal doc_id are packed apart.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id), "token_pieces")
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
