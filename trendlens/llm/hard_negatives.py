"""Hard negatives: vectors of other labels that score just below an anchor's own kind, several scored by one multiplication."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored
from trendlens.llm.vector_blocks import BLOCK, GROUP, column, dealt, matrix, meet, parts, whole_numbers
from trendlens.operators.rankings import rank_within

#: Anchors multiplied at once.
ANCHORS = 128

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = f"{POSITIVES}, negative_id long, negative_score long"
LOWEST = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``vectors``, several of them from one multiplication.

    The components of a few vectors are shifted to be positive and put side by
    side into the bit fields of one 64-bit integer. Multiplying it by an
    anchor's component multiplies every field, and adding up over the
    components leaves one product in each field. The fields are wide enough for
    the largest sum of these rows; one more offset keeps them positive. If not
    even one field fits, the products are taken plainly and must fit a long.
    """
    shift = -min(0, int(vectors.min(initial=0)))
    most = int(np.abs(anchors.astype(object)).sum(axis=1).max()) * (int(vectors.max(initial=0)) + shift) if anchors.size else 0
    width = most.bit_length() + 1
    fields = 63 // width
    if fields < 1:
        return anchors @ vectors.T
    lanes = -(-len(vectors) // fields)
    padded = np.zeros((fields * lanes, vectors.shape[1]), np.int64)
    padded[: len(vectors)] = vectors + shift
    wide = sum(part << (width * f) for f, part in enumerate(padded.reshape(fields, lanes, vectors.shape[1])))
    offset = 1 << (width - 1)
    sums = anchors @ wide.T + sum(offset << (width * f) for f in range(fields))
    unpacked = np.concatenate([(sums >> (width * f)) & ((1 << width) - 1) for f in range(fields)], axis=1)[:, : len(vectors)]
    return unpacked - offset - shift * anchors.sum(axis=1, keepdims=True)


def highest(scores: np.ndarray, allowed: np.ndarray, k: int):
    """Row, column and score of the ``k`` highest allowed entries of each row; of equal ones the leftmost first."""
    left, rows = np.where(allowed, scores, LOWEST), np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = left.argmax(axis=1)
        found = left[rows, at]
        good = found > LOWEST
        yield rows[good], at[good], found[good]
        left[rows, at] = LOWEST


def _table(names: str, columns: list[tuple]) -> pa.Table:
    fields = [x.split()[0] for x in names.split(", ")]
    return pa.table({name: np.concatenate([np.empty(0, np.int64), *(c[i] for c in columns)]) for i, name in enumerate(fields)})


def _slices(anchors: pa.Table, block: pa.Table):
    """For each few anchors: their place in the table, the block's ids and labels by rising id, and all scores."""
    if not anchors.num_rows or not block.num_rows:
        return
    order = np.argsort(column(block, "vec_id"), kind="stable")
    ids, labels, vectors = column(block, "vec_id")[order], column(block, "label")[order], matrix(block)[order]
    values = matrix(anchors)
    for at in range(0, len(values), ANCHORS):
        own = slice(at, at + ANCHORS)
        yield own, ids, labels, packed_products(values[own], vectors)


def best_positives(k: int):
    def score(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        for own, ids, labels, scores in _slices(anchors, block):
            names = column(anchors, "vec_id")[own]
            alike = (column(anchors, "label")[own, None] == labels) & (names[:, None] != ids)
            out += [(names[row], ids[at], found) for row, at, found in highest(scores, alike, k)]
        return _table(POSITIVES, out)

    return score


def best_negatives(k: int, low: int, high: int):
    def score(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out = []
        for own, ids, labels, scores in _slices(anchors, block):
            names, unlike = column(anchors, "vec_id")[own], column(anchors, "label")[own, None] != labels
            pairs = anchors["positives"].slice(own.start, len(names)).to_pylist()
            for place in range(max(map(len, pairs))):
                has = np.array([i for i, p in enumerate(pairs) if len(p) > place])
                positive = np.array([pairs[i][place]["positive_id"] for i in has])
                goal = np.array([pairs[i][place]["positive_score"] for i in has])
                # Whole-number forms of low * goal <= 100 * score <= high * goal.
                fits = (scores[has] >= -(-low * goal // 100)[:, None]) & (scores[has] <= (high * goal // 100)[:, None])
                for row, at, found in highest(scores[has], fits & unlike[has], k):
                    out.append((names[has[row]], positive[row], goal[row], ids[at], found))
        return _table(NEGATIVES, out)

    return score


def mine(
    vectors: DataFrame, asked: Column | str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    block: int = BLOCK, group: int = GROUP,
) -> DataFrame:
    """The hardest vectors of other labels for each anchor (a row for which ``asked`` holds) and each of its best positives.

    ``vectors`` hold vec_id, label and whole-number values. An anchor's
    positives are its ``positives`` highest inner products within its label.
    For each, the ``negatives`` highest scores of other labels between ``low``
    and ``high`` percent of the positive's score are returned, ranked from 1.
    Equal scores go to the smaller vec_id. Rows without a label take no part;
    an anchor without positives, or a positive without such vectors, gives no
    row, and an empty table an empty result.
    """
    rows = vectors.where(F.col("label").isNotNull())
    n = parts(rows, block)
    rows = stored(rows.withColumn("block", dealt("vec_id", n)), "labelled_vectors")
    anchors = rows.where(asked).drop("block")
    groups = parts(anchors, group)
    anchors = anchors.withColumn("group", dealt("vec_id", groups))
    order = [F.desc("positive_score"), F.asc("positive_id")]
    alike = rank_within(meet(anchors, groups, rows, range(n), best_positives(positives), POSITIVES), ["anchor_id"], order, positives)
    pairs = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(pairs, "vec_id"), groups, rows, range(n), best_negatives(negatives, low, high), NEGATIVES)
    best = rank_within(found, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(table: DataFrame, asked: Column | str) -> DataFrame:
    """:func:`mine` over a table of vec_id, embedding and label."""
    return mine(whole_numbers(table.where(F.col("label").isNotNull()), keep=("label",)), asked)
