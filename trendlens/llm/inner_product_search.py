"""Exact top-k search by inner product: long vectors first, cut short by Cauchy-Schwarz bounds."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.storage import stored
from trendlens.llm.vector_blocks import BLOCK, GROUP, column, dealt, matrix, meet, parts, whole_numbers
from trendlens.operators.rankings import rank_within

#: Vectors from which the rotation is learned. Any rotation gives the same results; a good one gives them sooner.
SAMPLE = 4096
#: Share of the rotated components in the first partial sum, queries and vectors compared at once at most, and pairs multiplied at once.
HEAD, QUERIES, TILE, PAIRS = 0.25, 1024, 4096, 1 << 18

FOUND = "query_id long, vec_id long, score long"
LOWEST = np.iinfo(np.int64).min


def rotation(vectors: DataFrame) -> np.ndarray:
    """An orthogonal matrix whose first directions carry most of the vectors' squared length."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("values").toArrow()
    sample = matrix(picked).astype(float)
    return np.linalg.svd(sample.T @ sample)[0]


def top_scores(q_ids, q, least, ids, x, basis, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector id and score of the ``k`` best vectors for each query, which are ``x`` in order of falling length.

    ``least`` is a score that each query already has ``k`` times. A vector is
    dropped once the sum over its first rotated components, plus the product of
    the lengths of what remains of it and of the query, stays below the ``k``-th
    best score so far; the rest get their exact whole-number product.
    """
    head = max(1, int(q.shape[1] * HEAD))
    q_turned, x_turned = q @ basis, x @ basis
    q_length, q_rest = np.linalg.norm(q_turned, axis=1), np.linalg.norm(q_turned[:, head:], axis=1)
    x_length, x_rest = np.linalg.norm(x_turned, axis=1), np.linalg.norm(x_turned[:, head:], axis=1)
    who, which, best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    least, at, size = least.copy(), 0, 64
    while at < len(x):
        # Rounding moves a sum by far less than this.
        slack = 1e-9 * q_length * x_length[at] + 1e-3
        live = np.flatnonzero(q_length * x_length[at] + slack >= least)
        if not len(live):
            break  # all later vectors are shorter
        to = min(at + size, len(x))
        bound = q_turned[live, :head] @ x_turned[at:to, :head].T + np.outer(q_rest[live], x_rest[at:to])
        a, b = np.nonzero(bound >= (least - slack)[live, None])
        a, b = live[a], b + at
        other = q_ids[a] != ids[b]
        a, b = a[other], b[other]
        exact = [np.einsum("ij,ij->i", q[a[i : i + PAIRS]], x[b[i : i + PAIRS]]) for i in range(0, len(a), PAIRS)]
        score = np.concatenate([np.empty(0, np.int64), *exact])
        good = score >= least[a]
        who, which, best = np.r_[who, a[good]], np.r_[which, ids[b[good]]], np.r_[best, score[good]]
        order = np.lexsort((which, -best, who))
        who, which, best = who[order], which[order], best[order]
        place = np.arange(len(who)) - np.searchsorted(who, who)
        who, which, best, place = (v[place < k] for v in (who, which, best, place))
        last = place == k - 1
        least[who[last]] = np.maximum(least[who[last]], best[last])
        at, size = to, min(2 * size, TILE)
    return who, which, best


def search(vectors: DataFrame, asked: Column | str, k: int = 5, block: int = BLOCK, group: int = GROUP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` largest inner products of each vector for which ``asked`` holds.

    ``vectors`` come from :func:`whole_numbers`. Every other vector is a
    candidate; equal scores go to the smaller vec_id. With fewer than ``k``
    others, all are returned. An empty table gives an empty result. The
    products must fit a long.

    Vectors lie in blocks of falling length. All queries first meet the longest
    block; the scores found there then prune the others, and a block too short
    for every query of a group ends at its first vector.
    """
    length = F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n = parts(vectors, block)
    ranged = vectors.withColumn("length", length).repartitionByRange(n, F.desc("length"), "vec_id")
    blocks = stored(ranged.withColumn("block", F.spark_partition_id()), "vector_blocks")
    queries = blocks.where(asked).select("vec_id", "values")
    groups = parts(queries, group)
    queries = queries.withColumn("group", dealt("vec_id", groups))
    basis = rotation(blocks)

    def best_of_block(asking: pa.Table, block: pa.Table) -> pa.Table:
        out = [np.empty((3, 0), np.int64)]
        if asking.num_rows and block.num_rows:
            ids, x = column(block, "vec_id"), matrix(block)
            order = np.lexsort((ids, -column(block, "length")))
            ids, x = ids[order], x[order]
            q_ids, q, least = column(asking, "vec_id"), matrix(asking), column(asking, "least")
            for i in range(0, len(q), QUERIES):
                own = slice(i, i + QUERIES)
                who, which, best = top_scores(q_ids[own], q[own], least[own], ids, x, basis, k)
                out.append(np.stack([q_ids[own][who], which, best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(out, axis=1))))

    last = blocks.agg(F.max("block")).first()[0] or 0
    order = [F.desc("score"), F.asc("vec_id")]
    first = stored(
        meet(queries.withColumn("least", F.lit(int(LOWEST))), groups, blocks.where("block = 0"), range(1), best_of_block, FOUND), "first_block"
    )
    if not last:
        return rank_within(first, ["query_id"], order, k).select("query_id", "rank", "vec_id", "score")
    least = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("least"))
    known = queries.join(least.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").fillna({"least": int(LOWEST)})
    rest = meet(known, groups, blocks.where("block > 0"), range(1, last + 1), best_of_block, FOUND)
    return rank_within(first.unionByName(rest), ["query_id"], order, k).select("query_id", "rank", "vec_id", "score")


def nearest(table: DataFrame, asked: Column | str, k: int = 5) -> DataFrame:
    """:func:`search` over a table of vec_id and embedding."""
    return search(whole_numbers(table), asked, k)
