"""Vectors as whole numbers, and a query set that meets all vectors block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors in a block, and queries in a group, on average. One task holds one of each at a time.
BLOCK, GROUP = 32768, 8192


def whole_numbers(table: DataFrame, vector: str = "embedding", scale: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """vec_id, values and the ``keep`` columns: each component as ``floor(scale * x)`` in a long.

    Rows without an id or a vector, or with a component that is null or not
    finite, take no part. Of rows that share an id, the least one counts.
    Shorter vectors are filled up with zeros to the longest one's length.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = table.where(F.col("vec_id").isNotNull() & finite).select(
        "vec_id", F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("values"), *keep
    )
    once = rows.groupBy("vec_id").agg(F.min(F.struct("values", *keep)).alias("row")).select("vec_id", "row.*")
    length = once.agg(F.max(F.size("values"))).first()[0] or 0
    return once.withColumn("values", F.concat("values", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("values"))))


def parts(rows: DataFrame, size: int) -> int:
    """How many parts of about ``size`` rows ``rows`` fill; one at least."""
    return max(1, -(-rows.count() // size))


def dealt(key: str, n: int) -> Column:
    """One of ``n`` parts, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")


def meet(
    queries: DataFrame, groups: int, vectors: DataFrame, blocks: range, score: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``score(queries, vectors)`` for every group of ``queries`` (column ``group``) and each of ``blocks`` of ``vectors`` (``block``).

    A group travels to each block and a block to each group, so what is moved
    for a pair is small beside the products computed from it, and a task never
    holds more than one pair.
    """
    sent = queries.withColumn("block", F.explode(F.sequence(F.lit(blocks.start), F.lit(blocks.stop - 1))))
    met = vectors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sent = sent.toDF(*sent.columns)  # queries may be rows of ``vectors``: new columns tell the two sides apart
    return sent.groupBy("block", "group").cogroup(met.groupBy("block", "group")).applyInArrow(score, schema)


def matrix(table: pa.Table, column: str = "values") -> np.ndarray:
    """The vectors of an Arrow table as the rows of a matrix of longs."""
    flat = table[column].combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else pa.concat_arrays([x.flatten() for x in flat.chunks])
    return np.asarray(flat, np.int64).reshape(table.num_rows, -1 if table.num_rows and len(flat) else 0)


def column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy()
