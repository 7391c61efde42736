"""Late rows: rows whose event time falls behind the event times seen before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per block of the ingest order; each block is one window partition.
DEFAULT_BLOCK = 1 << 20


def with_prior_max(df: DataFrame, ts: str = "event_time", order: str = "row_seq", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``prior_max``: the largest ``ts`` among rows earlier in ``order`` (null for none).

    A running maximum over the whole ingest order is a prefix maximum, computed
    in blocks of ``block`` consecutive ``order`` values so that no task holds
    more than one block: each block's own maximum is taken, the maxima of all
    earlier blocks are combined over the small per-block table, and inside a
    block a window adds the rows before each row. Rows with null ``ts`` are left out.
    """
    rows = df.where(F.col(ts).isNotNull()).withColumn("_block", F.floor(F.col(order) / block))
    block_max = rows.groupBy("_block").agg(F.max(ts).alias("_bmax"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_block", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    joined = rows.withColumn("_inner", F.max(ts).over(inside)).join(carried, "_block", "left")
    return joined.withColumn("prior_max", F.greatest("_inner", "_carry")).drop("_block", "_inner", "_carry")


def _minus_ms(col: str, delay_ms: int):
    return F.col(col) - F.expr(f"INTERVAL {int(delay_ms)} MILLISECONDS")


def late_rows(
    df: DataFrame,
    delay_ms: int = 5000,
    ts: str = "event_time",
    order: str = "row_seq",
    key: str = "Tweet_Id",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Rows with ``ts`` more than ``delay_ms`` behind the largest earlier ``ts``.

    Returns (order, key, ts, prior_max, lateness_ms).
    """
    prior = with_prior_max(df.select(order, key, ts), ts, order, block)
    late = prior.where(F.col(ts) < _minus_ms("prior_max", delay_ms))
    lateness = F.floor((F.unix_micros("prior_max") - F.unix_micros(ts)) / 1000).cast("bigint")
    return late.select(order, key, ts, "prior_max", lateness.alias("lateness_ms"))


def watermark_drops(
    df: DataFrame,
    delay_ms: int = 5000,
    size: str = "1 hour",
    ts: str = "event_time",
    order: str = "row_seq",
    key: str = "Tweet_Id",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Rows a watermarked windowed aggregation drops as late.

    The watermark is the largest event time seen so far minus ``delay_ms``; a
    row is dropped when its window has already closed, i.e. its window end is
    at or before the watermark. The watermark moves with
    every row. Rows without an event time are skipped first. Returns (order, key, ts, window_end, watermark).
    """
    base = df.select(order, key, ts).where(F.col(ts).isNotNull())
    base = base.withColumn("window_end", F.window(ts, size).end)
    marked = with_prior_max(base, ts, order, block).withColumn("watermark", _minus_ms("prior_max", delay_ms))
    dropped = marked.where(F.col("window_end") <= F.col("watermark"))
    return dropped.select(order, key, ts, "window_end", "watermark")
