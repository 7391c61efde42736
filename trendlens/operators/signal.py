"""Numeric signal monitoring: baseline deviations, anomaly episodes and a learned score.

A signal point is ``(series, time, value)`` where ``time`` is a tick counter.
Operators partition by (series, block of ticks) rather than by series alone,
so a series that carries a third of all points is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default deviation tolerance of the baseline monitor.
DEFAULT_TOLERANCE = 1.0

# Ticks per block when a series is split for window functions.
DEFAULT_BLOCK = 1 << 16


def sine_baseline(time="time") -> Column:
    """Expected reading ``10 + 10*sin((time/100) mod 360)``, with real division and radians."""
    t = F.col(time) if isinstance(time, str) else time
    return F.lit(10.0) + F.lit(10.0) * F.sin(F.pmod(t / F.lit(100.0), F.lit(360.0)))


def flag_signal_deviations(signal: DataFrame, expected: Column | None = None, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Add ``expected``, ``residual`` and ``is_anomaly`` (|residual| > tolerance).

    Stateless, so it runs unchanged on a stream. A null value gives null
    residual and null flag.
    """
    exp = sine_baseline() if expected is None else expected
    residual = F.col("value") - F.col("expected")
    return (
        signal.withColumn("expected", exp)
        .withColumn("residual", residual)
        .withColumn("is_anomaly", F.abs(F.col("residual")) > F.lit(tolerance))
    )


def anomaly_episodes(
    signal: DataFrame, expected: Column | None = None, tolerance: float = DEFAULT_TOLERANCE, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Maximal runs of consecutive anomalous ticks per series.

    A tick is anomalous if some reading at it deviates by more than
    ``tolerance`` (repeats count once); min/max are over the deviating readings.
    Runs are found inside blocks of ``block`` ticks with the gaps-and-islands
    rule (time minus row number is constant along a run). Only pieces that
    touch a block edge can continue in a neighbouring block; they are few
    (at most two per block), and a second gaps-and-islands pass over them joins
    the pieces of runs that cross block edges.
    """
    flagged = flag_signal_deviations(signal, expected, tolerance).where(F.col("is_anomaly"))
    points = flagged.groupBy("series", "time").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    points = points.withColumn("_block", F.floor(F.col("time") / block))
    in_block = Window.partitionBy("series", "_block").orderBy("time")
    pieces = (
        points.withColumn("_run", F.col("time") - F.row_number().over(in_block))
        .groupBy("series", "_block", "_run")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count(F.lit(1)).alias("points"),
            F.min("lo").alias("min_value"),
            F.max("hi").alias("max_value"),
        )
    )
    block_start = F.col("_block") * block
    touches_edge = (F.col("first_time") == block_start) | (F.col("last_time") == block_start + block - 1)
    inner = pieces.where(~touches_edge).drop("_block", "_run")
    edge = pieces.where(touches_edge)
    by_series = Window.partitionBy("series").orderBy("first_time")
    starts_new = F.coalesce(F.lag("last_time").over(by_series) + 1 != F.col("first_time"), F.lit(True))
    joined = (
        edge.withColumn("_new", starts_new.cast("int"))
        .withColumn("_episode", F.sum("_new").over(by_series.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("series", "_episode")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("points").alias("points"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .drop("_episode")
    )
    return inner.unionByName(joined)


def learned_anomaly_scores(
    signal: DataFrame, radius: int = 30, threshold: float = 6.0, block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Score each point against a baseline learned from the series itself.

    The expected value of a tick is the median reading of the ticks within
    ``radius`` on either side (a robust local fit that ignores short dips and
    spikes); the residual scale is the median absolute residual of the block
    of ``block`` ticks around the point, and ``score = |residual| / (1.4826 *
    scale)``; ``is_anomaly`` is ``score > threshold``. Points are split into
    blocks with a ``radius`` halo copied from the neighbouring blocks, so each
    window partition is bounded no matter how large a series is, and the fit
    and the scale share one partitioning: one shuffle, no join.
    """
    pts = signal.select("series", "time", "value")
    own = F.floor(F.col("time") / block)
    halo = F.array_distinct(
        F.array(own, F.floor((F.col("time") - radius) / block), F.floor((F.col("time") + radius) / block))
    )
    copies = pts.select("*", own.alias("_own"), F.explode(halo).alias("_block"))
    part = Window.partitionBy("series", "_block")
    frame = part.orderBy("time").rangeBetween(-radius, radius)
    fitted = copies.withColumn("expected", F.percentile("value", 0.5).over(frame))
    fitted = fitted.withColumn("residual", F.col("value") - F.col("expected"))
    mine = F.col("_own") == F.col("_block")
    fitted = fitted.withColumn("_mad", F.percentile(F.when(mine, F.abs("residual")), 0.5).over(part)).where(mine)
    score = F.abs("residual") / F.greatest(F.lit(1.4826) * F.col("_mad"), F.lit(1e-9))
    return fitted.select(
        "series", "time", "value", "expected", "residual", score.alias("score"), F.coalesce(score > threshold, F.lit(False)).alias("is_anomaly")
    )
