"""Intermediate tables in the cluster's shared folder, and totals running over a global order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Cuts the lineage: what follows never computes ``df`` again, and losing an
    executor costs only the tasks it ran.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_total(df: DataFrame, order: list[str | Column], value: str, into: str) -> DataFrame:
    """``df`` with ``into``: the sum of ``value`` over all rows before this one in ``order``.

    Rows are dealt by range, so each task totals one run of the order; only one
    total per partition is summed across partitions. Ties in ``order`` are
    numbered in some fixed order. Meant for narrow rows.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = stored(ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")), into)
    parts = kept.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the number of tasks, not by the rows.
    return (
        kept.join(F.broadcast(offsets), "_part")
        .withColumn(into, (F.col("_base") + F.coalesce(F.sum(value).over(inside), F.lit(0))).cast("long"))
        .drop("_part", "_at", "_base")
    )
