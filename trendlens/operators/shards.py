"""How evenly a record stream loads its shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import window_end
from trendlens.sources.records import distinct_records


def shard_load(records: DataFrame) -> DataFrame:
    """Records and bytes per shard and hour of arrival, the busiest second, and the partition key that weighs most.

    A redelivered record counts once. Hours are totalled from sums per second and
    key, so a key or shard that fills most of the stream is summed up in parts.
    """
    # Of equally early reads the one with the earliest arrival, then the least key and payload, counts.
    first = distinct_records(records.select("shard_id", "sequence_number", "read_time", "arrival_time", "partition_key", "data"))
    sizes = first.select(
        "shard_id",
        window_end("arrival_time", "1 hour").alias("period_end"),
        F.date_trunc("second", "arrival_time").alias("second"),
        "partition_key",
        F.octet_length("data").cast("long").alias("bytes"),
    )
    hour = ["shard_id", "period_end"]

    def totals(*by: str) -> DataFrame:
        return sizes.groupBy(*hour, *by).agg(F.count(F.lit(1)).alias("records"), F.sum("bytes").alias("bytes"))

    load = totals("second").groupBy(*hour).agg(
        F.sum("records").alias("records"),
        F.sum("bytes").alias("bytes"),
        F.max("records").alias("peak_records"),
        F.max("bytes").alias("peak_bytes"),
    )
    heaviest = totals("partition_key").groupBy(*hour).agg(F.min(F.struct((-F.col("bytes")).alias("less"), "partition_key")).alias("top"))
    return load.join(heaviest, hour).select(
        *load.columns, F.col("top.partition_key").alias("top_key"), (-F.col("top.less")).alias("top_key_bytes")
    )
