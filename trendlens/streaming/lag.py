"""Consumer lag per read-time period, kept as partial results so that late rows correct their period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.sources.sinks import write_table
from trendlens.streaming.jobs import MINUTE, start

PERIOD = "5 minutes"
#: One batch's share of a period. ``newest`` is the latest read time in it, which tells what has closed.
PARTIALS = "period_end timestamp, records bigint, lag_ms bigint, max_lag_ms bigint, newest timestamp"


def partial_lag(records: DataFrame, period: str = PERIOD) -> DataFrame:
    """Records, summed lag and largest lag of each read-time period in ``records``.

    Lag is ``read_time - arrival_time`` in milliseconds; every record counts, redeliveries included.
    """
    lag = F.unix_millis("read_time") - F.unix_millis("arrival_time")
    return (
        records.groupBy(F.window("read_time", period).alias("w"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(lag).alias("lag_ms"), F.max(lag).alias("max_lag_ms"), F.max("read_time").alias("newest"))
        .select(F.col("w.end").alias("period_end"), "records", "lag_ms", "max_lag_ms", "newest")
    )


def start_lag_monitor(records: DataFrame, path: str, checkpoint: str, period: str = PERIOD, trigger: str | None = MINUTE) -> StreamingQuery:
    """Append each batch's partial results under ``path``; a replayed batch rewrites its own.

    Counts, sums and maxima can be merged in any order, so no state is kept
    between batches and no row is ever too late to count.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        write_table(partial_lag(batch, period), f"{path}/batch={batch_id}")

    return start(records.writeStream.foreachBatch(append), checkpoint, trigger)


def lag_periods(partials: DataFrame, threshold_ms: int = 1000, ended: bool = False) -> DataFrame:
    """Records, mean and largest lag of each closed period, and whether the mean is above the threshold.

    A period is closed once a record was read at or after its end, or when the
    input has ``ended``. Rows that arrive later correct it at the next reading.
    """
    periods = partials.groupBy("period_end").agg(
        F.sum("records").alias("records"),
        (F.sum("lag_ms") / F.sum("records")).alias("mean_lag_ms"),
        F.max("max_lag_ms").alias("max_lag_ms"),
    )
    if not ended:
        now = partials.agg(F.max("newest").alias("now"))
        periods = periods.where(F.col("period_end") <= now.scalar())
    return periods.withColumn("alert", F.col("mean_lag_ms") > threshold_ms)


def read_lag_periods(spark: SparkSession, path: str, threshold_ms: int = 1000, ended: bool = False) -> DataFrame:
    """:func:`lag_periods` of what :func:`start_lag_monitor` has written to ``path``."""
    return lag_periods(spark.read.schema(PARTIALS).parquet(path), threshold_ms, ended)
