"""Signal jobs: deviation episodes and a learned anomaly score over the signal points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import signal
from trendlens.session import use_utc
from trendlens.sources.tables import read_table


def signal_anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal runs of consecutive ticks of one series that deviate from the sine baseline."""
    use_utc(spark)
    return signal.anomaly_episodes(read_table(spark, folder, "signal_points"))


SIGNAL_ANOMALY_EPISODES_SQL = """
WITH a AS (
  SELECT series, time, min(value) AS lo, max(value) AS hi FROM signal_points
  WHERE value IS NOT NULL AND abs(value - (10 + 10 * sin(fmod(time / 100.0, 360.0)))) > 1.0
  GROUP BY series, time),
r AS (SELECT *, time - row_number() OVER (PARTITION BY series ORDER BY time) AS grp FROM a)
SELECT series, min(time) AS first_time, max(time) AS last_time, count(*) AS points,
  min(lo) AS min_value, max(hi) AS max_value
FROM r GROUP BY series, grp
"""


def learned_signal_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each signal point scored against a baseline learned from its own series."""
    use_utc(spark)
    return signal.learned_anomaly_scores(read_table(spark, folder, "signal_points"))
