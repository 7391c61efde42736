"""Consumer lag: late rows correct their period, however the stream is cut into batches."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from trendlens.sources.tables import stream_table
from trendlens.streaming import lag

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
COLUMNS = ["sequence_number", "shard_id", "partition_key", "data", "arrival_time", "read_time"]


def deliver(folder, number, rows):
    """A file of made-up records, given as (minute read, lag in ms)."""
    values = [(str(i), "s", "k", b"{}", (t := START + dt.timedelta(minutes=m)) - dt.timedelta(milliseconds=ms), t) for i, (m, ms) in enumerate(rows)]
    path = os.path.join(folder, "post_records.parquet", f"part-{number}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    types = [pa.string()] * 3 + [pa.binary()] + [pa.timestamp("us", "UTC")] * 2
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*values), types)], names=COLUMNS), path)
    os.utime(path, (1_700_000_000 + number,) * 2)


def plain(rows):
    periods = {}
    for minute, ms in rows:
        periods.setdefault(int(minute // 5), []).append(ms)
    ends = {p: (START + dt.timedelta(minutes=5 * p + 5)).replace(tzinfo=None) for p in periods}
    return sorted((ends[p], len(v), sum(v) / len(v), max(v), sum(v) / len(v) > 1000) for p, v in periods.items())


@pytest.mark.parametrize("files,batch", [(6, 1), (6, 4), (1, 1)])
def test_rows_read_hours_late_correct_their_period(spark, scratch, files, batch):
    rows = [(0, 500), (4.99, 100), (5, 3000), (300, 20), (1, 9000), (302, 0), (6, 0), (900, 1), (2, 1)]
    random.Random(files).shuffle(rows)
    for i in range(files):
        deliver(scratch, i, rows[i::files])
    records = stream_table(spark, scratch, "post_records", batch)
    lag.start_lag_monitor(records, f"{scratch}/partials", f"{scratch}/checkpoint", trigger="availableNow").awaitTermination()
    assert sorted(map(tuple, lag.read_lag_periods(spark, f"{scratch}/partials", ended=True).collect())) == plain(rows)
    open_periods = lag.read_lag_periods(spark, f"{scratch}/partials").agg(F.count("*"), F.max("period_end")).first()
    assert tuple(open_periods) == (len(plain(rows)) - 1, plain(rows)[-2][0])


def test_an_empty_table_gives_no_periods(spark, scratch):
    deliver(scratch, 0, [(0, 1)])
    assert lag.lag_periods(lag.partial_lag(spark.read.parquet(f"{scratch}/post_records.parquet").limit(0))).count() == 0
