"""Streaming jobs: streams equal batch, restarts add nothing, late rows follow the watermark."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendlens.operators.late import watermark_drops
from trendlens.plans import records as record_plans
from trendlens.sources import sinks
from trendlens.sources.tables import POST_SCHEMA


def _closed(df, col, folder, spark, table="post_records"):
    """Rows whose window end is at or before the largest event time minus five seconds."""
    decoded = record_plans.decode_post_records(spark, folder) if table == "post_records" else None
    latest = decoded.agg(F.max("event_time")).first()[0]
    return df.where(F.col(col) <= F.lit(latest - dt.timedelta(seconds=5)))


RECORD_ARROW = pa.schema([("sequence_number", pa.string()), ("shard_id", pa.string()), ("partition_key", pa.string()),
                          ("data", pa.binary()), ("arrival_time", pa.timestamp("us", tz="UTC")),
                          ("read_time", pa.timestamp("us", tz="UTC"))])


def _deliver(folder, i, rows):
    """One file of made-up records: (shard, sequence number, hour read, author, event time or None for bad JSON)."""
    cols = {name: [] for name in RECORD_ARROW.names}
    for shard, seq, read, author, event in rows:
        post = {"Tweet_Id": seq, "Username": author, "ReplyCount": 1, "RetweetCount": 0, "LikeCount": 0, "QuoteCount": 0,
                "hashtag": "['#a']", "event_time": event}
        t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=read)
        for name, value in zip(cols, (seq, shard, "k", json.dumps(post).encode() if event else b"{'a':1}", t, t)):
            cols[name].append(value)
    path = os.path.join(folder, "post_records.parquet", f"part-{i}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(cols, schema=RECORD_ARROW), path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


DELIVERIES = [
    [("s1", "1", 1, "a", "2024-01-01T00:10:00.000Z"), ("s1", "2", 1, "", "2024-01-01T00:11:00.000Z"), ("s1", "9", 1, "x", None)],
    # A shard read hours behind, a redelivery hours later, a rejected record again, and another shard's equal number.
    [("s2", "3", 9, "slow", "2024-01-01T00:12:00.000Z"), ("s1", "1", 9, "a", "2024-01-01T00:10:00.000Z"), ("s1", "9", 9, "x", None)],
    [("s2", "1", 3, "slow", "2024-01-01T00:13:00.000Z")],
    [("s1", "4", 9, "b", "2024-01-01T05:00:00.000Z")],
    [("s1", "1", 30, "a", "2024-01-01T00:10:00.000Z"), ("s1", "5", 30, "c", "2024-01-01T08:00:00.000Z")],
]


def _unmarked(path):
    folders = [d for d, _, files in os.walk(path) if any(f.endswith(".json") for f in files)]
    return folders, [d for d in folders if not os.path.exists(os.path.join(d, "_SUCCESS"))]


SECONDS = ("hour", "minute", "second")


def _add_posts(spark, folder, *posts):
    """Made-up posts (id, Datetime, text) as one more file of the posts table."""
    rows = spark.createDataFrame([*posts], "Tweet_Id string, Datetime string, Text string").coalesce(1)
    rows.write.mode("append").parquet(f"{folder}/posts.parquet")


def test_a_repeated_batch_replaces_its_own_files(spark, scratch):
    rows = spark.range(100).selectExpr("id", "id % 7 AS hour", "IF(id % 3 = 0, NULL, id % 3) AS minute")
    for name, tasks in (("a.json", 3), ("a.json", 5), ("b.json", 2)):
        assert sinks.add_to_folders(rows, f"{scratch}/out", ["hour", "minute"], name, tasks) == 21
    got = spark.read.json(f"{scratch}/out").select("id", "hour", "minute")
    assert sorted(map(repr, got.collect())) == sorted(map(repr, rows.union(rows).collect()))


def _one_row_files(folder, times):
    """One Parquet file of posts per event time, with rising modification times."""
    # The posts are made up for the test: only ids, author, counters and times are filled.
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([(f.name, _arrow(f.dataType.simpleString())) for f in POST_SCHEMA.fields])
    for i, t in enumerate(times):
        row = {f.name: [None] for f in POST_SCHEMA.fields}
        row.update(row_seq=[i], Tweet_Id=[str(i)], Username=["u"], ReplyCount=[0], RetweetCount=[0], LikeCount=[1], QuoteCount=[0])
        row["event_time"] = [t.replace(tzinfo=dt.timezone.utc)]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.table(row, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _arrow(kind):
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp": pa.timestamp("us", tz="UTC")}[kind]


LATE_SEQUENCE = [
    dt.datetime(2024, 1, 1, 0, 0, 10),
    dt.datetime(2024, 1, 1, 0, 1, 4),
    dt.datetime(2024, 1, 1, 0, 0, 20),
    dt.datetime(2024, 1, 1, 0, 1, 5),
    dt.datetime(2024, 1, 1, 0, 0, 30),
    dt.datetime(2024, 1, 1, 0, 0, 40),
    dt.datetime(2024, 1, 1, 0, 10, 0),
]


def test_watermark_drops_per_row(spark):
    rows = [(i, str(i), t) for i, t in enumerate(LATE_SEQUENCE)]
    df = spark.createDataFrame(rows, "row_seq bigint, Tweet_Id string, event_time timestamp")
    got = sorted(r.row_seq for r in watermark_drops(df, delay_ms=5000, size="1 minute").collect())
    assert got == [4, 5]


def test_late_rows_blocks_agree(spark):
    where = data_dir("odd")
    from trendlens.operators.late import late_rows
    from trendlens.sources.tables import read_table

    posts = read_table(spark, where, "posts")
    one_block = sorted(map(tuple, late_rows(posts).collect()))
    many_blocks = sorted(map(tuple, late_rows(posts, block=97).collect()))
    assert one_block == many_blocks and one_block


def _record_file(folder, i, seqs, arrival):
    # Records made up for the test: keys and arrival times only matter here.
    schema = pa.schema([("sequence_number", pa.string()), ("shard_id", pa.string()), ("partition_key", pa.string()),
                        ("data", pa.binary()), ("arrival_time", pa.timestamp("us", tz="UTC")),
                        ("read_time", pa.timestamp("us", tz="UTC"))])
    t = arrival.replace(tzinfo=dt.timezone.utc)
    cols = {"sequence_number": seqs, "shard_id": ["s"] * len(seqs), "partition_key": ["k"] * len(seqs),
            "data": [b"{}"] * len(seqs), "arrival_time": [t] * len(seqs), "read_time": [t] * len(seqs)}
    path = os.path.join(folder, "post_records.parquet", f"part-{i}.parquet")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(cols, schema=schema), path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_archive_minute_parts(spark):
    import datetime as dt

    from trendlens.operators.archive import enrich_for_archive

    df = spark.createDataFrame([("2024-03-01 10:15:30+02:00",), ("junk",)], "Datetime string")
    df = df.select("Datetime", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("Tweet_Id", "string"), ("Text", "string"), ("Username", "string"), ("Permalink", "string"), ("User", "string"),
        ("Outlinks", "string"), ("CountLinks", "string"), ("ReplyCount", "int"), ("RetweetCount", "int"),
        ("LikeCount", "int"), ("QuoteCount", "int"), ("ConversationId", "string"), ("Language", "string"),
        ("Source", "string"), ("Media", "string"), ("QuotedTweet", "string"), ("MentionedUsers", "string"),
        ("hashtag", "string"), ("hastag_counts", "int")]])
    got = enrich_for_archive(df, ("dt", "hr", "minute", "second")).select("dt", "hr", "minute", "second").collect()
    assert tuple(got[0]) == (dt.date(2024, 3, 1), 8, 15, 30) and tuple(got[1]) == (None, None, None, None)
