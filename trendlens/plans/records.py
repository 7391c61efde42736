"""Batch jobs over the post stream's records: payload text, first reads, decoding, rejects.

Decoding rules: payloads are UTF-8 (invalid bytes become U+FFFD) JSON objects;
the post id may be ``Tweet_Id``, ``TweetId`` or ``Tweet Id``; counters are JSON
numbers or digit text; the event time is ``event_time`` (ISO-8601), else
``Datetime`` with its offset; a record without either is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import shards, trends
from trendlens.plans.sql_parts import hour_end
from trendlens.session import run_dir, use_utc
from trendlens.sources import records as rec
from trendlens.sources.sinks import write_table
from trendlens.sources.tables import POST_FIELDS, read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "post_records")


def decode_payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's payload as text, with a flag for payloads that were valid UTF-8."""
    return rec.decode_text(_records(spark, folder))


def distinct_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records without redeliveries: the earliest read of each (shard_id, sequence_number)."""
    return rec.distinct_records(_records(spark, folder))


DISTINCT_POST_RECORDS_SQL = """
SELECT sequence_number, shard_id, partition_key, data,
  make_timestamp(epoch_us(arrival_time)) AS arrival_time, make_timestamp(epoch_us(read_time)) AS read_time
FROM post_records
QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY read_time, arrival_time) = 1
"""


def decode_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts from the first read of each record, with a reject reason for unusable ones."""
    return rec.decode_posts(rec.distinct_records(_records(spark, folder)))


def quarantine_rejects(records: DataFrame) -> DataFrame:
    """Rejected records: key, reason, payload text and the read time of the first read."""
    first = rec.distinct_records(records)
    decoded = rec.decode_posts(first, keep=("shard_id", "sequence_number", "read_time", "data"))
    return decoded.where(F.col("reject_reason").isNotNull()).select(
        "shard_id",
        "sequence_number",
        F.col("reject_reason").alias("reason"),
        rec.payload_text().alias("payload"),
        "read_time",
    )


def post_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected records to a quarantine table and return that table."""
    out = f"{run_dir(spark, 'post_record_rejects')}/quarantine"
    write_table(quarantine_rejects(_records(spark, folder)), out)
    return spark.read.parquet(out)


def decode_mapped_post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed columns from every record by the post stream's (name, type, JSON path) mapping."""
    return rec.decode_mapped(_records(spark, folder), rec.POST_COLUMN_MAPPING)


def encode_posts(posts: DataFrame) -> DataFrame:
    """Posts as keyed records: author as key, the post as a JSON object of text values."""
    columns = [name for name, _ in POST_FIELDS if name != "event_time"]
    return rec.encode_records(posts, "Username", columns, rename={"Tweet_Id": "Tweet Id"}, keep=("row_seq",))


def post_record_encode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every post as a record and write them to a folder a stream can read."""
    use_utc(spark)
    out = f"{run_dir(spark, 'post_record_encode_job')}/records"
    write_table(encode_posts(read_table(spark, folder, "posts")), out)
    return spark.read.parquet(out)


def trending_users_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the record-stream ranking: top three authors per hour from the decoded records.

    The same rules as the streaming job (first read per record key, rejects
    left out, reactions per author and hour, ranked by total then name) over
    every window at once, for re-publishing history without replaying the stream.
    """
    good = decode_post_records(spark, folder).where(F.col("reject_reason").isNull())
    hourly = trends.user_reactions_per_window(good, ts="event_time", metric="ReactionCount")
    ranked = trends.trending_users(hourly, k=3, metric="ReactionCount")
    return ranked.select("Username", "ReactionCount", F.col("window_end").alias("event_time"), "rank")


def trending_hashtags_from_records(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill of the record-stream tag ranking: top five trimmed tags per hour from the decoded records."""
    good = decode_post_records(spark, folder).where(F.col("reject_reason").isNull())
    hourly = trends.hashtag_counts_per_window(good, ts="event_time", trim=True, drop_empty=True)
    return trends.trending_hashtags(hourly, k=5)


def shard_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load of each shard per hour, to choose the number of shards and the partition key."""
    return shards.shard_load(_records(spark, folder))


SHARD_LOAD_JOB_SQL = f"""
WITH r AS (
  SELECT shard_id, {hour_end('arrival_time')} AS period_end, epoch_us(arrival_time) // 1000000 AS sec, partition_key, octet_length(data) AS size
  FROM post_records
  QUALIFY row_number() OVER (PARTITION BY shard_id, sequence_number ORDER BY read_time, arrival_time, partition_key, data) = 1),
secs AS (SELECT shard_id, period_end, count(*) AS n, sum(size) AS b FROM r GROUP BY shard_id, period_end, sec),
keys AS (SELECT shard_id, period_end, partition_key, sum(size) AS b FROM r GROUP BY shard_id, period_end, partition_key
         QUALIFY row_number() OVER (PARTITION BY shard_id, period_end ORDER BY b DESC, partition_key) = 1)
SELECT shard_id, period_end, CAST(sum(n) AS BIGINT) AS records, CAST(sum(s.b) AS BIGINT) AS bytes, max(n) AS peak_records,
  CAST(max(s.b) AS BIGINT) AS peak_bytes, any_value(partition_key) AS top_key, CAST(any_value(k.b) AS BIGINT) AS top_key_bytes
FROM secs s JOIN keys k USING (shard_id, period_end) GROUP BY ALL
"""
