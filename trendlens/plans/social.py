"""Batch jobs over the posts table that relate posts, tags and users, and find rising tags.

Each job takes a Spark session and the folder holding the tables. The jobs that
publish a table write it under the session's shared folder and return its rows.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.operators import social, trends
from trendlens.plans.sql_parts import CLEAN_TAGS, POST_TIME_UTC, REACTIONS, hour_end
from trendlens.session import run_dir, use_utc
from trendlens.sources.sinks import publish_partitions, write_table
from trendlens.sources.tables import read_table


def _written(table: DataFrame, job: str) -> DataFrame:
    path = run_dir(table.sparkSession, job)
    write_table(table, path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def rising_hashtags_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five tags of each hour that rise most above their average of the 24 hours before, as JSON per window end.

    Always popular tags have a high average, so they don't hide new trends.
    """
    use_utc(spark)
    posts = trends.with_post_time(read_table(spark, folder, "posts"))
    hourly = trends.hashtag_counts_per_window(posts, trim=True, drop_empty=True)
    path = run_dir(spark, "rising_hashtags_job")
    schema = "hashtag string, hashtag_counts bigint, prior_counts bigint, window_end timestamp, rank int"
    if not publish_partitions(trends.rising_hashtags(hourly, k=5), path, ["window_end"]):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path).select("hashtag", "hashtag_counts", "prior_counts", "window_end", "rank")


RISING_HASHTAGS_JOB_SQL = f"""
WITH hourly AS (
  SELECT hashtag, count(*) AS hashtag_counts, {hour_end('ts')} AS window_end
  FROM (SELECT {POST_TIME_UTC} AS ts, unnest({CLEAN_TAGS}) AS hashtag FROM posts WHERE hashtag IS NOT NULL)
  WHERE ts IS NOT NULL GROUP BY ALL),
rises AS (
  SELECT *, CAST(coalesce(sum(hashtag_counts) OVER (
    PARTITION BY hashtag ORDER BY window_end
    RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS BIGINT) AS prior_counts
  FROM hourly)
SELECT hashtag, hashtag_counts, prior_counts, window_end,
  CAST(row_number() OVER (PARTITION BY window_end ORDER BY 24 * hashtag_counts - prior_counts DESC, hashtag) AS INTEGER) AS rank
FROM rises WHERE 24 * hashtag_counts > prior_counts
QUALIFY rank <= 5
"""


def conversation_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    """Posts rolled up into conversations, written as a table."""
    use_utc(spark)
    return _written(social.conversation_threads(read_table(spark, folder, "posts")), "conversation_threads_job")


CONVERSATION_THREADS_JOB_SQL = f"""
WITH p AS (SELECT *, {POST_TIME_UTC} AS ts, {REACTIONS} AS r FROM posts
           QUALIFY row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1),
c AS (SELECT ConversationId, count(*) AS posts, count(DISTINCT Username) AS authors, CAST(sum(r) AS BIGINT) AS reactions,
        min(ts) AS first_time, max(ts) AS last_time FROM p GROUP BY ConversationId)
SELECT c.*, p.Username AS root_username, p.Text AS root_text FROM c LEFT JOIN p ON p.Tweet_Id = c.ConversationId
"""


def hashtag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that appear together in posts, and how closely they belong together."""
    use_utc(spark)
    return social.hashtag_pairs(read_table(spark, folder, "posts"))


HASHTAG_PAIRS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT row_seq, unnest({CLEAN_TAGS}) AS tag FROM (
    SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1)
  WHERE hashtag IS NOT NULL),
uses AS (SELECT tag, count(*) AS n FROM tags GROUP BY tag),
pairs AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
          FROM tags a JOIN tags b ON a.row_seq = b.row_seq AND a.tag < b.tag GROUP BY ALL)
SELECT tag_a, tag_b, posts, posts / (a.n + b.n - posts) AS overlap
FROM pairs JOIN uses a ON a.tag = tag_a JOIN uses b ON b.tag = tag_b
"""


def hashtag_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Who started each tag and when, how many authors took it up, and when it peaked."""
    use_utc(spark)
    return social.hashtag_histories(read_table(spark, folder, "posts"))


HASHTAG_HISTORIES_SQL = f"""
WITH p AS (SELECT *, {POST_TIME_UTC} AS ts FROM posts QUALIFY row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1),
tags AS (SELECT DISTINCT row_seq, Username, ts, unnest({CLEAN_TAGS}) AS tag FROM p WHERE hashtag IS NOT NULL AND ts IS NOT NULL),
hours AS (SELECT tag, {hour_end('ts')} AS ends, count(*) AS n FROM tags GROUP BY ALL),
peaks AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY tag ORDER BY n DESC, ends) = 1)
SELECT tag AS hashtag, min(ts) AS first_time, first(Username ORDER BY ts, row_seq) AS first_username,
  count(*) AS posts, count(DISTINCT Username) AS authors, any_value(ends) AS peak_window_end, any_value(n) AS peak_posts
FROM tags JOIN peaks USING (tag) GROUP BY tag
"""


def mention_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every user's influence by who mentions them, written as a table."""
    use_utc(spark)
    return _written(social.mention_influence(read_table(spark, folder, "posts")), "mention_influence_job")
