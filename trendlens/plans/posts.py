"""Batch jobs over the posts table: per-row enrichment, hourly trends and rankings.

Each job takes a Spark session and the folder holding the tables and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named after the tables; the test suite runs both and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import clean_hashtags, first_mention, parse_datetime, reactions
from trendlens.operators import rankings, trends
from trendlens.operators.late import late_rows
from trendlens.operators.users import user_activity_summary as activity_summary
from trendlens.plans.sql_parts import (
    CLEAN_TAGS,
    EVENT_TIME_UTC,
    PARSED_DATETIME_UTC,
    POST_COLUMNS_SQL,
    POST_TIME_UTC,
    RAW_TAGS,
    REACTIONS,
    TRIMMED_TAGS,
    hour_end,
)
from trendlens.session import use_utc
from trendlens.sources.tables import read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "posts")


# ---------------------------------------------------------------- per-row jobs

def post_reaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each post row with its reaction total in 64 bits (null if a counter is null)."""
    return _posts(spark, folder).select("row_seq", "Tweet_Id", "Username", reactions().alias("ReactionCount"))


POST_REACTION_TOTALS_SQL = f"SELECT row_seq, Tweet_Id, Username, {REACTIONS} AS ReactionCount FROM posts"


def clean_post_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's tag list as raw pieces and as trimmed, non-empty tags."""
    return _posts(spark, folder).select(
        "row_seq",
        clean_hashtags("hashtag").alias("tags"),
        clean_hashtags("hashtag", trim=True, drop_empty=True).alias("tags_clean"),
    )


CLEAN_POST_HASHTAGS_SQL = f"""
SELECT row_seq,
  CASE WHEN hashtag IS NULL THEN []::VARCHAR[] ELSE {RAW_TAGS} END AS tags,
  CASE WHEN hashtag IS NULL THEN []::VARCHAR[] ELSE {CLEAN_TAGS} END AS tags_clean
FROM posts
"""


def explode_post_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag occurrence (untrimmed, empty tags kept) with the post's event time."""
    return _posts(spark, folder).select(
        "row_seq", "event_time", F.explode(clean_hashtags("hashtag")).alias("hashtag")
    )


EXPLODE_POST_HASHTAGS_SQL = f"""
SELECT row_seq, {EVENT_TIME_UTC} AS event_time, unnest({RAW_TAGS}) AS hashtag
FROM posts WHERE hashtag IS NOT NULL
"""


def hashtag_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (post, zero-based position) of its untrimmed tag list."""
    return _posts(spark, folder).select(
        "row_seq", F.posexplode(clean_hashtags("hashtag")).alias("pos", "tag")
    )


HASHTAG_POSITIONS_SQL = f"""
SELECT row_seq, CAST(generate_subscripts(tags, 1) - 1 AS INTEGER) AS pos, unnest(tags) AS tag
FROM (SELECT row_seq, {RAW_TAGS} AS tags FROM posts WHERE hashtag IS NOT NULL)
"""


def first_mention_per_post(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's first mentioned user name, or null."""
    return _posts(spark, folder).select("row_seq", first_mention("MentionedUsers").alias("first_mention"))


FIRST_MENTION_PER_POST_SQL = (
    "SELECT row_seq, nullif(regexp_extract(MentionedUsers, '(?s)username=''(.*?)'',', 1), '') "
    "AS first_mention FROM posts"
)


def parse_post_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's Datetime as a UTC timestamp (null when it does not parse) and a validity flag."""
    parsed = _posts(spark, folder).select("row_seq", parse_datetime("Datetime").alias("post_time"))
    return parsed.withColumn("valid", F.col("post_time").isNotNull())


PARSE_POST_DATETIMES_SQL = f"""
SELECT row_seq, {PARSED_DATETIME_UTC} AS post_time, {PARSED_DATETIME_UTC} IS NOT NULL AS valid FROM posts
"""


def preview_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The first five post rows in ingest order."""
    return rankings.preview(_posts(spark, folder), 5)


PREVIEW_POSTS_SQL = f"SELECT {POST_COLUMNS_SQL} FROM posts ORDER BY row_seq LIMIT 5"


# ---------------------------------------------------------------- hourly trends

def user_reactions_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Summed reactions per author and UTC hour of post time."""
    return trends.user_reactions_per_window(trends.with_post_time(_posts(spark, folder)))


USER_REACTIONS_PER_HOUR_SQL = f"""
SELECT Username, CAST(sum(r) AS BIGINT) AS TotalReactions, {hour_end('ts')} AS window_end
FROM (SELECT Username, {REACTIONS} AS r, {POST_TIME_UTC} AS ts FROM posts)
WHERE ts IS NOT NULL GROUP BY ALL
"""


def hashtag_counts_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Untrimmed tag occurrences per UTC hour, empty tags included."""
    return trends.hashtag_counts_per_window(trends.with_post_time(_posts(spark, folder)))


HASHTAG_COUNTS_PER_HOUR_SQL = f"""
SELECT hashtag, count(*) AS hashtag_counts, {hour_end('ts')} AS window_end
FROM (SELECT {POST_TIME_UTC} AS ts, unnest({RAW_TAGS}) AS hashtag FROM posts WHERE hashtag IS NOT NULL)
WHERE ts IS NOT NULL GROUP BY ALL
"""


def trending_users_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The three authors with the most reactions in each hour."""
    hourly = trends.user_reactions_per_window(trends.with_post_time(_posts(spark, folder)))
    return trends.trending_users(hourly, k=3)


TRENDING_USERS_PER_HOUR_SQL = f"""
SELECT Username, TotalReactions, window_end, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY TotalReactions DESC NULLS LAST, Username) AS rank
  FROM ({USER_REACTIONS_PER_HOUR_SQL}))
WHERE rank <= 3
"""


def trending_hashtags_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent trimmed, non-empty tags in each hour."""
    hourly = trends.hashtag_counts_per_window(
        trends.with_post_time(_posts(spark, folder)), trim=True, drop_empty=True
    )
    return trends.trending_hashtags(hourly, k=5)


TRENDING_HASHTAGS_PER_HOUR_SQL = f"""
SELECT hashtag, hashtag_counts, window_end, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY hashtag_counts DESC, hashtag) AS rank
  FROM (
    SELECT hashtag, count(*) AS hashtag_counts, {hour_end('ts')} AS window_end
    FROM (SELECT {POST_TIME_UTC} AS ts, unnest({CLEAN_TAGS}) AS hashtag FROM posts WHERE hashtag IS NOT NULL)
    WHERE ts IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""


def earliest_window_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The first three hourly author totals overall, by window end then falling reactions."""
    hourly = trends.user_reactions_per_window(trends.with_post_time(_posts(spark, folder)))
    return trends.earliest_window_leaders(hourly, k=3)


EARLIEST_WINDOW_LEADERS_SQL = f"""
SELECT Username, TotalReactions, window_end,
  CAST(row_number() OVER (ORDER BY window_end, TotalReactions DESC NULLS LAST, Username) AS INTEGER) AS rank
FROM ({USER_REACTIONS_PER_HOUR_SQL})
ORDER BY window_end, TotalReactions DESC NULLS LAST, Username LIMIT 3
"""


def top_user_top_post(spark: SparkSession, folder: str) -> DataFrame:
    """The author with the most reactions and that author's most reacted row."""
    return trends.top_user_top_tweet(_posts(spark, folder))


TOP_USER_TOP_POST_SQL = f"""
WITH s AS (SELECT Username, row_seq, Tweet_Id, Text, {REACTIONS} AS ReactionCount FROM posts),
u AS (SELECT Username, CAST(sum(ReactionCount) AS BIGINT) AS TotalReactions FROM s GROUP BY Username
      ORDER BY TotalReactions DESC NULLS LAST, Username LIMIT 1)
SELECT u.Username, u.TotalReactions, s.row_seq, s.Tweet_Id, s.Text, s.ReactionCount
FROM u JOIN s USING (Username)
ORDER BY s.ReactionCount DESC NULLS LAST, s.row_seq LIMIT 1
"""


def top_user_top_post_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """The author with the most reactions in each hour, and that author's most reacted post of the hour."""
    timed = trends.with_post_time(_posts(spark, folder)).where("post_time IS NOT NULL")
    return trends.top_user_top_tweet(timed.withColumn("window_end", F.window("post_time", "1 hour").end), per="window_end")


TOP_USER_TOP_POST_PER_HOUR_SQL = f"""
WITH p AS (SELECT *, {REACTIONS} AS r, {hour_end('ts')} AS window_end
           FROM (SELECT *, {POST_TIME_UTC} AS ts FROM posts) WHERE ts IS NOT NULL),
t AS (SELECT window_end, Username, CAST(sum(r) AS BIGINT) AS total FROM p GROUP BY ALL),
w AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY total DESC NULLS LAST, Username) = 1)
SELECT w.window_end, w.Username, w.total AS TotalReactions, p.row_seq, p.Tweet_Id, p.Text, CAST(p.r AS BIGINT) AS ReactionCount
FROM w JOIN p ON p.window_end = w.window_end AND p.Username IS NOT DISTINCT FROM w.Username
QUALIFY row_number() OVER (PARTITION BY w.window_end ORDER BY p.r DESC NULLS LAST, p.row_seq) = 1
"""


# ---------------------------------------------------------------- rankings

def top_hashtag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent whole tag lists, lower-cased and unsplit."""
    return rankings.top_hashtag_lists(_posts(spark, folder), 10)


TOP_HASHTAG_LISTS_SQL = """
SELECT lower(hashtag) AS hashtag_lower, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, lower(hashtag) NULLS FIRST) AS INTEGER) AS rank
FROM posts GROUP BY 1 ORDER BY rank LIMIT 10
"""


def top_users_by_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten authors with the most reactions over all time."""
    return rankings.top_users_by_reactions(_posts(spark, folder), 10)


TOP_USERS_BY_REACTIONS_SQL = f"""
SELECT Username, CAST(sum({REACTIONS}) AS BIGINT) AS interactions,
  CAST(row_number() OVER (ORDER BY sum({REACTIONS}) DESC NULLS LAST, Username) AS INTEGER) AS rank
FROM posts GROUP BY Username ORDER BY rank LIMIT 10
"""


def top_mentioned_users(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent first mentions."""
    return rankings.top_mentioned_users(_posts(spark, folder), 20)


TOP_MENTIONED_USERS_SQL = f"""
SELECT mentioned_user, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, mentioned_user) AS INTEGER) AS rank
FROM ({FIRST_MENTION_PER_POST_SQL.replace('AS first_mention', 'AS mentioned_user')})
WHERE mentioned_user IS NOT NULL GROUP BY 1 ORDER BY rank LIMIT 20
"""


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty authors with the most post rows."""
    return rankings.most_active_users(_posts(spark, folder), 20)


MOST_ACTIVE_USERS_SQL = """
SELECT Username, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, Username) AS INTEGER) AS rank
FROM posts WHERE Username IS NOT NULL GROUP BY 1 ORDER BY rank LIMIT 20
"""


def top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent trimmed tags, the empty tag included."""
    return rankings.top_hashtags(_posts(spark, folder), 20)


TOP_HASHTAGS_SQL = f"""
SELECT hashtag, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, hashtag) AS INTEGER) AS rank
FROM (SELECT unnest({TRIMMED_TAGS}) AS hashtag FROM posts WHERE hashtag IS NOT NULL)
GROUP BY 1 ORDER BY rank LIMIT 20
"""


def common_counter_values(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent values of each counter."""
    return rankings.common_metric_values(_posts(spark, folder), k=5)


COMMON_COUNTER_VALUES_SQL = """
SELECT metric, value, count, CAST(rank AS INTEGER) AS rank FROM (
  SELECT metric, value, count, row_number() OVER (PARTITION BY metric ORDER BY count DESC, value) AS rank
  FROM (
    SELECT metric, CAST(value AS INTEGER) AS value, count(*) AS count
    FROM (UNPIVOT (SELECT ReplyCount, RetweetCount, LikeCount, QuoteCount, hastag_counts FROM posts)
          ON ReplyCount, RetweetCount, LikeCount, QuoteCount, hastag_counts INTO NAME metric VALUE value)
    GROUP BY metric, value))
WHERE rank <= 5
"""


def common_reaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent reaction totals."""
    return rankings.common_reaction_totals(_posts(spark, folder), 5)


COMMON_REACTION_TOTALS_SQL = f"""
SELECT ReactionCount, count(*) AS count,
  CAST(row_number() OVER (ORDER BY count(*) DESC, ReactionCount) AS INTEGER) AS rank
FROM (SELECT {REACTIONS} AS ReactionCount FROM posts) WHERE ReactionCount IS NOT NULL
GROUP BY 1 ORDER BY rank LIMIT 5
"""


def top_posts_by_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Text of the five post rows with the most reactions."""
    return rankings.top_tweets(_posts(spark, folder), 5)


TOP_POSTS_BY_REACTIONS_SQL = f"""
SELECT row_seq, Tweet_Id, Text, ReactionCount,
  CAST(row_number() OVER (ORDER BY ReactionCount DESC NULLS LAST, row_seq) AS INTEGER) AS rank
FROM (SELECT row_seq, Tweet_Id, Text, {REACTIONS} AS ReactionCount FROM posts)
ORDER BY rank LIMIT 5
"""


def top_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The ten languages with the most post rows."""
    return rankings.top_languages(_posts(spark, folder), 10)


TOP_LANGUAGES_SQL = """
SELECT Language, count(*) AS count, CAST(row_number() OVER (ORDER BY count(*) DESC, Language) AS INTEGER) AS rank
FROM posts WHERE Language IS NOT NULL GROUP BY 1 ORDER BY rank LIMIT 10
"""


def language_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Counter sums per language for the ten languages with the most reactions."""
    return rankings.language_engagement(_posts(spark, folder), 10)


LANGUAGE_ENGAGEMENT_SQL = f"""
SELECT Language, replies, retweets, likes, quotes, total,
  CAST(row_number() OVER (ORDER BY total DESC, Language) AS INTEGER) AS rank
FROM (
  SELECT Language,
    CAST(coalesce(sum(ReplyCount), 0) AS BIGINT) AS replies,
    CAST(coalesce(sum(RetweetCount), 0) AS BIGINT) AS retweets,
    CAST(coalesce(sum(LikeCount), 0) AS BIGINT) AS likes,
    CAST(coalesce(sum(QuoteCount), 0) AS BIGINT) AS quotes,
    CAST(coalesce(sum({REACTIONS}), 0) AS BIGINT) AS total
  FROM posts WHERE Language IS NOT NULL GROUP BY Language)
ORDER BY rank LIMIT 10
"""


def late_post_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Posts whose event time is over five seconds behind the latest one seen before them."""
    return late_rows(_posts(spark, folder), delay_ms=5000)


LATE_POST_ROWS_SQL = f"""
SELECT row_seq, Tweet_Id, event_time, prior_max,
  (epoch_us(prior_max) - epoch_us(event_time)) // 1000 AS lateness_ms
FROM (
  SELECT row_seq, Tweet_Id, {EVENT_TIME_UTC} AS event_time,
    make_timestamp(epoch_us(max(event_time) OVER (ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))) AS prior_max
  FROM posts WHERE event_time IS NOT NULL)
WHERE event_time < prior_max - INTERVAL 5 SECOND
"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: rows, distinct posts, reactions of first copies, active span and top tag."""
    return activity_summary(_posts(spark, folder))


USER_ACTIVITY_SUMMARY_SQL = f"""
WITH p AS (SELECT *, {POST_TIME_UTC} AS ts, {REACTIONS} AS r,
             row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1 AS is_first FROM posts),
base AS (SELECT Username, count(*) AS "rows", count(DISTINCT Tweet_Id) AS posts,
           CAST(sum(CASE WHEN is_first THEN r END) AS BIGINT) AS reactions,
           min(ts) AS first_time, max(ts) AS last_time
         FROM p GROUP BY Username),
tags AS (SELECT Username, tag, count(*) AS n FROM
           (SELECT Username, unnest({CLEAN_TAGS}) AS tag FROM posts WHERE hashtag IS NOT NULL)
         GROUP BY ALL),
top AS (SELECT Username, tag AS top_hashtag FROM tags
        QUALIFY row_number() OVER (PARTITION BY Username ORDER BY n DESC, tag) = 1)
SELECT base.*, top.top_hashtag FROM base LEFT JOIN top ON base.Username IS NOT DISTINCT FROM top.Username
"""
