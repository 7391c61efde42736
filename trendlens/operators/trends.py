"""Event-time trends: reactions and hashtags per tumbling window, and their rankings.

The same functions run on batch and streaming DataFrames. Each takes the name
of the event-time column (``ts``), which a stream must have watermarked first.
Windows are epoch-aligned and half-open, and a result row carries the window
end. Aggregations are partial/final, so a hot author or tag is summed inside
each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import clean_hashtags, post_time, reactions, timestamp_text
from trendlens.operators.rankings import rank_within, top_k


def with_post_time(posts: DataFrame, name: str = "post_time") -> DataFrame:
    """Add the post time: event_time, else Datetime read with its offset."""
    return posts.withColumn(name, post_time())


def explode_hashtags(df: DataFrame, ts: str = "event_time", trim: bool = False, drop_empty: bool = False) -> DataFrame:
    """One row per tag occurrence with the row's time; a null or empty tag list gives no row."""
    return df.select(F.col(ts), F.explode(clean_hashtags("hashtag", trim=trim, drop_empty=drop_empty)).alias("hashtag"))


def user_reactions_per_window(
    df: DataFrame, ts: str = "post_time", size: str = "1 hour", metric: str = "TotalReactions"
) -> DataFrame:
    """(Username, metric, window_end): summed row reactions per author and window.

    The sum skips null row totals and is null only when every row total is null.
    """
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, size).alias("window"), "Username")
        .agg(F.sum(reactions()).alias(metric))
        .select("Username", metric, F.col("window.end").alias("window_end"))
    )


def hashtag_counts_per_window(
    df: DataFrame,
    ts: str = "post_time",
    size: str = "1 hour",
    trim: bool = False,
    drop_empty: bool = False,
) -> DataFrame:
    """(hashtag, hashtag_counts, window_end): tag occurrences per window.

    Repeats inside one list and repeated posts each count. Untrimmed and with
    empty tags by default; ``trim``/``drop_empty`` clean the tags first.
    """
    tags = explode_hashtags(df.where(F.col(ts).isNotNull()), ts, trim, drop_empty)
    return (
        tags.groupBy(F.window(ts, size).alias("window"), "hashtag")
        .agg(F.count(F.lit(1)).alias("hashtag_counts"))
        .select("hashtag", "hashtag_counts", F.col("window.end").alias("window_end"))
    )


def tweets_per_window(df: DataFrame, ts: str = "event_time", size: str = "1 minute") -> DataFrame:
    """(event_time, TweetCount): non-null post ids per window, stamped with the window end."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, size).alias("window"))
        .agg(F.count("Tweet_Id").alias("TweetCount"))
        .select(F.col("window.end").alias("event_time"), "TweetCount")
    )


def average_per_window(
    df: DataFrame, key: str = "ticker", value: str = "price", ts: str = "event_time", size: str = "1 minute"
) -> DataFrame:
    """(key, mean value, window end as text) per key and window; null values are skipped."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.window(ts, size).alias("window"), key)
        .agg(F.avg(value).alias(value))
        .select(key, value, timestamp_text(F.col("window.end")).alias("event_time"))
    )


def trending_users(windowed: DataFrame, k: int = 3, metric: str = "TotalReactions") -> DataFrame:
    """Top ``k`` authors of each window: metric descending (nulls last), then name."""
    return rank_within(
        windowed, ["window_end"], [F.desc_nulls_last(metric), F.asc("Username")], k
    )


def trending_hashtags(windowed: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` tags of each window: count descending, then tag."""
    return rank_within(windowed, ["window_end"], [F.desc("hashtag_counts"), F.asc("hashtag")], k)


def rising_hashtags(hourly: DataFrame, k: int = 5, hours: int = 24) -> DataFrame:
    """Top ``k`` tags of each hour by how far they rise above their own hourly average of the ``hours`` before.

    ``hourly`` holds one row per tag and hour, so a tag's history is as short as
    the time covered, however often it is used. Hours without the tag count as 0.
    """
    seconds = F.unix_timestamp("window_end")
    before = Window.partitionBy("hashtag").orderBy(seconds).rangeBetween(-3600 * hours, -3600)
    prior = hourly.withColumn("prior_counts", F.coalesce(F.sum("hashtag_counts").over(before), F.lit(0)))
    rise = F.col("hashtag_counts") * hours - F.col("prior_counts")
    return rank_within(prior.where(rise > 0), ["window_end"], [F.desc(rise), F.asc("hashtag")], k)


def earliest_window_leaders(windowed: DataFrame, metric: str = "TotalReactions", key: str = "Username", k: int = 3) -> DataFrame:
    """The literal global top: the first ``k`` rows by window end, then falling metric."""
    return top_k(windowed, [F.asc("window_end"), F.desc_nulls_last(metric), F.asc(key)], k)


def top_user_top_tweet(posts: DataFrame, per: str | None = None) -> DataFrame:
    """The author with the most reactions and that author's most reacted row, overall or per value of ``per``.

    Authors are totalled from the counters alone, each with the position of its
    best row (largest reactions, nulls last, then smallest row_seq). Only the
    winners' rows are then read for their id and text.
    """
    groups = [per] if per else []
    scored = posts.select(*groups, "Username", "row_seq", reactions().alias("ReactionCount"))
    best = F.max(F.struct(F.col("ReactionCount").isNotNull(), F.col("ReactionCount"), (-F.col("row_seq")).alias("back")))
    authors = scored.groupBy(*groups, "Username").agg(F.sum("ReactionCount").alias("TotalReactions"), best.alias("best"))
    order = [F.desc_nulls_last("TotalReactions"), F.asc("Username")]
    winners = rank_within(authors, groups, order, 1).drop("rank") if per else authors.orderBy(*order).limit(1)
    found = winners.select(*groups, "Username", "TotalReactions", (-F.col("best.back")).alias("row_seq"), "best.ReactionCount")
    return found.join(posts.select("row_seq", "Tweet_Id", "Text"), "row_seq").select(
        *groups, "Username", "TotalReactions", "row_seq", "Tweet_Id", "Text", "ReactionCount"
    )
