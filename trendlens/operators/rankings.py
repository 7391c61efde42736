"""Top-k helpers and the all-time post leaderboards.

Every ranking breaks ties explicitly (metric descending with nulls last, then
the key or ``row_seq`` ascending), so results never depend on file order.
Global top-k plans as ``TakeOrderedAndProject``: each task keeps its own k
best rows and only those reach the final merge, so no full sort or single
task ever sees the whole input. Per-group top-k plans as ``WindowGroupLimit``,
which trims each group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.functions import (
    POST_COUNTERS,
    REACTION_COUNTERS,
    clean_hashtags,
    first_mention,
    reactions,
)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based rank.

    ``order`` must be a total order (end it with a unique key). The rank is
    computed over the at most ``k`` rows that survive the limit.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_within(
    df: DataFrame, by: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Ranks 1 to ``k`` of each group ``by``, ordered by ``order``."""
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def value_counts(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value of ``col``; partial counts are combined map-side."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent non-null values: count descending, then value ascending."""
    counts = value_counts(df, col)
    return top_k(counts, [F.desc("count"), F.asc(col)], k)


def most_active_users(posts: DataFrame, k: int = 20) -> DataFrame:
    """Authors with the most post rows, repeats included."""
    return top_values(posts.select("Username"), "Username", k)


def top_languages(posts: DataFrame, k: int = 10) -> DataFrame:
    """Languages with the most post rows; null language left out."""
    return top_values(posts.select("Language"), "Language", k)


def top_mentioned_users(posts: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent first mentions."""
    mentions = posts.select(first_mention("MentionedUsers").alias("mentioned_user"))
    return top_values(mentions, "mentioned_user", k)


def top_hashtags(posts: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent trimmed tags over all posts; the empty tag counts."""
    tags = posts.select(F.explode(clean_hashtags("hashtag", trim=True)).alias("hashtag"))
    return top_values(tags, "hashtag", k)


def top_hashtag_lists(posts: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent whole tag lists, lower-cased and unsplit; null is its own group."""
    lists = posts.groupBy(F.lower("hashtag").alias("hashtag_lower")).agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_k(lists, [F.desc("count"), F.asc_nulls_first("hashtag_lower")], k)


def user_reaction_totals(posts: DataFrame, name: str = "interactions") -> DataFrame:
    """Per author, the sum of non-null row reactions (null when all are null)."""
    return posts.groupBy("Username").agg(F.sum(reactions()).alias(name))


def top_users_by_reactions(posts: DataFrame, k: int = 10) -> DataFrame:
    """Authors with the most reactions over all time."""
    totals = user_reaction_totals(posts)
    return top_k(totals, [F.desc_nulls_last("interactions"), F.asc("Username")], k)


def common_metric_values(posts: DataFrame, cols=None, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of each counter: (metric, value, count, rank)."""
    cols = cols or POST_COUNTERS
    long_form = posts.select(*cols).unpivot([], cols, "metric", "value")
    counts = (
        long_form.where(F.col("value").isNotNull())
        .groupBy("metric", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = rank_within(counts, ["metric"], [F.desc("count"), F.asc("value")], k)
    return ranked.select("metric", F.col("value").cast("int"), "count", F.col("rank").cast("int"))


def common_reaction_totals(posts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent reaction totals (not the largest)."""
    totals = posts.select(reactions().alias("ReactionCount"))
    counts = value_counts(totals, "ReactionCount")
    return top_k(counts, [F.desc("count"), F.asc("ReactionCount")], k)


def top_tweets(posts: DataFrame, k: int = 5) -> DataFrame:
    """Text of the post rows with the most reactions; repeats are separate rows."""
    scored = posts.select("row_seq", "Tweet_Id", "Text", reactions().alias("ReactionCount"))
    return top_k(scored, [F.desc_nulls_last("ReactionCount"), F.asc("row_seq")], k)


def language_engagement(posts: DataFrame, k: int = 10) -> DataFrame:
    """Counter sums per language, ranked by summed row reactions; null language dropped."""
    names = dict(zip(REACTION_COUNTERS, ["replies", "retweets", "likes", "quotes"]))
    sums = [F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(n) for c, n in names.items()]
    per_language = (
        posts.where(F.col("Language").isNotNull())
        .groupBy("Language")
        .agg(*sums, F.coalesce(F.sum(reactions()), F.lit(0)).cast("bigint").alias("total"))
    )
    return top_k(per_language, [F.desc("total"), F.asc("Language")], k)


def preview(df: DataFrame, n: int = 5, cols=None, order: str = "row_seq") -> DataFrame:
    """The first ``n`` rows in ingest order."""
    head = df.orderBy(order).limit(n)
    return head.select(*cols) if cols else head


def select_where(df: DataFrame, predicate: Column, limit: int = 5, order: str = "row_seq") -> DataFrame:
    """Rows matching ``predicate``, the first ``limit`` in ingest order."""
    return df.where(predicate).orderBy(order).limit(limit)
