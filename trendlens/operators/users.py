"""Per-author summaries that combine the activity, reaction and tag rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import clean_hashtags, post_time, reactions


def user_activity_summary(posts: DataFrame) -> DataFrame:
    """One row per author: rows, distinct posts, reactions, first/last post time, top tag.

    ``reactions`` sums the row totals of each post's first copy only (smallest
    ``row_seq`` of its id), so re-fetched posts are not counted twice.
    ``top_hashtag`` is the author's most frequent trimmed, non-empty tag, ties
    to the smallest.

    Rows are first reduced to one row per (author, post id) carrying that
    pair's first position and first reaction total; the first copy of each
    id is then found on this small table, so the posts are read once and no
    distinct-count expansion is needed. Every step is a partial/final
    aggregation, so an author or id holding a third of the rows is reduced
    inside each map task.
    """
    pairs = posts.groupBy("Username", "Tweet_Id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(post_time()).alias("_first_t"),
        F.max(post_time()).alias("_last_t"),
        F.min("row_seq").alias("_seq"),
        F.min_by(reactions(), F.col("row_seq")).alias("_r"),
    )
    firsts = pairs.groupBy(F.col("Tweet_Id").alias("_id")).agg(F.min("_seq").alias("_first_seq"))
    flagged = pairs.join(firsts, pairs["Tweet_Id"].eqNullSafe(firsts["_id"]), "left")
    activity = flagged.groupBy("Username").agg(
        F.sum("_n").alias("rows"),
        F.count("Tweet_Id").alias("posts"),
        F.sum(F.when(F.col("_seq") == F.col("_first_seq"), F.col("_r"))).alias("reactions"),
        F.min("_first_t").alias("first_time"),
        F.max("_last_t").alias("last_time"),
    )
    tag_counts = (
        posts.select("Username", F.explode(clean_hashtags("hashtag", trim=True, drop_empty=True)).alias("tag"))
        .groupBy("Username", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top_tag = tag_counts.groupBy(F.col("Username").alias("_t_user")).agg(
        F.min_by("tag", F.struct(-F.col("n"), F.col("tag"))).alias("top_hashtag")
    )
    joined = activity.join(top_tag, F.col("Username").eqNullSafe(F.col("_t_user")), "left")
    return joined.select("Username", "rows", "posts", "reactions", "first_time", "last_time", "top_hashtag")
