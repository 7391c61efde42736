"""How posts, tags and users relate: conversations, tags used together, influence by mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import clean_hashtags, post_time, reactions, window_end
from trendlens.operators.cleaning import dedupe_first
from trendlens.session import run_dir
from trendlens.sources.sinks import write_table

#: Share of a user's influence that passes on to the users they mention.
DAMPING = 0.85
#: Influence is settled once no score changes by more than this share of itself.
SETTLED = 2e-5
#: Steps between two stored tables of scores.
STEPS = 4


def conversation_threads(posts: DataFrame) -> DataFrame:
    """One row per conversation: size, authors, reactions, time span and the post that started it.

    Only the first copy of each post counts. Members are totalled from narrow
    columns; text is read for the starting posts alone.
    """
    members = dedupe_first(posts.select("row_seq", "Tweet_Id", "ConversationId", "Username", post_time().alias("at"), reactions().alias("n")))
    threads = members.groupBy("ConversationId").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_distinct("Username").alias("authors"),
        F.sum("n").alias("reactions"),
        F.min("at").alias("first_time"),
        F.max("at").alias("last_time"),
    )
    starts = members.select("row_seq", F.col("Tweet_Id").alias("ConversationId")).join(
        threads.select("ConversationId"), "ConversationId", "left_semi"
    )
    roots = starts.join(posts.select("row_seq", F.col("Username").alias("root_username"), F.col("Text").alias("root_text")), "row_seq")
    return threads.join(roots.drop("row_seq"), "ConversationId", "left")


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """Pairs of tags that share a post, the number of such posts, and their share of all posts with either tag.

    Only the first copy of each post counts, and a tag counts once per post.
    """
    first = dedupe_first(posts.select("row_seq", "Tweet_Id", "hashtag"))
    tags = first.select(F.array_sort(F.array_distinct(clean_hashtags("hashtag", trim=True, drop_empty=True))).alias("tags"))
    uses = tags.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("uses"))
    each = tags.where(F.size("tags") > 1).select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = (
        each.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
        .groupBy("tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    either = F.col("uses_a") + F.col("uses_b") - F.col("posts")
    return (
        pairs.join(uses.toDF("tag_a", "uses_a"), "tag_a")
        .join(uses.toDF("tag_b", "uses_b"), "tag_b")
        .select("tag_a", "tag_b", "posts", (F.col("posts") / either).alias("overlap"))
    )


def hashtag_histories(posts: DataFrame) -> DataFrame:
    """One row per tag: when and by whom it was first used, its posts and authors, and the hour it peaked in.

    Only the first copy of each post counts, and only if it has a time; a tag
    counts once per post. Tags are totalled by hour and by author first, so a tag
    that fills a third of all posts reaches its last step as few rows.
    """
    first = dedupe_first(posts.select("row_seq", "Tweet_Id", "Username", "hashtag", post_time().alias("at"))).where("at IS NOT NULL")
    uses = first.select(
        "row_seq", "Username", "at", F.explode(F.array_distinct(clean_hashtags("hashtag", trim=True, drop_empty=True))).alias("hashtag")
    )
    hourly = uses.groupBy("hashtag", window_end("at", "1 hour").alias("ends")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("at", "row_seq", "Username")).alias("start")
    )
    tags = hourly.groupBy("hashtag").agg(
        F.min("start").alias("start"), F.sum("n").alias("posts"), F.min(F.struct((-F.col("n")).alias("less"), "ends")).alias("peak")
    )
    authors = uses.select("hashtag", "Username").distinct().groupBy("hashtag").agg(F.count("Username").alias("authors"))
    return tags.join(authors, "hashtag").select(
        "hashtag",
        F.col("start.at").alias("first_time"),
        F.col("start.Username").alias("first_username"),
        "posts",
        "authors",
        F.col("peak.ends").alias("peak_window_end"),
        (-F.col("peak.less")).alias("peak_posts"),
    )


def mention_influence(posts: DataFrame) -> DataFrame:
    """Every author and mentioned user with the number of users who mention them and their PageRank score.

    Repeated mentions count once and self-mentions not at all. The scores solve
    x = c + 0.85 * (what mentioning users pass on) for any constant c, scaled to
    sum to 1: that also spreads the scores of users who mention nobody evenly.
    Users are numbered first, so each step joins and adds up narrow rows.
    """
    spark, base = posts.sparkSession, run_dir(posts.sparkSession, "mention_influence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{base}/{name}")
        return spark.read.schema(df.schema).parquet(f"{base}/{name}")

    names = F.regexp_extract_all("MentionedUsers", F.lit(r"(?s)username='(.*?)',"), F.lit(1))
    mentions = posts.select(F.col("Username").alias("author"), F.explode(names).alias("mentioned")).where("mentioned <> ''").distinct()
    mentions = stored(mentions, "mentions")
    people = posts.select("Username").union(mentions.select("mentioned")).where("Username IS NOT NULL").distinct()
    people = stored(people.select(F.monotonically_increasing_id().alias("id"), F.col("Username").alias("username")), "people")
    links = (
        mentions.where("author <> mentioned")
        .join(people.toDF("a", "author"), "author")
        .join(people.toDF("b", "mentioned"), "mentioned")
        .select("a", "b")
    )
    passed = links.groupBy("a").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("share"))
    links = stored(links.join(passed, "a"), "links")

    # Users whom nobody mentions keep the score 1, so only mentioned ones are stored.
    scores, settled, turn = stored(links.groupBy("b").agg(F.lit(1.0).alias("score")), "scores_0"), False, 0
    while not settled:
        new, turn = scores, turn + 1
        for _ in range(STEPS):
            before = new
            given = links.join(before.toDF("a", "score"), "a", "left")
            new = given.groupBy("b").agg((1 + F.sum(F.col("share") * F.coalesce("score", F.lit(1.0)))).alias("score"))
        new = stored(new, f"scores_{turn}")
        change = F.max((F.col("new") - F.col("old")) / F.col("new"))
        most = new.toDF("b", "new").join(scores.toDF("b", "old"), "b").agg(change).scalar()
        settled = spark.range(1).select(F.coalesce(most, F.lit(0.0)) <= SETTLED).first()[0]
        scores = new

    counts = links.groupBy("b").agg(F.count(F.lit(1)).alias("mentioned_by"))
    found = people.join(counts.join(scores, "b").withColumnRenamed("b", "id"), "id", "left").select(
        "username", F.coalesce("mentioned_by", F.lit(0)).alias("mentioned_by"), F.coalesce("score", F.lit(1.0)).alias("score")
    )
    return found.withColumn("score", F.col("score") / found.agg(F.sum("score")).scalar())
