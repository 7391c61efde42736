"""Cleaning: drop unparseable post times and keep the first copy of each post."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import parse_datetime


def drop_invalid_datetimes(posts: DataFrame, require_offset: bool = True, name: str = "post_time") -> DataFrame:
    """Keep rows whose Datetime parses, adding the parsed UTC time as ``name``."""
    parsed = posts.withColumn(name, parse_datetime("Datetime", require_offset=require_offset))
    return parsed.where(F.col(name).isNotNull())


def dedupe_first(df: DataFrame, key: str = "Tweet_Id", order: str = "row_seq") -> DataFrame:
    """Keep the row with the smallest ``order`` for each ``key``; null keys form one group.

    ``order`` must be unique within a key (``row_seq`` is unique overall). The
    first position of each key comes from a hash aggregation that shrinks even
    a key holding a third of all rows to one row per map task; the rows are
    then picked by a semi join on (key, position). Hashing on both columns
    spreads the copies of a hot key over all tasks, so no task receives a
    whole group.
    """
    firsts = df.groupBy(F.col(key).alias("_k")).agg(F.min(order).alias("_o"))
    cond = df[key].eqNullSafe(firsts["_k"]) & (df[order] == firsts["_o"])
    return df.join(firsts, cond, "left_semi")


def clean_posts(posts: DataFrame, require_offset: bool = True) -> DataFrame:
    """Posts whose Datetime parses, first remaining row per Tweet_Id, with ``post_time`` added."""
    return dedupe_first(drop_invalid_datetimes(posts, require_offset=require_offset))


def posts_per_day(clean: DataFrame, ts: str = "post_time") -> DataFrame:
    """(day, count) per UTC calendar day of the post time; empty days are absent."""
    return clean.groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("count"))


def language_distribution(clean: DataFrame) -> DataFrame:
    """(Language, count) over non-null languages."""
    return (
        clean.where(F.col("Language").isNotNull())
        .groupBy("Language")
        .agg(F.count(F.lit(1)).alias("count"))
    )
