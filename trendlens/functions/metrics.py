"""Column expressions over post counters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four reaction counters of a post, and every numeric counter of a post.
REACTION_COUNTERS = ["ReplyCount", "RetweetCount", "LikeCount", "QuoteCount"]
POST_COUNTERS = ["ReplyCount", "RetweetCount", "LikeCount", "QuoteCount", "hastag_counts"]


def reactions(counters=None) -> Column:
    """Replies + retweets + likes + quotes in 64 bits; null if any counter is null."""
    cols = [F.col(c).cast("bigint") for c in (counters or REACTION_COUNTERS)]
    return reduce(lambda a, b: a + b, cols)
