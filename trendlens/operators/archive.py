"""Archive rows: posts enriched with a lower-cased tag list, a reaction total and time parts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions import lower_hashtags, parse_datetime, reactions
from trendlens.sources.tables import POST_FIELDS

# Archive columns: the post columns Datetime..hastag_counts with hashtag_lower in place of
# hashtag, then the reaction total.
ARCHIVE_COLUMNS = [
    "hashtag_lower" if name == "hashtag" else name for name, _ in POST_FIELDS if name != "event_time"
] + ["ReactionCounts"]


# Time parts an archive can be partitioned by, from the parsed Datetime (UTC).
TIME_PARTS = {
    "dt": lambda t: F.to_date(t),
    "hr": lambda t: F.hour(t),
    "hour": lambda t: F.hour(t),
    "minute": lambda t: F.minute(t),
    "second": lambda t: F.second(t),
}


def enrich_for_archive(posts: DataFrame, parts=("dt", "hr")) -> DataFrame:
    """Archive rows plus time parts of the parsed Datetime: by default ``dt`` (UTC date) and ``hr`` (UTC hour).

    ``parts`` may name others of TIME_PARTS, such as ``hour``, ``minute`` and ``second`` for a folder a second.
    The parts are null when Datetime does not parse; text fields are copied unchanged.
    """
    parsed = parse_datetime("Datetime")
    cols = []
    for name in ARCHIVE_COLUMNS:
        if name == "hashtag_lower":
            cols.append(lower_hashtags("hashtag").alias(name))
        elif name == "ReactionCounts":
            cols.append(reactions().alias(name))
        else:
            cols.append(F.col(name))
    return posts.select(*cols, *[TIME_PARTS[p](parsed).alias(p) for p in parts])
