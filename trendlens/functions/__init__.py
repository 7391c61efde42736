"""Column expressions shared by batch and streaming jobs; all run inside the JVM."""

from trendlens.functions.metrics import POST_COUNTERS, REACTION_COUNTERS, reactions
from trendlens.functions.text import (
    HASHTAG_DELETED_CHARS,
    UNICODE_WHITE_SPACE,
    clean_hashtags,
    first_mention,
    lower_hashtags,
    strip_tag,
)
from trendlens.functions.time import (
    parse_datetime,
    post_time,
    strict_datetime,
    timestamp_text,
    to_millis_precision,
    window_end,
)

__all__ = [
    "POST_COUNTERS",
    "REACTION_COUNTERS",
    "HASHTAG_DELETED_CHARS",
    "UNICODE_WHITE_SPACE",
    "reactions",
    "clean_hashtags",
    "first_mention",
    "lower_hashtags",
    "strip_tag",
    "parse_datetime",
    "post_time",
    "strict_datetime",
    "timestamp_text",
    "to_millis_precision",
    "window_end",
]
