"""Shared fragments of the DuckDB expected-result SQL that tests compare the jobs with.

The fragments restate the post rules in DuckDB's dialect: the post time, the
reaction total, the tag split and the hourly window end. Times are turned into
plain UTC timestamps through epoch microseconds, independent of the session zone.
"""

# Post time text with an offset, as a DuckDB regular expression.
DATETIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"

PARSED_DATETIME = (
    f"(CASE WHEN regexp_full_match(Datetime, '{DATETIME_REGEX}') "
    "THEN try_strptime(Datetime, '%Y-%m-%d %H:%M:%S%z') END)"
)
PARSED_DATETIME_UTC = f"make_timestamp(epoch_us({PARSED_DATETIME}))"
POST_TIME_UTC = f"make_timestamp(epoch_us(coalesce(event_time, {PARSED_DATETIME})))"
EVENT_TIME_UTC = "make_timestamp(epoch_us(event_time))"

REACTIONS = "(CAST(ReplyCount AS BIGINT) + RetweetCount + LikeCount + QuoteCount)"

# Tag list split: lower-case, delete [ ] # ' ", split on commas.
RAW_TAGS = "string_split(translate(lower(hashtag), '[]#''\"', ''), ',')"

# The Unicode White_Space characters by code point.
WHITE_SPACE = " || ".join(
    f"chr({cp})"
    for cp in [9, 10, 11, 12, 13, 32, 133, 160, 5760]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
TRIMMED_TAGS = f"list_transform({RAW_TAGS}, lambda x: trim(x, {WHITE_SPACE}))"
CLEAN_TAGS = f"list_filter({TRIMMED_TAGS}, lambda x: x <> '')"


def hour_end(ts: str) -> str:
    """End of the UTC hour window holding ``ts`` (a plain timestamp)."""
    return f"make_timestamp((epoch_us({ts}) // 3600000000 + 1) * 3600000000)"


# Posts columns in stored order, with event_time as a plain UTC timestamp.
POST_COLUMNS_SQL = "* REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)"

# Cleaned posts: Datetime parses (offset required), first row per Tweet_Id.
CLEAN_POSTS = (
    f"(SELECT *, {PARSED_DATETIME_UTC} AS post_time FROM posts "
    f"WHERE {PARSED_DATETIME} IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1)"
)
