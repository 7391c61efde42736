"""The column functions registered as SQL functions, for queries written in SQL.

They are SQL user-defined functions: each body is a built-in expression that
Spark inlines into the calling plan, so SQL callers get the same JVM-side
evaluation as the DataFrame functions, with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from trendlens.functions.text import UNICODE_WHITE_SPACE


def _sql_text(s: str) -> str:
    """A Spark SQL string literal holding ``s``, with every character escaped as \\uXXXX."""
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in s) + "'"


_TAGS = "coalesce(split(translate(lower(h), '[]#''\"', ''), ',', -1), array())"
_WHITE = _sql_text(UNICODE_WHITE_SPACE)

SQL_FUNCTIONS = {
    "clean_hashtags": f"(h STRING) RETURNS ARRAY<STRING> RETURN {_TAGS}",
    "clean_hashtags_trimmed": (
        "(h STRING) RETURNS ARRAY<STRING> "
        f"RETURN filter(transform({_TAGS}, t -> btrim(t, {_WHITE})), t -> t <> '')"
    ),
    "strip_tag": f"(t STRING) RETURNS STRING RETURN btrim(t, {_WHITE})",
    "first_mention": (
        "(m STRING) RETURNS STRING RETURN nullif(regexp_extract(m, '(?s)username=''(.*?)'',', 1), '')"
    ),
    "parse_post_datetime": (
        "(d STRING) RETURNS TIMESTAMP RETURN try_to_timestamp(CASE WHEN d RLIKE "
        "'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}\\\\z' THEN d END, "
        "'yyyy-MM-dd HH:mm:ssXXX')"
    ),
    "reaction_total": (
        "(replies INT, retweets INT, likes INT, quotes INT) RETURNS BIGINT "
        "RETURN CAST(replies AS BIGINT) + retweets + likes + quotes"
    ),
    "timestamp_text": (
        "(ts TIMESTAMP) RETURNS STRING "
        "RETURN regexp_replace(date_format(ts, 'yyyy-MM-dd HH:mm:ss.SSSSSS'), '\\\\.000000$', '')"
    ),
    "explode_hashtags": f"(h STRING) RETURNS TABLE (hashtag STRING) RETURN SELECT explode({_TAGS})",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register every function above as a temporary SQL function; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)
