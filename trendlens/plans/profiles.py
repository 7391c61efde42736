"""Batch profiling jobs over the posts table: shape, statistics, nulls, distributions.

Jobs that say "cleaned posts" first drop rows whose Datetime does not parse and
then keep the first remaining row of each post id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions import POST_COUNTERS
from trendlens.operators import cleaning, profiling, trends
from trendlens.operators.rankings import select_where
from trendlens.plans.sql_parts import (
    CLEAN_POSTS,
    DATETIME_REGEX,
    PARSED_DATETIME_UTC,
    POST_COLUMNS_SQL,
    POST_TIME_UTC,
    hour_end,
)
from trendlens.session import run_dir, use_utc
from trendlens.sources.sinks import read_csv_table, write_csv, write_table
from trendlens.sources.tables import POST_COLUMNS, POST_SCHEMA, read_table


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "posts")


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_posts(_posts(spark, folder))


def post_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (repeats included) and columns of the posts table."""
    return profiling.table_shape(_posts(spark, folder))


POST_TABLE_SHAPE_SQL = f'SELECT count(*) AS "rows", CAST({len(POST_COLUMNS)} AS INTEGER) AS "columns" FROM posts'


def describe_post_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each counter."""
    return profiling.describe_numeric(_posts(spark, folder), POST_COUNTERS)


DESCRIBE_POST_COUNTERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS metric, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM posts"
    for c in POST_COUNTERS
)


def approx_counter_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact counts and approximate quartiles of each counter, for very large inputs."""
    return profiling.approx_quartiles(_posts(spark, folder), POST_COUNTERS)


def counter_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of each counter."""
    return profiling.box_stats(_posts(spark, folder), POST_COUNTERS)


COUNTER_BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS metric, q25, q50, q75,
  least(min(CASE WHEN v >= q25 - 1.5 * (q75 - q25) THEN v END), q25) AS lower_whisker,
  greatest(max(CASE WHEN v <= q75 + 1.5 * (q75 - q25) THEN v END), q75) AS upper_whisker,
  count(*) FILTER (WHERE v < q25 - 1.5 * (q75 - q25) OR v > q75 + 1.5 * (q75 - q25)) AS outliers
FROM (SELECT CAST({c} AS DOUBLE) AS v FROM posts),
  (SELECT quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75 FROM posts)
GROUP BY q25, q50, q75"""
    for c in POST_COUNTERS
)


def profile_post_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null count and exact distinct count of every posts column."""
    return profiling.profile_columns(_posts(spark, folder))


PROFILE_POST_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f'count(*) - count("{f.name}") AS null_count, count(DISTINCT "{f.name}") AS distinct_count FROM posts'
    for f in POST_SCHEMA.fields
)


def approx_profile_post_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Type, exact null count and sketch-estimated distinct count of every posts column."""
    return profiling.approx_profile_columns(_posts(spark, folder))


def missing_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every posts column over the cleaned posts.

    Values become flags before repeats are dropped, so no text is shuffled.
    """
    valid = cleaning.drop_invalid_datetimes(_posts(spark, folder))
    flags = [F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in POST_COLUMNS]
    first = cleaning.dedupe_first(valid.select(F.col("Tweet_Id").alias("_id"), F.col("row_seq").alias("_at"), *flags), "_id", "_at")
    return profiling.missing_counts(first.select(*POST_COLUMNS))


MISSING_VALUE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) - count(\"{c}\") AS missing FROM {CLEAN_POSTS}"
    for c in POST_COLUMNS
)


def language_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned posts per non-null language."""
    return cleaning.language_distribution(_clean(spark, folder))


LANGUAGE_DISTRIBUTION_SQL = (
    f"SELECT Language, count(*) AS count FROM {CLEAN_POSTS} WHERE Language IS NOT NULL GROUP BY Language"
)


def posts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned posts per UTC calendar day."""
    return cleaning.posts_per_day(_clean(spark, folder))


POSTS_PER_DAY_SQL = f"SELECT CAST(post_time AS DATE) AS day, count(*) AS count FROM {CLEAN_POSTS} GROUP BY 1"


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of each post id in ingest order, all columns unchanged."""
    return cleaning.dedupe_first(_posts(spark, folder))


DEDUPE_POSTS_SQL = (
    f"SELECT {POST_COLUMNS_SQL} FROM posts "
    "QUALIFY row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1"
)


def post_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed post times in 24 equal-width bins from the earliest to the latest."""
    return profiling.time_histogram(_posts(spark, folder), "Datetime", 24)


POST_TIME_HISTOGRAM_SQL = f"""
WITH x AS (SELECT epoch_us({PARSED_DATETIME_UTC}) AS x FROM posts WHERE {PARSED_DATETIME_UTC} IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi FROM x),
c AS (SELECT CAST(CASE WHEN hi = lo THEN 0 ELSE least((x - lo) * 24 // (hi - lo), 23) END AS INTEGER) AS bin,
        count(*) AS n FROM x, b GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, coalesce(c.n, 0) AS count,
  make_timestamp(b.lo) AS range_start, make_timestamp(b.hi) AS range_end
FROM b, range(24) g(bin) LEFT JOIN c ON c.bin = g.bin
"""


def approx_distinct_users_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and sketch-estimated distinct authors per UTC hour of post time."""
    return profiling.approx_distinct_per_window(trends.with_post_time(_posts(spark, folder)))


# Exact form of the hourly distinct authors, for checking the estimate's error.
EXACT_DISTINCT_USERS_PER_HOUR_SQL = f"""
SELECT {hour_end('ts')} AS window_end, count(*) AS "rows", count(DISTINCT Username) AS approx_users
FROM (SELECT Username, {POST_TIME_UTC} AS ts FROM posts) WHERE ts IS NOT NULL GROUP BY 1
"""


def post_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Drop posts whose Datetime does not parse (offset optional), keep each id's first row, write the table."""
    use_utc(spark)
    out = f"{run_dir(spark, 'post_cleaning_job')}/clean"
    write_table(cleaning.clean_posts(read_table(spark, folder, "posts"), require_offset=False), out)
    return spark.read.parquet(out)


POST_CLEANING_JOB_SQL = f"""
SELECT * EXCLUDE (t) REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
  make_timestamp(epoch_us(t)) AS post_time FROM (
  SELECT *, CASE
    WHEN regexp_full_match(Datetime, '{DATETIME_REGEX}') THEN try_strptime(Datetime, '%Y-%m-%d %H:%M:%S%z')
    WHEN regexp_full_match(Datetime, '{DATETIME_REGEX[:-len("[+-][0-9]{2}:[0-9]{2}")]}')
      THEN try_strptime(Datetime || '+00:00', '%Y-%m-%d %H:%M:%S%z') END AS t
  FROM posts)
WHERE t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Tweet_Id ORDER BY row_seq) = 1
"""

# Author looked up by the lookup job, and how many of their first posts it returns.
LOOKUP_USER = "daily_pulse_wire"
LOOKUP_LIMIT = 5


def user_post_lookup(posts: DataFrame, name: str = LOOKUP_USER, limit: int = LOOKUP_LIMIT) -> DataFrame:
    """The first ``limit`` posts of one author in ingest order (exact, case-sensitive match)."""
    return select_where(posts, F.col("Username") == F.lit(name), limit)


def user_post_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one author's first five posts as headed CSV and return the CSV read back."""
    use_utc(spark)
    out = f"{run_dir(spark, 'user_post_lookup_job')}/csv"
    write_csv(user_post_lookup(read_table(spark, folder, "posts")).coalesce(1), out)
    return read_csv_table(spark, out, POST_SCHEMA)


USER_POST_LOOKUP_JOB_SQL = (
    f"SELECT {POST_COLUMNS_SQL} FROM posts WHERE Username = '{LOOKUP_USER}' ORDER BY row_seq LIMIT {LOOKUP_LIMIT}"
)
