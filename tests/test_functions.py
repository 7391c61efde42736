"""Edge cases of the column functions and small operators, on rows built here."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlens.functions import (
    UNICODE_WHITE_SPACE,
    clean_hashtags,
    first_mention,
    parse_datetime,
    reactions,
    strip_tag,
    timestamp_text,
)
from trendlens.operators import cleaning, profiling, rankings, trends


def one(spark, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl)


def test_clean_hashtags_raw_and_trimmed(spark):
    df = spark.createDataFrame([("['#AI', '#Spark']",), ("[]",), ("",), (None,)], "h string")
    got = df.select(
        clean_hashtags("h").alias("raw"), clean_hashtags("h", trim=True, drop_empty=True).alias("clean")
    ).collect()
    assert [list(r.raw) for r in got] == [["ai", " spark"], [""], [""], []]
    assert [list(r.clean) for r in got] == [["ai", "spark"], [], [], []]


def test_clean_hashtags_keeps_repeats_and_case_folds(spark):
    got = one(spark, "['#a', '#A', \"#b\"]").select(clean_hashtags("s", trim=True).alias("t")).first().t
    assert list(got) == ["a", "a", "b"]


def test_strip_tag_unicode_white_space(spark):
    got = one(spark, "\t　a  ").select(strip_tag("s").alias("t")).first().t
    assert got == "a"


def test_strip_tag_matches_python_strip():
    assert all(ch.isspace() for ch in UNICODE_WHITE_SPACE)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" \t　 ab#'[],\"", max_size=8), max_size=4))
def test_clean_hashtags_matches_python(spark, pieces):
    # Made-up tag lists for the test, mixing the characters the cleaner deletes with white space.
    text = ",".join(pieces)
    got = one(spark, text).select(clean_hashtags("s", trim=True).alias("t")).first().t
    expected = ["".join(c for c in p if c not in "[]#'\"").strip(UNICODE_WHITE_SPACE) for p in text.lower().split(",")]
    assert list(got) == expected


def test_first_mention(spark):
    rows = [
        ("[U(username='a', id=1), U(username='b', id=2)]",),
        (None,),
        ("no marker here",),
        ("[U(username='', id=1)]",),
        ("[U(username='open",),
        ("[U(username='Mixed_Case', id=1)]",),
    ]
    got = [r.m for r in spark.createDataFrame(rows, "s string").select(first_mention("s").alias("m")).collect()]
    assert got == ["a", None, None, None, None, "Mixed_Case"]


def test_parse_datetime(spark):
    rows = [
        ("2023-01-22 13:44:34+02:00",),
        ("junk",),
        ("",),
        (None,),
        ("2024-02-30 10:00:00+00:00",),
        ("2024-03-01 10:00:00",),
        ("03/05/2024 10:00",),
        ("2024-03-01 10:00:00-05:30",),
    ]
    got = [r.t for r in spark.createDataFrame(rows, "s string").select(parse_datetime("s").alias("t")).collect()]
    assert got[0] == dt.datetime(2023, 1, 22, 11, 44, 34)
    assert got[1:7] == [None] * 6
    assert got[7] == dt.datetime(2024, 3, 1, 15, 30, 0)
    lenient = one(spark, "2024-03-01 10:00:00").select(parse_datetime("s", require_offset=False).alias("t")).first().t
    assert lenient == dt.datetime(2024, 3, 1, 10, 0, 0)


def test_timestamp_text(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 1, 0, 0),), (dt.datetime(2024, 1, 1, 1, 0, 0, 120000),)], "t timestamp")
    got = [r.s for r in df.select(timestamp_text("t").alias("s")).collect()]
    assert got == ["2024-01-01 01:00:00", "2024-01-01 01:00:00.120000"]


def test_reactions_null_and_overflow(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, None), (2147483647, 1, 0, 0)], "ReplyCount int, RetweetCount int, LikeCount int, QuoteCount int"
    )
    assert [r.r for r in df.select(reactions().alias("r")).collect()] == [None, 2147483648]


def _posts(spark, rows):
    # Post rows made up for the tests below.
    ddl = (
        "row_seq bigint, Username string, Tweet_Id string, ReplyCount int, RetweetCount int, LikeCount int, "
        "QuoteCount int, event_time timestamp, Datetime string, hashtag string, Text string"
    )
    return spark.createDataFrame(rows, ddl)


def test_window_end_at_exact_hour(spark):
    t = dt.datetime(2024, 1, 1, 1, 0, 0)
    df = _posts(spark, [(0, "u", "1", 1, 0, 0, 0, t, None, None, None)])
    got = trends.user_reactions_per_window(trends.with_post_time(df)).first()
    assert got.window_end == dt.datetime(2024, 1, 1, 2, 0, 0)


def test_trending_users_ties_by_name(spark):
    t = dt.datetime(2024, 1, 1, 1, 30)
    rows = [(i, name, str(i), 1, 1, 1, 1, t, None, None, None) for i, name in enumerate(["d", "c", "b", "a"])]
    hourly = trends.user_reactions_per_window(trends.with_post_time(_posts(spark, rows)))
    got = trends.trending_users(hourly, k=3).orderBy("rank").collect()
    assert [(r.Username, r.rank) for r in got] == [("a", 1), ("b", 2), ("c", 3)]


def test_trending_users_nulls_last_and_all_null_sum(spark):
    t = dt.datetime(2024, 1, 1, 1, 30)
    rows = [
        (0, "x", "0", None, 1, 1, 1, t, None, None, None),
        (1, "y", "1", 0, 0, 0, 0, t, None, None, None),
    ]
    hourly = trends.user_reactions_per_window(trends.with_post_time(_posts(spark, rows)))
    got = trends.trending_users(hourly, k=3).orderBy("rank").collect()
    assert [(r.Username, r.TotalReactions) for r in got] == [("y", 0), ("x", None)]


def test_post_time_falls_back_to_datetime(spark):
    rows = [
        (0, "u", "0", 0, 0, 0, 0, None, "2024-01-01 05:10:00+02:00", None, None),
        (1, "u", "1", 0, 0, 0, 0, None, "junk", None, None),
    ]
    hourly = trends.user_reactions_per_window(trends.with_post_time(_posts(spark, rows))).collect()
    assert [(r.window_end, r.TotalReactions) for r in hourly] == [(dt.datetime(2024, 1, 1, 4, 0), 0)]


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    got = profiling.describe_numeric(df, ["x"]).first()
    assert (got["count"], got.q25, got.q50, got.q75) == (4, 1.75, 2.5, 4.75)
    assert got.min == 1.0 and got.max == 10.0


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int")
    got = profiling.box_stats(df, ["x"]).first()
    assert (got.lower_whisker, got.upper_whisker, got.outliers) == (1.0, 4.75, 1)


def test_time_histogram_equal_bounds(spark):
    df = spark.createDataFrame([("2024-01-01 00:00:00+00:00",), ("2024-01-01 00:00:00+00:00",)], "Datetime string")
    got = profiling.time_histogram(df, "Datetime", 4).orderBy("bin").collect()
    assert [r["count"] for r in got] == [2, 0, 0, 0]


def test_time_histogram_max_in_last_bin(spark):
    df = spark.createDataFrame(
        [("2024-01-01 00:00:00+00:00",), ("2024-01-01 00:00:03+00:00",), ("2024-01-01 00:00:04+00:00",)], "Datetime string"
    )
    got = profiling.time_histogram(df, "Datetime", 4).orderBy("bin").collect()
    assert [r["count"] for r in got] == [1, 0, 0, 2]


def test_dedupe_keeps_first_even_with_higher_counters(spark):
    rows = [
        (5, "u", "1", 0, 0, 1, 0, None, "2024-01-01 00:00:00+00:00", None, None),
        (9, "u", "1", 0, 0, 99, 0, None, "2024-01-01 00:00:00+00:00", None, None),
        (7, "v", None, 0, 0, 0, 0, None, "x", None, None),
        (8, "v", None, 0, 0, 0, 0, None, "y", None, None),
    ]
    got = cleaning.dedupe_first(_posts(spark, rows)).orderBy("row_seq").collect()
    assert [(r.row_seq, r.LikeCount) for r in got] == [(5, 1), (7, 0)]


def test_clean_posts_skips_bad_first_copy(spark):
    rows = [
        (1, "u", "1", 0, 0, 0, 0, None, "not a date", None, None),
        (2, "u", "1", 0, 0, 0, 0, None, "2024-01-01 00:00:00+00:00", None, None),
    ]
    got = cleaning.clean_posts(_posts(spark, rows)).collect()
    assert [r.row_seq for r in got] == [2]


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), (None,)], "Language string")
    got = rankings.top_values(df, "Language", 2).orderBy("rank").collect()
    assert [(r.Language, r["count"], r.rank) for r in got] == [("a", 2, 1), ("b", 1, 2)]


def test_language_engagement_zero_when_all_null(spark):
    df = spark.createDataFrame(
        [("xx", None, None, None, None)], "Language string, ReplyCount int, RetweetCount int, LikeCount int, QuoteCount int"
    )
    got = rankings.language_engagement(df).first()
    assert (got.replies, got.total) == (0, 0)


def test_hashtag_counts_count_repeats(spark):
    t = dt.datetime(2024, 1, 1, 0, 30)
    rows = [(0, "u", "0", 0, 0, 0, 0, t, None, "['#a', '#A']", None)]
    hourly = trends.hashtag_counts_per_window(trends.with_post_time(_posts(spark, rows)), trim=True, drop_empty=True)
    assert [(r.hashtag, r.hashtag_counts) for r in hourly.collect()] == [("a", 2)]


def test_first_mention_top_skips_nulls(spark):
    df = spark.createDataFrame([("[U(username='a', id=1)]",), (None,), ("x",)], "MentionedUsers string")
    got = rankings.top_mentioned_users(df, 5).collect()
    assert [(r.mentioned_user, r["count"]) for r in got] == [("a", 1)]


def test_value_counts_of_null_only_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "Language string")
    assert rankings.value_counts(df, "Language").count() == 0


def test_missing_counts_empty_string_not_null(spark):
    df = spark.createDataFrame([("", None), (None, 1)], "a string, b int")
    got = {r.column_name: r.missing for r in profiling.missing_counts(df).collect()}
    assert got == {"a": 1, "b": 1}


def test_column_functions_stay_in_the_jvm(spark):
    df = one(spark, "['#a']").select(clean_hashtags("s", trim=True, drop_empty=True), first_mention("s"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_sql_functions_match_column_functions(spark):
    from trendlens.functions.sql import register_sql_functions

    register_sql_functions(spark)
    rows = [
        ("['#AI', ' #b', '']", "[U(username='a', id=1), U(username='b', id=2)]", "2023-01-22 13:44:34+02:00"),
        (None, None, "junk"),
        ("\t['#x']　", "x", None),
    ]
    spark.createDataFrame(rows, "h string, m string, d string").createOrReplaceTempView("fn_rows")
    by_sql = spark.sql(
        "SELECT clean_hashtags(h) AS a, clean_hashtags_trimmed(h) AS b, first_mention(m) AS c, "
        "parse_post_datetime(d) AS e, strip_tag(h) AS f FROM fn_rows"
    ).collect()
    by_df = spark.table("fn_rows").select(
        clean_hashtags("h").alias("a"),
        clean_hashtags("h", trim=True, drop_empty=True).alias("b"),
        first_mention("m").alias("c"),
        parse_datetime("d").alias("e"),
        strip_tag("h").alias("f"),
    ).collect()
    assert by_sql == by_df
    exploded = spark.sql("SELECT t.hashtag FROM fn_rows, LATERAL explode_hashtags(fn_rows.h) t").collect()
    expected = spark.table("fn_rows").select(F.explode(clean_hashtags("h")).alias("hashtag")).collect()
    assert sorted(r.hashtag for r in exploded) == sorted(r.hashtag for r in expected)
    total = spark.sql("SELECT reaction_total(2147483647, 1, 0, 0) AS r, timestamp_text(TIMESTAMP'2024-01-01 01:00:00') AS s").first()
    assert (total.r, total.s) == (2147483648, "2024-01-01 01:00:00")


def test_quartiles_agree_across_value_blocks(spark):
    from trendlens.operators.profiling import quartiles_from_distribution, value_distribution

    rows = [(v,) for v in [1, 2, 2, 3, 10, 17, 17, 40, 41, 99, 100, 250]]
    dist = value_distribution(spark.createDataFrame(rows, "x int"), ["x"])
    one = quartiles_from_distribution(dist).first()
    many = quartiles_from_distribution(dist, block=7).first()
    assert tuple(one) == tuple(many)
    assert (one.n, one.q25, one.q50, one.q75) == (12, 2.75, 17.0, 55.5)
