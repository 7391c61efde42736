"""Physical plans: no Python in the hot path, pushed-down filters, bounded top-k."""

from __future__ import annotations

from tests.conftest import data_dir
from trendlens.plans import costs, posts, profiles


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_in_the_jvm(spark):
    plan = _plan(posts.trending_users_per_hour(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_k_is_take_ordered(spark):
    plan = _plan(posts.most_active_users(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_per_hour_ranking_limits_before_shuffle(spark):
    df = posts.trending_users_per_hour(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in optimized


def test_cost_date_range_reaches_the_scan(spark):
    plan = _plan(costs.monthly_cost_by_region_job(spark, data_dir("sf0.001")))
    assert "PushedFilters" in plan and "usage_date" in plan.split("PushedFilters")[1][:400]


def test_projection_is_pruned(spark):
    plan = _plan(posts.most_active_users(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<Username:string>" in plan


def test_dedupe_does_not_sort_whole_groups(spark):
    plan = _plan(profiles.dedupe_posts(spark, data_dir("sf0.001")))
    assert "Window" not in plan


def test_sketches_merge_in_two_levels(spark):
    plan = _plan(profiles.approx_profile_post_columns(spark, data_dir("sf0.001")))
    assert plan.count("ObjectHashAggregate") >= 3 and "SinglePartition" in plan and "hashpartitioning(_g" in plan


def test_exact_quartiles_avoid_value_maps(spark):
    plan = _plan(profiles.describe_post_counters(spark, data_dir("sf0.001")))
    assert "percentile(" not in plan


def test_column_profile_shuffles_no_text(spark):
    plan = _plan(profiles.profile_post_columns(spark, data_dir("sf0.001")))
    assert "hashpartitioning(column_name" in plan and "high" in plan and "hashpartitioning(column_name#, value" not in plan
    keys = [line for line in plan.splitlines() if "HashAggregate(keys=[column_name" in line]
    assert keys and not any("value#" in line or "Text#" in line for line in keys)
