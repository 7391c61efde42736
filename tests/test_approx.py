"""Approximate profiles stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import duck
from trendlens.functions import POST_COUNTERS
from trendlens.plans import profiles


def _within(approx: int, exact: int) -> bool:
    return approx == exact if exact < 100 else abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_profile_columns(spark, folder):
    where = data_dir(folder)
    exact = {r.column_name: r for r in profiles.profile_post_columns(spark, where).collect()}
    for r in profiles.approx_profile_post_columns(spark, where).collect():
        e = exact[r.column_name]
        assert (r.data_type, r.null_count) == (e.data_type, e.null_count)
        assert _within(r.approx_distinct, e.distinct_count), r.column_name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_users_per_hour(spark, folder):
    where = data_dir(folder)
    _, rows = duck(where, profiles.EXACT_DISTINCT_USERS_PER_HOUR_SQL)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = profiles.approx_distinct_users_per_hour(spark, where).collect()
    assert len(got) == len(exact)
    for r in got:
        n, users = exact[r.window_end]
        assert r.rows == n and _within(r.approx_users, users)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, folder):
    where = data_dir(folder)
    for r in profiles.approx_counter_quartiles(spark, where).collect():
        _, rows = duck(where, f"SELECT {r.metric} FROM posts WHERE {r.metric} IS NOT NULL ORDER BY 1")
        values = [v for (v,) in rows]
        n = len(values)
        assert r["count"] == n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert q in values
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.metric, p)
    assert len(POST_COUNTERS) == 5
