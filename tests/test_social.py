"""Influence by mentions, compared with a dense solution of its equation."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest

from tests.conftest import data_dir
from trendlens.operators.social import mention_influence
from trendlens.plans import social


def solved(rows) -> dict[str, tuple[int, float]]:
    """mentioned_by and score of every user of (author, printed mentions) rows."""
    links = {(a, b) for a, text in rows for b in re.findall(r"(?s)username='(.*?)',", text or "") if b}
    users = sorted({a for a, _ in rows} | {b for _, b in links})
    at = {u: i for i, u in enumerate(users)}
    given = np.zeros((len(users), len(users)))
    for a, b in links:
        if a != b:
            given[at[b], at[a]] = 1
    out = given.sum(axis=0)
    passed = np.where(out > 0, given / np.maximum(out, 1), 1 / len(users))
    scores = np.linalg.solve(np.eye(len(users)) - 0.85 * passed, np.full(len(users), 0.15 / len(users)))
    return {u: (int(given[i].sum()), scores[i]) for u, i in at.items()}


def check(got, rows):
    expected = solved(rows)
    assert sorted(r.username for r in got) == sorted(expected)
    for r in got:
        assert r.mentioned_by == expected[r.username][0]
        assert r.score == pytest.approx(expected[r.username][1], rel=1e-3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_influence_solves_its_equation(spark, folder):
    where = data_dir(folder)
    check(social.mention_influence_job(spark, where).collect(), duckdb.sql(f"SELECT Username, MentionedUsers FROM '{where}/posts.parquet'").fetchall())


def test_influence_in_circles_and_without_mentions(spark):
    def mention(*names):
        return "[" + ", ".join(f"User(username='{n}', id=1)" for n in names) + "]"

    # Made-up users: a circle that keeps its influence, a self-mention, a repeat and an empty name.
    rows = [("a", mention("b")), ("b", mention("a", "a")), ("c", mention("c", "a")), ("d", None), ("e", mention("")), ("f", mention("a", "g"))]
    schema = "Username string, MentionedUsers string"
    check(mention_influence(spark.createDataFrame(rows, schema)).collect(), rows)
    check(mention_influence(spark.createDataFrame([("x", None), ("y", "[]")], schema)).collect(), [("x", None), ("y", "[]")])
    assert mention_influence(spark.createDataFrame([], schema)).collect() == []
