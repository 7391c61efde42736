"""Nearest vectors and hard negatives against all products computed plainly."""

import math

import numpy as np
import pytest

from trendlens.llm import hard_negatives, inner_product_search, vector_blocks

SCHEMA = "vec_id long, embedding array<float>, label int, score string"
ASKED = "vec_id % 10 = 0"


def odd_vectors():
    """Vectors of very different lengths, many equal ones, and rows that take no part."""
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) * rng.choice([0.1, 1, 3])).astype("f4").tolist(), int(i % 4)) for i in range(300)]
    rows += [(300 + i, [0.5, 0.5, 0.5, -0.5, 0.25, 1.0], 1 + i % 2) for i in range(120)]
    rows += [(500, None, 1), (510, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (520, [math.nan] * 6, 2), (530, [math.inf] + [0.0] * 5, 2)]
    return rows + [(None, [1.0] * 6, 1), (540, [1.0, 2.0], 3), (550, [], 3), (560, [0.3] * 6, None), (7, rows[7][1], rows[7][2])]


def plain_vectors(rows):
    out = {}
    for i, v, label in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            out[i] = ([math.floor(256 * float(x)) for x in v] + [0] * (6 - len(v)), label)
    return out


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.mark.parametrize("block,group", [(64, 16), (5000, 5000)])
def test_search_matches_all_products(spark, block, group):
    rows = odd_vectors()
    vectors = vector_blocks.whole_numbers(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))
    got = sorted(tuple(r) for r in inner_product_search.search(vectors, ASKED, 5, block, group).collect())
    plain, want = plain_vectors(rows), []
    for q in [i for i in plain if i % 10 == 0]:
        best = sorted((-product(plain[q][0], v), i) for i, (v, _) in plain.items() if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


@pytest.mark.parametrize("block,group", [(64, 16), (5000, 5000)])
def test_hard_negatives_match_all_products(spark, block, group):
    rows = odd_vectors()
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    vectors = vector_blocks.whole_numbers(table, keep=("label",))
    got = sorted(tuple(r) for r in hard_negatives.mine(vectors, ASKED, block=block, group=group).collect())
    plain, want = {i: v for i, v in plain_vectors(rows).items() if v[1] is not None}, []
    for q in [i for i in plain if i % 10 == 0]:
        scores = sorted((-product(plain[q][0], v), i) for i, (v, _) in plain.items() if i != q)
        for best, p in [x for x in scores if plain[x[1]][1] == plain[q][1]][:5]:
            fits = [(-s, i) for s, i in scores if plain[i][1] != plain[q][1] and 50 * -best <= 100 * -s <= 95 * -best][:3]
            want += [(q, p, rank, i, -best, s) for rank, (s, i) in enumerate(fits, 1)]
    assert got == sorted(want) and len(want) > 50


def test_packed_products_of_any_size():
    rng = np.random.default_rng(0)
    for most in (1, 200, 10**5, 10**8):
        a, b = rng.integers(-most, most + 1, (9, 7)), rng.integers(-most, most + 1, (23, 7))
        assert (hard_negatives.packed_products(a, b) == a @ b.T).all()
    assert hard_negatives.packed_products(np.zeros((2, 3), int), np.zeros((0, 3), int)).shape == (2, 0)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert inner_product_search.nearest(empty, ASKED).count() == 0
    assert hard_negatives.hard_negatives(empty, ASKED).count() == 0
