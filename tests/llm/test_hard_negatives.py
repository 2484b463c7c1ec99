"""Hard negatives against a comparison of all pairs in whole numbers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from caskcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, id string, row string"


def by_brute_force(rows, is_anchor, positives=5, negatives=10):
    usable = sorted((r[0], r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
                    if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[1]))
    out = []
    for anchor, label, vector in usable:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, own, other in usable if i != anchor)
            for best, positive, _ in [s for s in scored if s[2] == label][:positives]:
                fitting = [s for s in scored if s[2] != label and 30 * -best <= 100 * -s[0] <= 90 * -best][:negatives]
                out += [(anchor, positive, n + 1, i, -best, -score) for n, (score, i, _) in enumerate(fitting)]
    return out


def made_up_rows(seed, n, dim, size=1.0):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, dim)) * size
    vectors[n // 2:] = vectors[:n - n // 2]  # copies, so that scores tie
    return [(i, v.tolist(), int(rng.integers(0, 3)), "x", "y") for i, v in enumerate(vectors)]


@pytest.mark.parametrize(("dim", "size"), [(3, 1.0), (64, 0.2), (5, 1e6)])
def test_equals_a_comparison_of_all_pairs(spark, dim, size):
    rows = made_up_rows(dim, 120, dim, size)
    odd = [(900, None, 1, "", ""), (1000, [None] * dim, 1, "", ""), (1100, [math.nan] * dim, 1, "", ""), (1200, [math.inf] + [0.0] * (dim - 1), 2, "", ""),
           (1300, [1.0] * dim, None, "", ""), (None, [1.0] * dim, 1, "", ""), (1400, [0.0] * dim, 1, "", "")]
    found = hn.mine(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 10 = 0", shard_rows=50, block_rows=5)
    assert sorted(map(tuple, found.collect())) == sorted(by_brute_force(rows + odd, lambda i: i % 10 == 0))


def test_repeated_rows_count_once_and_odd_lengths_not_at_all(spark):
    rows = made_up_rows(7, 40, 4)
    more = [*rows, *rows[:20], (500, [1.0], 1, "", ""), (510, [], 1, "", ""), (520, [1e200] * 4, 1, "", "")]
    once, twice = (sorted(map(tuple, hn.mine(spark.createDataFrame(r, SCHEMA), "vec_id % 10 = 0").collect())) for r in (rows, more))
    assert once and once == twice


def test_empty_table(spark):
    assert hn.mine(spark.createDataFrame([], SCHEMA), "vec_id = 0").count() == 0


@pytest.mark.parametrize("width", [1, 64, 1500])
def test_products_are_exact(width):
    rng = np.random.default_rng(width)
    rows, vectors = (rng.integers(-30_000_000, 30_000_000, (20, width)) for _ in range(2))
    primes = hn.choose_primes(width, int(max((rows ** 2).sum(axis=1).max(), (vectors ** 2).sum(axis=1).max())))
    assert len(primes) > 2
    assert (hn.ExactProducts(rows, primes)(vectors) == vectors @ rows.T).all()
