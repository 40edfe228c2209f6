"""The blocked running maximum against a brute force."""

import random

import pytest

from roadlens.operators.prefix import prior_max


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_prior_max_matches_brute_force(spark, block_size):
    rng = random.Random(5)
    rows = []
    # Group 0 holds most rows; order keys repeat and values may be null.
    for i in range(400):
        group = 0 if i % 4 else rng.randint(1, 5)
        value = None if rng.random() < 0.1 else rng.randint(-50, 50)
        rows.append((i, group, rng.randint(0, 120), value))
    df = spark.createDataFrame(rows, "id int, g int, o long, v int")
    got = {r.id: r.prior for r in prior_max(df, "g", "o", "v", block_size=block_size).collect()}
    for i, g, o, _ in rows:
        earlier = [v for _, g2, o2, v in rows if g2 == g and o2 < o and v is not None]
        assert got[i] == (max(earlier) if earlier else None), (i, g, o)
