"""The nearest profiles against a comparison of all pairs, with blocks far smaller than in use."""

from __future__ import annotations

import random

import pytest

from tickerlens.operators.neighbours import nearest_profiles


def all_pairs(rows, k):
    found = set()
    for ticker, profile in rows:
        others = sorted((max(abs(a - b) for a, b in zip(profile, p)), t) for t, p in rows if t != ticker)
        found |= {(ticker, rank, t, d) for rank, (d, t) in enumerate(others[:k], 1)}
    return found


@pytest.mark.parametrize("block_rows", [20, 1000])
def test_nearest_profiles_equal_a_comparison_of_all_pairs(spark, block_rows):
    rng = random.Random(8)
    rows = [(f"FLAT{i}", [0.0] * 12) for i in range(70)]  # a crowd larger than a small block
    for i in range(150):
        centre = 10.0 * (i % 5)
        rows.append((f"T{i}", [centre + rng.gauss(0, 2) for _ in range(12)]))
    rows += [("FAR", [1e6] * 12), ("é", [0.0] * 12), ("a", [-3.0] * 12)]
    profiles = spark.createDataFrame(rows, "ticker string, profile array<double>")
    found = nearest_profiles(profiles, 4, block_rows).collect()
    assert len(found) == 4 * len(rows)
    assert {tuple(row) for row in found} == all_pairs(rows, 4)


def test_few_or_no_profiles(spark):
    rows = [("A", [1.0] * 12), ("B", [2.0] * 12), ("C", [4.0] * 12)]
    profiles = spark.createDataFrame(rows, "ticker string, profile array<double>")
    assert {tuple(row) for row in nearest_profiles(profiles).collect()} == all_pairs(rows, 10)
    assert nearest_profiles(profiles.where("ticker = 'A'")).count() == 0
    assert nearest_profiles(profiles.limit(0)).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        nearest_profiles(profiles, 0)
