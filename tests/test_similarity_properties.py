"""The grid similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import itertools
import random

import pytest

from tickerlens.operators.similarity import (
    grid_candidates,
    monthly_matches,
    monthly_profiles,
    similarity_join,
    split_hot_cells,
    widest_months,
)


def brute_force(profiles, tolerance, inclusive, both_directions):
    out = set()
    for (a, pa), (b, pb) in itertools.product(profiles, repeat=2):
        if a == b or (not both_directions and a > b):
            continue
        diffs = [abs(x - y) for x, y in zip(pa, pb)]
        if all(d <= tolerance if inclusive else d < tolerance for d in diffs):
            out.add((a, b))
    return out


def random_profiles(seed, n, tolerance):
    """Invented profiles: values on cell edges, negatives, near-duplicates and one crowded cluster."""
    rng = random.Random(seed)
    profiles = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.3:
            values = [rng.randint(-6, 6) * tolerance for _ in range(12)]
        elif kind < 0.6:
            values = [rng.uniform(-0.3, 0.3) for _ in range(12)]
        else:
            values = [rng.uniform(-3, 3) for _ in range(12)]
        profiles.append((f"T{i:03d}", values))
    profiles.append(("DUPA", profiles[0][1]))
    return profiles


def to_df(spark, profiles, year=2017):
    return spark.createDataFrame(
        [(t, year, [float(x) for x in p]) for t, p in profiles], "ticker string, year int, profile array<double>"
    )


@pytest.mark.parametrize(
    "seed, tolerance, inclusive, both, capacity",
    [
        (1, 0.5, True, False, 2000),
        (2, 0.5, False, False, 2000),
        (3, 0.25, True, True, 2000),
        (4, 0.5, True, False, 3),
        (5, 1.0, True, True, 2),
    ],
)
def test_grid_join_equals_brute_force(spark, seed, tolerance, inclusive, both, capacity):
    profiles = random_profiles(seed, 60, tolerance)
    got = similarity_join(
        to_df(spark, profiles), tolerance, inclusive, both, group_cols=("year",), cell_capacity=capacity
    )
    pairs = [(r.ticker_a, r.ticker_b) for r in got.collect()]
    assert len(pairs) == len(set(pairs)), "a pair was emitted twice"
    assert set(pairs) == brute_force(profiles, tolerance, inclusive, both)


def test_larger_tolerance_never_loses_a_pair(spark):
    profiles = random_profiles(7, 50, 0.5)
    df = to_df(spark, profiles)
    small = {(r.ticker_a, r.ticker_b) for r in similarity_join(df, 0.4, group_cols=("year",)).collect()}
    large = {(r.ticker_a, r.ticker_b) for r in similarity_join(df, 0.6, group_cols=("year",)).collect()}
    assert small <= large


def test_pairs_stay_inside_their_group(spark):
    profiles = random_profiles(8, 20, 0.5)
    df = to_df(spark, profiles, 2016).unionByName(to_df(spark, profiles, 2017))
    got = similarity_join(df, 0.5, group_cols=("year",)).collect()
    per_year = brute_force(profiles, 0.5, True, False)
    assert {(r.year, r.ticker_a, r.ticker_b) for r in got} == {
        (y, a, b) for y in (2016, 2017) for a, b in per_year
    }


def test_hot_cell_is_salted_without_changing_the_result(spark):
    flat = [(f"F{i:03d}", [0.01 * (i % 3)] * 12) for i in range(40)]
    df = to_df(spark, flat)
    salted = {(r.ticker_a, r.ticker_b) for r in similarity_join(df, 0.5, group_cols=("year",), cell_capacity=4).collect()}
    assert salted == brute_force(flat, 0.5, True, False)
    assert len(salted) == 40 * 39 // 2


def test_grid_candidates_salts_hot_cells(spark):
    items = spark.createDataFrame([(f"F{i}", 0.0) for i in range(30)], "id string, v double")
    cand = grid_candidates(items, "id", ["v"], 0.5, cell_capacity=5)
    pairs = [(r.id_a, r.id_b) for r in cand.collect()]
    assert len(pairs) == len(set(pairs)) == 30 * 30


def test_monthly_matches_equals_brute_force(spark):
    rng = random.Random(11)
    rows = [(f"T{i:02d}", 2017, m, rng.choice([None, rng.randint(-4, 4) * 0.5, rng.uniform(-2, 2)]))
            for i in range(25) for m in (1, 2)]
    df = spark.createDataFrame(rows, "ticker string, year int, month int, pct_change double")
    got = {(r.ticker_a, r.ticker_b, r.month) for r in monthly_matches(df, 0.5, cell_capacity=3).collect()}
    expected = {
        (a, b, m)
        for (a, _, m, x), (b, _, m2, y) in itertools.product(rows, repeat=2)
        if m == m2 and a != b and x is not None and y is not None and abs(x - y) <= 0.5
    }
    assert got == expected


def test_non_finite_changes_count_as_missing(spark):
    rows = [("A", 2017, m, 1.0) for m in range(1, 13)] + [("B", 2017, m, 1.0) for m in range(1, 12)]
    rows.append(("B", 2017, 12, float("nan")))
    df = spark.createDataFrame(rows, "ticker string, year int, month int, pct_change double")
    got = [r.ticker for r in monthly_profiles(df, keys=("ticker", "year")).collect()]
    assert got == ["A"]


def test_widest_months_pick_spread_positions(spark):
    profiles = [(f"T{i}", [0.0, float(i), 0.0, 0.0, 2.0 * i, 0.0, 0.0, 0.0, 0.5 * i, 0.0, 3.0 * i, 0.0]) for i in range(10)]
    assert widest_months(to_df(spark, profiles)) == [1, 4, 8, 10]
    assert widest_months(to_df(spark, profiles[:1])) == [0, 3, 6, 9]


@pytest.mark.parametrize("months", [(1,), (0, 5), (2, 4, 6, 8, 10)])
def test_any_grid_months_give_the_same_pairs(spark, months):
    profiles = random_profiles(12, 50, 0.5)
    got = similarity_join(to_df(spark, profiles), 0.5, group_cols=("year",), grid_months=months, cell_capacity=4)
    assert {(r.ticker_a, r.ticker_b) for r in got.collect()} == brute_force(profiles, 0.5, True, False)


def test_a_cell_crowded_on_one_side_is_split(spark):
    left = spark.range(1000).selectExpr("0 AS cell", "id AS t_a")
    right = spark.range(30).selectExpr("0 AS cell", "id AS t_b")
    for a, b, side in ((left, right, "a"), (right.toDF("cell", "t_a"), left.toDF("cell", "t_b"), "b")):
        a, b = split_hot_cells(a, b, ["cell"], "t", 50)
        met = a.join(b, ["cell", "_salt_a", "_salt_b"])
        assert met.count() == met.select("t_a", "t_b").distinct().count() == 30_000
        largest = max(r["count"] for r in met.groupBy("_salt_a", "_salt_b").count().collect())
        assert largest <= 2 * 50 * 30, side
