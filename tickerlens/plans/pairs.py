"""The similar-pairs report: tickers whose monthly changes stayed close all year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.groups import linked_groups
from tickerlens.operators.neighbours import nearest_profiles
from tickerlens.operators.similarity import (
    DEFAULT_CELL_CAPACITY,
    label_pairs,
    matching_months,
    monthly_changes,
    monthly_matches,
    monthly_profiles,
    pair_month_map,
    pair_months,
    plan_grid,
    similarity_join,
)
from tickerlens.session import cut_lineage

# The listed days of the month read by the end-of-month variant: the 1st and 28th to 31st.
MONTH_EDGE_DAYS = (1, 28, 29, 30, 31)

PAIR_ORDER = ("ticker_a", "ticker_b", "month")


def salting_for(stored: DataFrame, cell_capacity: int, group_cols: Sequence[str] = ()) -> int | None:
    """``cell_capacity``, or ``None`` when no group of ``stored`` has more rows than one cell may hold.

    Cells lie inside groups, so with groups that small no grid cell can be
    hot and the join skips the hot-cell pass. ``stored`` is a checkpointed
    frame, so counting it reads the stored copy; one number reaches the
    Spark driver.
    """
    largest = stored.groupBy(*group_cols).count().agg(F.max("count")).first()[0] or 0
    return cell_capacity if largest > cell_capacity else None


def year_profiles(
    prices: DataFrame,
    year: int | None = 2017,
    price: str = "close",
    days: Sequence[int] | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Complete 12-month profiles per ticker (and ``year``), January first.

    The profiles hold one short row per ticker and year and are read by both
    sides of the pair join, so they are computed once and checkpointed.
    """
    changes = monthly_changes(prices, year, price, days, scale)
    return cut_lineage(monthly_profiles(changes, keys=("ticker", "year")))


def profile_pairs(
    prices: DataFrame,
    year: int | None = 2017,
    tolerance: float = 0.5,
    inclusive: bool = True,
    both_directions: bool = False,
    price: str = "close",
    days: Sequence[int] | None = None,
    scale: int | None = None,
    grid_months: Sequence[int] | None = None,
    cell_capacity: int = DEFAULT_CELL_CAPACITY,
) -> DataFrame:
    """Similar pairs with both profiles, per year: ``year, ticker_a, ticker_b, profile_a, profile_b``.

    ``grid_months=None`` picks the months with the widest spread of changes
    as grid dimensions.
    """
    profiles = year_profiles(prices, year, price, days, scale)
    chosen, capacity = plan_grid(profiles, ("year",), cell_capacity=cell_capacity)
    return similarity_join(
        profiles,
        tolerance,
        inclusive,
        both_directions,
        group_cols=("year",),
        grid_months=chosen if grid_months is None else grid_months,
        cell_capacity=capacity,
    )


def similar_pairs(
    prices: DataFrame,
    year: int | None = 2017,
    tolerance: float = 0.5,
    inclusive: bool = True,
    both_directions: bool = False,
    price: str = "close",
    days: Sequence[int] | None = None,
    scale: int | None = None,
    limit: int | None = None,
    grid_months: Sequence[int] | None = None,
    cell_capacity: int = DEFAULT_CELL_CAPACITY,
) -> DataFrame:
    """One row per similar pair and month: ``ticker_a, ticker_b, month, pct_a, pct_b``.

    Pairs are tickers with a change in all 12 months of ``year`` whose
    changes differ by at most ``tolerance`` (less than it when not
    ``inclusive``) in every month, ``ticker_a < ticker_b`` unless
    ``both_directions``. ``price`` picks the price column, ``days`` the
    days of the month read, ``scale`` rounds the changes before comparing.
    Ordered by pair, then month; ``limit`` keeps the first rows.
    """
    pairs = profile_pairs(
        prices, year, tolerance, inclusive, both_directions, price, days, scale, grid_months, cell_capacity
    )
    # Sorting samples its input first; the stored pairs spare the join a second run.
    out = pair_months(cut_lineage(pairs)).orderBy(*PAIR_ORDER)
    return out.limit(limit) if limit is not None else out


def similar_pairs_by_year(prices: DataFrame, tolerance: float = 0.5, inclusive: bool = True) -> DataFrame:
    """Similar pairs computed inside every calendar year of the data."""
    pairs = profile_pairs(prices, None, tolerance, inclusive)
    return pair_months(pairs, group_cols=("year",)).select(
        F.col("year").cast("int").alias("year"), "ticker_a", "ticker_b", "month", "pct_a", "pct_b"
    )


def similar_pairs_nested(prices: DataFrame, year: int = 2017, tolerance: float = 0.5) -> DataFrame:
    """One row per similar pair with a map from month to ``[pct_a, pct_b]``."""
    pairs = profile_pairs(prices, year, tolerance)
    return pair_month_map(pairs)


def similar_pairs_labelled(prices: DataFrame, year: int = 2017, tolerance: float = 0.5) -> DataFrame:
    """Similar pair rows labelled ``A - B`` with month abbreviations."""
    pairs = profile_pairs(prices, year, tolerance)
    return label_pairs(pair_months(pairs))


def year_profiles_report(prices: DataFrame, year: int = 2017) -> DataFrame:
    """``ticker, profile`` for every ticker with a change in each month of ``year``."""
    return year_profiles(prices, year).select("ticker", "profile")


def similar_profile_pairs(prices: DataFrame, year: int = 2017, tolerance: float = 0.5) -> DataFrame:
    """``ticker_a, ticker_b, profile_a, profile_b`` for every similar pair."""
    return profile_pairs(prices, year, tolerance).select(
        "ticker_a", "ticker_b", "profile_a", "profile_b"
    )


def month_matches(prices: DataFrame, year: int = 2017, tolerance: float = 0.5) -> DataFrame:
    """Every ordered pair of distinct tickers within ``tolerance`` in a month of ``year``."""
    changes = cut_lineage(monthly_changes(prices, year))
    capacity = salting_for(changes, DEFAULT_CELL_CAPACITY, ("year", "month"))
    return monthly_matches(changes, tolerance, True, True, cell_capacity=capacity).select(
        "ticker_a", "ticker_b", "month", "pct_a", "pct_b"
    )


def twelve_month_pairs(prices: DataFrame, year: int = 2017, tolerance: float = 0.5) -> DataFrame:
    """Ordered pairs matching within ``tolerance`` in all 12 months, with the count of matching months.

    Found with the profile grid join rather than by counting the far larger
    set of monthly matches; the count is taken from the two profiles.
    """
    pairs = profile_pairs(prices, year, tolerance, both_directions=True)
    return pairs.select(
        "ticker_a", "ticker_b", matching_months(tolerance).alias("months")
    )


def similar_groups(prices: DataFrame, year: int = 2017, tolerance: float = 0.5) -> DataFrame:
    """Tickers that a chain of similar pairs links: ``ticker, group_ticker, group_size``."""
    return linked_groups(profile_pairs(prices, year, tolerance)).toDF("ticker", "group_ticker", "group_size")


def closest_tickers(prices: DataFrame, year: int = 2017, count: int = 10) -> DataFrame:
    """The ``count`` tickers that moved most like each: ``ticker, neighbour_rank, neighbour, distance``."""
    return nearest_profiles(year_profiles(prices, year), count)


def pair_streaks(prices: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Runs of consecutive years in which a pair was similar: ``ticker_a, ticker_b, first_year, last_year, years``.

    Within a run, a year less its place among the pair's years stays the same.
    """
    pairs = profile_pairs(prices, None, tolerance).select("ticker_a", "ticker_b", F.col("year").cast("int").alias("year"))
    place = F.row_number().over(Window.partitionBy("ticker_a", "ticker_b").orderBy("year"))
    runs = pairs.withColumn("run", F.col("year") - place).groupBy("ticker_a", "ticker_b", "run")
    return runs.agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").cast("int").alias("years")
    ).drop("run")


def pairs_by_tolerance(prices: DataFrame, tolerances: Sequence[float], year: int = 2017) -> DataFrame:
    """``tolerance, pairs``: how many pairs are similar at each tolerance, from one join at the widest."""
    pairs = profile_pairs(prices, year, max(tolerances))
    apart = F.array_max(F.zip_with("profile_a", "profile_b", lambda a, b: F.abs(a - b)))
    counts = pairs.select(apart.alias("apart")).agg(
        *[F.count_if(F.col("apart") <= F.lit(t)).alias(f"within_{i}") for i, t in enumerate(tolerances)]
    )
    rows = F.array(*[F.struct(F.lit(t).alias("tolerance"), F.col(f"within_{i}").alias("pairs")) for i, t in enumerate(tolerances)])
    return counts.select(F.inline(rows))


__all__ = [
    "MONTH_EDGE_DAYS",
    "closest_tickers",
    "month_matches",
    "pair_streaks",
    "pairs_by_tolerance",
    "profile_pairs",
    "similar_groups",
    "similar_pairs",
    "similar_pairs_by_year",
    "similar_pairs_labelled",
    "similar_pairs_nested",
    "similar_profile_pairs",
    "twelve_month_pairs",
    "year_profiles",
    "year_profiles_report",
]
