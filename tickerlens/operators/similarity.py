"""Monthly change profiles and the similarity join between them.

Two tickers are similar when their monthly changes differ by at most a
tolerance in every month: a Chebyshev (L-infinity) distance join on
12-element vectors. Comparing all pairs is quadratic, and Spark would plan a
pure band condition as a nested-loop join, so the join here is an equi-join
on grid cells:

* A few months are chosen as grid dimensions. Each value ``x`` falls in cell
  ``floor(x / w)`` with ``w`` just over twice the tolerance. Two values
  within the tolerance are then in the same cell or in adjacent ones, and
  which neighbour is possible is known from whether ``x`` sits in the lower
  or upper half of its cell.
* One side of the join is replicated to its own cell and that one
  neighbour in each dimension (``2^k`` copies for ``k`` dimensions); the
  other side stays in its own cell. Every candidate pair therefore meets
  exactly once.
* Cells holding more than ``cell_capacity`` profiles (flat series crowd the
  zero cell) are salted on both sides: with ``B`` buckets for the cell,
  each side is hashed into one of ``B`` buckets and copied across the
  other side's ``B`` buckets, so every pair meets in exactly one bucket
  pair and no task compares more than about ``cell_capacity`` squared
  candidates. The list of hot cells has at most ``profiles / cell_capacity``
  rows and is broadcast.
* The exact test on all 12 months runs on the candidates.

The same grid, with one dimension, serves the single-month band join.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import month_label, pair_label
from tickerlens.operators.filters import filter_days, filter_year, within
from tickerlens.operators.periods import period_stats

MONTHS = 12
# Months (0-based positions in a profile) used as grid dimensions.
DEFAULT_GRID_MONTHS = (0, 3, 6, 9)
DEFAULT_CELL_CAPACITY = 2000
# Relative widening of the cells so rounding at a cell edge loses no pair.
EDGE_MARGIN = 1e-6
# Cells on either side of zero: few enough for a cell's number to be exact.
MOST_CELLS = 1e12


def _check_tolerance(tolerance: float) -> None:
    if tolerance is None or tolerance != tolerance or tolerance < 0:
        raise ValueError(f"tolerance must be a non-negative number, not {tolerance!r}")


def monthly_changes(
    prices: DataFrame,
    year: int | None = 2017,
    price: str = "close",
    days: Sequence[int] | None = None,
    scale: int | None = None,
) -> DataFrame:
    """Per ticker, year and month: the change from the first to the last trading date.

    ``year=None`` keeps every year. ``days`` keeps only the listed days of
    the month. ``scale`` rounds the change. A zero first price gives NULL.
    """
    rows = prices if year is None else filter_year(prices, year)
    if days is not None:
        rows = filter_days(rows, days)
    return period_stats(rows, "month", price, scale=scale).select(
        "ticker", "year", "month", "pct_change"
    )


def monthly_profiles(
    changes: DataFrame, keys: Sequence[str] = ("ticker",), months: int = MONTHS
) -> DataFrame:
    """Each group's changes as an array in month order, kept only when every month has one.

    Non-finite or NULL changes count as missing. A group collects at most
    ``months`` entries, so the collected arrays are bounded.
    """
    pct = F.col("pct_change")
    valid = changes.where(pct.isNotNull() & ~F.isnan(pct) & (F.abs(pct) != F.lit(float("inf"))))
    grouped = valid.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("month", "pct_change"))).alias("_entries")
    )
    complete = grouped.where(F.size("_entries") == F.lit(months))
    return complete.select(*keys, F.transform("_entries", lambda e: e["pct_change"]).alias("profile"))


def complete_profiles(profiles: DataFrame, n: int = MONTHS) -> DataFrame:
    """Keep profiles with exactly ``n`` entries."""
    return profiles.where(F.size("profile") == F.lit(n))


def double_literal(x: float) -> str:
    """A SQL DOUBLE literal that reads back as exactly ``x``."""
    return f"{float(x)!r}D"


def profiles_within(a: str, b: str, tolerance: float, inclusive: bool = True, months: int = MONTHS) -> Column:
    """Every position of two profiles lies within the tolerance.

    Unrolled into one comparison per position, so it compiles into the
    join's generated code and stops at the first position that fails. It is
    written as one SQL expression so the whole test is built in one call.
    """
    op = "<=" if inclusive else "<"
    t = double_literal(tolerance)
    tests = [f"coalesce(abs({a}[{i}] - {b}[{i}]) {op} {t}, false)" for i in range(months)]
    return F.expr(" AND ".join(tests))


def plan_grid(
    profiles: DataFrame,
    group_cols: Sequence[str] = (),
    k: int = len(DEFAULT_GRID_MONTHS),
    cell_capacity: int = DEFAULT_CELL_CAPACITY,
    months: int = MONTHS,
) -> tuple[list[int], int | None]:
    """Grid months and salting for :func:`similarity_join`, from one aggregate over ``profiles``.

    The months are the ``k`` profile positions whose values spread most
    across tickers: wider spread means more occupied cells and fewer
    candidates per cell. Positions without spread (a single profile) fall
    back to the default months. Salting is turned off (``None``) when no
    group has more profiles than one cell may hold, since then no cell can
    be hot. The aggregate returns one row of counts and sums per group
    (per year, say) to the Spark driver.
    """
    value = [F.col("profile")[m] for m in range(months)]
    stats = profiles.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(v).alias(f"s{m}") for m, v in enumerate(value)],
        *[F.sum(v * v).alias(f"q{m}") for m, v in enumerate(value)],
    ).collect()
    total = sum(r["n"] for r in stats)
    spread = {}
    for m in range(months):
        s1 = sum(r[f"s{m}"] or 0.0 for r in stats)
        s2 = sum(r[f"q{m}"] or 0.0 for r in stats)
        spread[m] = (s2 / total - (s1 / total) ** 2) if total else 0.0
    ranked = sorted((m for m in range(months) if spread[m] > 1e-12), key=lambda m: (-spread[m], m))
    grid = sorted(ranked[:k]) if len(ranked) >= k else list(DEFAULT_GRID_MONTHS[:k])
    largest = max((r["n"] for r in stats), default=0)
    return grid, (cell_capacity if largest > cell_capacity else None)


def widest_months(profiles: DataFrame, k: int = len(DEFAULT_GRID_MONTHS), months: int = MONTHS) -> list[int]:
    """The ``k`` profile positions whose values spread most across tickers (see :func:`plan_grid`)."""
    return plan_grid(profiles, (), k, months=months)[0]


def split_hot_cells(
    left: DataFrame, right: DataFrame, cell: Sequence[str], id_col: str, capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Deal the rows of crowded cells to buckets, so that no task compares a whole crowd.

    Adds ``_salt_a`` and ``_salt_b`` to both sides, which then join on them
    as well as on ``cell``. Each side of a cell gets its own number of
    buckets, of about ``capacity`` rows: neighbours of a crowded cell are
    crowded on the left side only. The broadcast list of crowded cells has at
    most (left rows + right rows) / ``capacity`` entries.
    """
    sides = left.select(*cell, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        right.select(*cell, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    sizes = sides.groupBy(*cell).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    # A cell with an empty side has no candidates.
    hot = sizes.where((F.greatest("_a", "_b") > F.lit(capacity)) & (F.least("_a", "_b") > 0)).select(
        *cell, *[F.ceil(F.col(side) / F.lit(capacity)).alias(f"_buckets{side}") for side in ("_a", "_b")]
    )

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        own_buckets, other_buckets = (F.coalesce(F.col(f"_buckets{side}"), F.lit(1)) for side in (own, other))
        return rows.join(F.broadcast(hot), list(cell), "left").select(
            *rows.columns,
            F.pmod(F.xxhash64(F.col(f"{id_col}{own}")), own_buckets).alias(f"_salt{own}"),
            F.explode(F.sequence(F.lit(0).cast("long"), other_buckets - F.lit(1))).alias(f"_salt{other}"),
        )

    return dealt(left, "_a", "_b"), dealt(right, "_b", "_a")


def grid_candidates(
    items: DataFrame,
    id_col: str,
    dims: Sequence[str],
    tolerance: float,
    group_cols: Sequence[str] = (),
    cell_capacity: int | None = DEFAULT_CELL_CAPACITY,
    others: DataFrame | None = None,
) -> DataFrame:
    """Candidate pairs of ``items`` (or of ``items`` and ``others``) whose ``dims`` values may all lie within ``tolerance``.

    Returns the columns of both sides suffixed ``_a`` and ``_b`` (group
    columns once, unsuffixed). Each ordered pair of distinct rows that is
    within the tolerance on every dimension appears exactly once; pairs with
    itself may appear and are left to the caller's filter.
    ``cell_capacity=None`` turns salting off, for inputs known to hold no
    more rows than one cell may.
    """
    _check_tolerance(tolerance)
    group_cols = list(group_cols)
    payload = [c for c in items.columns if c not in group_cols]
    k = len(dims)
    if tolerance == 0:
        # Equal values only: the values themselves are the cells.
        cells = [F.col(d) for d in dims]
        sides = [F.lit(0) for _ in dims]
    else:
        width = 2.0 * tolerance * (1.0 + EDGE_MARGIN)
        # Beyond MOST_CELLS all values share the outermost cell; whoever is close stays close.
        scaled = [F.greatest(F.lit(-MOST_CELLS), F.least(F.lit(MOST_CELLS), F.col(d) / F.lit(width))) for d in dims]
        cells = [F.floor(s) for s in scaled]
        sides = [F.when(s - F.floor(s) < F.lit(0.5), F.lit(-1)).otherwise(F.lit(1)) for s in scaled]
    cell_names = [f"_cell{j}" for j in range(k)]
    placed = [c.alias(n) for c, n in zip(cells, cell_names)] + [s.alias(f"_side{j}") for j, s in enumerate(sides)]
    base = items.select(*group_cols, *payload, *placed)

    right = (base if others is None else others.select(*group_cols, *payload, *placed)).select(*group_cols, *[F.col(c).alias(f"{c}_b") for c in payload], *cell_names)
    if tolerance == 0:
        combos = [tuple(0 for _ in range(k))]
    else:
        combos = list(itertools.product((0, 1), repeat=k))
    # Each combination of "own cell" or "neighbour cell" per dimension, as one SQL expression.
    structs = [
        "named_struct("
        + ", ".join(
            f"'{name}', {name} + _side{j}" if bit else f"'{name}', {name}"
            for j, (name, bit) in enumerate(zip(cell_names, combo))
        )
        + ")"
        for combo in combos
    ]
    neighbours = F.expr(f"inline(array({', '.join(structs)}))")
    left = base.select(*group_cols, *[F.col(c).alias(f"{c}_a") for c in payload], neighbours)

    if cell_capacity is None:
        right = right.withColumn("_salt_a", F.lit(0)).withColumn("_salt_b", F.lit(0))
        left = left.withColumn("_salt_a", F.lit(0)).withColumn("_salt_b", F.lit(0))
    else:
        left, right = split_hot_cells(left, right, [*group_cols, *cell_names], id_col, cell_capacity)
    joined = left.join(right, [*group_cols, *cell_names, "_salt_a", "_salt_b"], "inner")
    return joined.select(*group_cols, *[f"{c}_a" for c in payload], *[f"{c}_b" for c in payload])


def similarity_join(
    profiles: DataFrame,
    tolerance: float = 0.5,
    inclusive: bool = True,
    both_directions: bool = False,
    group_cols: Sequence[str] = (),
    grid_months: Sequence[int] = DEFAULT_GRID_MONTHS,
    cell_capacity: int | None = DEFAULT_CELL_CAPACITY,
    months: int = MONTHS,
    others: DataFrame | None = None,
) -> DataFrame:
    """Pairs of profiles within ``tolerance`` at every position.

    ``profiles`` has ``ticker``, ``profile`` and the ``group_cols``; pairs
    are formed inside each group. Output: group columns, ``ticker_a``,
    ``ticker_b``, ``profile_a``, ``profile_b``, with ``ticker_a < ticker_b``
    (binary text order), or both orders when ``both_directions``. A ticker
    never pairs with itself. With ``others``, a further table like
    ``profiles``, the first ticker of each pair is of ``profiles`` and the
    second of ``others``.
    """
    _check_tolerance(tolerance)
    group_cols = list(group_cols)
    if tolerance == 0:
        grid = list(range(months))
    else:
        grid = [m for m in grid_months if 0 <= m < months] or [0]
    columns = [*group_cols, "ticker", "profile", *[F.col("profile")[m].alias(f"_v{m}") for m in grid]]
    items = profiles.select(*columns)
    others = others if others is None else others.select(*columns)
    cand = grid_candidates(items, "ticker", [f"_v{m}" for m in grid], tolerance, group_cols, cell_capacity, others)
    order = F.col("ticker_a") != F.col("ticker_b") if both_directions else F.col("ticker_a") < F.col("ticker_b")
    hits = cand.where(order & profiles_within("profile_a", "profile_b", tolerance, inclusive, months))
    return hits.select(*group_cols, "ticker_a", "ticker_b", "profile_a", "profile_b")


def monthly_matches(
    changes: DataFrame,
    tolerance: float = 0.5,
    inclusive: bool = True,
    both_directions: bool = True,
    group_cols: Sequence[str] = ("year",),
    cell_capacity: int | None = DEFAULT_CELL_CAPACITY,
) -> DataFrame:
    """For each month, pairs of distinct tickers whose changes that month lie within ``tolerance``.

    A one-dimensional band join on ``(group, month, cell)``. Output: group
    columns, ``ticker_a``, ``ticker_b``, ``month``, ``pct_a``, ``pct_b``.
    """
    _check_tolerance(tolerance)
    keys = [*group_cols, "month"]
    items = changes.where(F.col("pct_change").isNotNull() & ~F.isnan("pct_change")).select(
        *keys, "ticker", "pct_change"
    )
    cand = grid_candidates(items, "ticker", ["pct_change"], tolerance, keys, cell_capacity)
    order = F.col("ticker_a") != F.col("ticker_b") if both_directions else F.col("ticker_a") < F.col("ticker_b")
    hits = cand.where(order & within("pct_change_a", "pct_change_b", tolerance, inclusive))
    return hits.select(
        *group_cols,
        "ticker_a",
        "ticker_b",
        "month",
        F.col("pct_change_a").alias("pct_a"),
        F.col("pct_change_b").alias("pct_b"),
    )


def qualifying_pairs(matches: DataFrame, months: int = MONTHS, group_cols: Sequence[str] = ()) -> DataFrame:
    """Pairs that match in ``months`` months, with the count (a HAVING over the monthly matches)."""
    counted = matches.groupBy(*group_cols, "ticker_a", "ticker_b").agg(F.count("month").alias("months"))
    return counted.where(F.col("months") == F.lit(months))


def pair_details(matches: DataFrame, pairs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The monthly rows of the qualifying pairs (a semi-join)."""
    keys = [*group_cols, "ticker_a", "ticker_b"]
    return matches.join(pairs.select(*keys), keys, "left_semi")


def matching_months(tolerance: float, inclusive: bool = True, months: int = MONTHS) -> Column:
    """Number of positions at which ``profile_a`` and ``profile_b`` lie within the tolerance."""
    return reduce(
        lambda x, y: x + y,
        [within(F.col("profile_a")[i], F.col("profile_b")[i], tolerance, inclusive).cast("bigint")
         for i in range(months)],
    )


def pair_months(pairs: DataFrame, group_cols: Sequence[str] = (), months: int = MONTHS) -> DataFrame:
    """One row per pair and month 1..``months`` with both tickers' changes."""
    entries = F.transform(
        F.sequence(F.lit(1), F.lit(months)),
        lambda m: F.struct(
            m.alias("month"),
            F.element_at("profile_a", m).alias("pct_a"),
            F.element_at("profile_b", m).alias("pct_b"),
        ),
    )
    return pairs.select(*group_cols, "ticker_a", "ticker_b", F.inline(entries))


def pair_month_map(pairs: DataFrame, group_cols: Sequence[str] = (), months: int = MONTHS) -> DataFrame:
    """One row per pair with a map from month to ``[pct_a, pct_b]``."""
    values = F.zip_with("profile_a", "profile_b", lambda x, y: F.array(x, y))
    return pairs.select(
        *group_cols,
        "ticker_a",
        "ticker_b",
        F.map_from_arrays(F.sequence(F.lit(1), F.lit(months)), values).alias("months"),
    )


def label_pairs(rows: DataFrame) -> DataFrame:
    """Pair rows with the text label ``A - B`` and month abbreviations."""
    return rows.select(
        pair_label("ticker_a", "ticker_b").alias("pair"),
        month_label("month").alias("month_label"),
        "pct_a",
        "pct_b",
    )


__all__ = [
    "complete_profiles",
    "filter_days",
    "grid_candidates",
    "label_pairs",
    "matching_months",
    "monthly_changes",
    "monthly_matches",
    "monthly_profiles",
    "pair_details",
    "pair_month_map",
    "pair_months",
    "profiles_within",
    "qualifying_pairs",
    "similarity_join",
]
