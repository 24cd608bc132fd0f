"""Per-ticker statistics over a period: the whole history, a year or a month.

Every statistic is computed in one ``groupBy(...).agg(...)`` pass. The price
on a period's first date is taken as ``min(struct(date, price))`` and on its
last date as ``max(struct(date, price))``: the lowest price on the earliest
date and the highest on the latest. That gives one answer however repeated
rows are ordered, and because it is an ordinary aggregate Spark combines it
map-side, so only one row per group and input partition is shuffled, even
for a ticker that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import month_number, pct_change, round_to, year_number
from tickerlens.operators.filters import usable_rows
from tickerlens.operators.joins import HOT_KEY_ROWS, hot_key_join

PERIODS = ("all", "year", "month")


def period_columns(period: str) -> list[str]:
    """Names of the grouping columns a period adds to ``ticker``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return {"all": [], "year": ["year"], "month": ["year", "month"]}[period]


def with_period(prices: DataFrame, period: str) -> DataFrame:
    """Add the ``year`` (and ``month``) columns of each row's date."""
    cols = period_columns(period)
    if "year" in cols:
        prices = prices.withColumn("year", year_number("date"))
    if "month" in cols:
        prices = prices.withColumn("month", month_number("date"))
    return prices


def period_stats(
    prices: DataFrame,
    period: str = "all",
    price: str = "close",
    scale: int | None = 2,
    extremes: bool = False,
    volume: bool = False,
) -> DataFrame:
    """One row per ticker and period with a usable row.

    Columns: ``ticker``, the period columns, ``first_date``, ``last_date``,
    ``first_price``, ``last_price``, ``pct_change`` (rounded to ``scale``),
    and optionally ``max_high``/``min_low`` and ``volume`` (the sum of the
    non-NULL volumes, repeats included; NULL if there are none).
    """
    keys = ["ticker", *period_columns(period)]
    rows = with_period(usable_rows(prices, price), period)
    aggs: list[Column] = [
        F.min(F.struct(F.col("date"), F.col(price).alias("p"))).alias("_first"),
        F.max(F.struct(F.col("date"), F.col(price).alias("p"))).alias("_last"),
    ]
    if extremes:
        aggs += [F.max("high").alias("max_high"), F.min("low").alias("min_low")]
    if volume:
        aggs.append(F.sum("volume").alias("volume"))
    out = rows.groupBy(*keys).agg(*aggs)
    extra = (["max_high", "min_low"] if extremes else []) + (["volume"] if volume else [])
    return out.select(
        *keys,
        F.col("_first.date").alias("first_date"),
        F.col("_last.date").alias("last_date"),
        F.col("_first.p").alias("first_price"),
        F.col("_last.p").alias("last_price"),
        round_to(pct_change("_first.p", "_last.p"), scale).alias("pct_change"),
        *extra,
    )


def trading_span(prices: DataFrame, period: str = "all", price: str = "close") -> DataFrame:
    """First and last trading date of each ticker and period."""
    keys = ["ticker", *period_columns(period)]
    return period_stats(prices, period, price).select(*keys, "first_date", "last_date")


def price_extremes(prices: DataFrame, period: str = "all", price: str = "close") -> DataFrame:
    """Highest ``high`` and lowest ``low`` of each ticker and period, compared as numbers."""
    keys = ["ticker", *period_columns(period)]
    return period_stats(prices, period, price, extremes=True).select(*keys, "max_high", "min_low")


def period_endpoints(prices: DataFrame, period: str = "all", price: str = "close") -> DataFrame:
    """Price on the first and on the last date of each ticker and period."""
    keys = ["ticker", *period_columns(period)]
    return period_stats(prices, period, price).select(
        *keys, "first_date", "last_date", "first_price", "last_price"
    )


def period_change(
    prices: DataFrame, period: str = "all", price: str = "close", scale: int | None = None
) -> DataFrame:
    """Percent change inside each ticker's period, measured from its own first date."""
    keys = ["ticker", *period_columns(period)]
    return period_stats(prices, period, price, scale=scale).select(
        *keys, "first_date", "last_date", "first_price", "last_price", "pct_change"
    )


def yearly_volume(prices: DataFrame, price: str = "close") -> DataFrame:
    """Total traded volume of each ticker and calendar year."""
    return period_stats(prices, "year", price, volume=True).select("ticker", "year", "volume")


def boundary_rows(
    prices: DataFrame, period: str = "month", price: str = "close", hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Every distinct price a ticker shows on the first and on the last date of each period.

    The boundary dates and the row count of each period come from one
    map-side-combined aggregate. Rows are matched to the boundary dates with a
    :func:`hot_key_join` on ticker and date, so that only rows of those dates
    match, and a ticker reported very many times a day is spread over several
    tasks. ``prices`` is read twice.
    """
    keys = ["ticker", *period_columns(period)]
    rows = with_period(usable_rows(prices, price), period).select(*keys, "date", price)
    bounds = rows.groupBy(*keys).agg(
        F.min("date").alias("_first"), F.max("date").alias("_last"), F.count(F.lit(1)).alias("_rows")
    )
    # A period's row count is the most that one of its dates can have.
    dates = bounds.withColumn("date", F.explode(F.array_distinct(F.array("_first", "_last"))))
    matched = hot_key_join(rows, dates, [*keys, "date"], "_rows", hot_rows)
    edges = matched.select(
        *keys,
        "date",
        F.col(price),
        F.explode(
            F.array(
                F.when(F.col("date") == F.col("_first"), F.lit("first")),
                F.when(F.col("date") == F.col("_last"), F.lit("last")),
            )
        ).alias("edge"),
    ).where(F.col("edge").isNotNull())
    return edges.select(*keys, "edge", "date", F.col(price)).distinct()
