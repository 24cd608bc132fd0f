"""Per-ticker summaries: the lifetime report and its yearly and monthly variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.operators.periods import boundary_rows, period_stats


def ticker_summary(prices: DataFrame, scale: int | None = 2, limit: int | None = None) -> DataFrame:
    """Lifetime summary per ticker, latest last trading date first.

    ``(ticker, first_date, last_date, pct_change, max_high, min_low)`` over
    rows with ticker, date and close. The change runs from the lowest close
    on the first date to the highest close on the last date; the extremes
    come from ``high`` and ``low``. The plan is a single aggregation with no
    join; ``limit`` turns the final sort into a top-k.
    """
    out = period_stats(prices, "all", "close", scale=scale, extremes=True).select(
        "ticker", "first_date", "last_date", "pct_change", "max_high", "min_low"
    )
    out = out.orderBy(F.col("last_date").desc(), F.col("ticker").asc())
    return out.limit(limit) if limit is not None else out


def ticker_year_summary(prices: DataFrame, scale: int | None = 2) -> DataFrame:
    """Per ticker and calendar year: span, first and last close, change and total volume."""
    return period_stats(prices, "year", "close", scale=scale, volume=True).select(
        "ticker",
        "year",
        "first_date",
        "last_date",
        F.col("first_price").alias("first_close"),
        F.col("last_price").alias("last_close"),
        "pct_change",
        "volume",
    )


def ticker_month_change(prices: DataFrame, scale: int | None = None) -> DataFrame:
    """Per ticker and calendar month: span, first and last close and the unrounded change."""
    return period_stats(prices, "month", "close", scale=scale).select(
        "ticker",
        "year",
        "month",
        "first_date",
        "last_date",
        F.col("first_price").alias("first_close"),
        F.col("last_price").alias("last_close"),
        "pct_change",
    )


def month_boundary_rows(prices: DataFrame) -> DataFrame:
    """Every distinct close on the first and on the last trading date of each ticker-month."""
    return boundary_rows(prices, "month", "close").select(
        "ticker", "year", "month", "edge", "date", "close"
    )
