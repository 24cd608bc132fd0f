"""Row filters and predicates over price and company tables.

Date filters are written as ranges on the ``date`` column rather than as
``year(date) = y`` so that they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import as_column, day_of_month, is_known_sector


def usable_rows(prices: DataFrame, price: str = "close") -> DataFrame:
    """Rows a report can use: ticker, date and the chosen price are all present."""
    return prices.where(
        F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col(price).isNotNull()
    )


def select_prices(prices: DataFrame, *cols: str | Column) -> DataFrame:
    """Project the price columns a step needs (early projection prunes the scan)."""
    return prices.select(*cols)


def filter_years(prices: DataFrame, start: int, end: int) -> DataFrame:
    """Keep rows dated from January 1 of ``start`` through December 31 of ``end``."""
    if start > end:
        raise ValueError(f"start year {start} is after end year {end}")
    lo = F.lit(dt.date(start, 1, 1))
    hi = F.lit(dt.date(end + 1, 1, 1))
    return prices.where((F.col("date") >= lo) & (F.col("date") < hi))


def filter_year(prices: DataFrame, year: int) -> DataFrame:
    """Keep one calendar year."""
    return filter_years(prices, year, year)


def filter_days(prices: DataFrame, days: Iterable[int]) -> DataFrame:
    """Keep rows dated on the listed days of the month."""
    wanted = sorted({int(d) for d in days})
    return prices.where(day_of_month("date").isin(wanted))


def known_sectors(companies: DataFrame) -> DataFrame:
    """Company rows whose sector is usable (not NULL, empty or ``N/A``)."""
    return companies.where(is_known_sector("sector"))


def within(a: Column | str, b: Column | str, tolerance: float, inclusive: bool = True) -> Column:
    """``|a - b| <= tolerance`` (or ``<`` when not inclusive); NULL operands never match."""
    diff = F.abs(as_column(a) - as_column(b))
    hit = diff <= F.lit(tolerance) if inclusive else diff < F.lit(tolerance)
    return F.coalesce(hit, F.lit(False))
