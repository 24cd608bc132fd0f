"""Sector membership and the per-sector, per-year measures of the sector report.

A ticker's sector depends only on the ticker, so prices are reduced to one
row per ticker and year before they meet the company table: the join then
sees ticker-years instead of daily rows. The company side has one row per
ticker; Spark broadcasts it when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides,
and adaptive execution revisits that choice with the real sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions import pct_change, round_to
from tickerlens.operators.filters import filter_years, known_sectors, usable_rows
from tickerlens.operators.joins import keyed_join
from tickerlens.operators.periods import period_stats
from tickerlens.session import cut_lineage

TIES = ("first", "all")


def ticker_sectors(companies: DataFrame) -> DataFrame:
    """Distinct ``(ticker, sector)`` pairs of companies with a known sector.

    A ticker listed under two sectors gives two rows; repeated company rows
    give one.
    """
    return known_sectors(companies).select("ticker", "sector").distinct()


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Tag rows with each known sector of their ticker; tickers without one drop out."""
    return df.join(ticker_sectors(companies), "ticker", "inner")


def sector_tagged_prices(
    prices: DataFrame, companies: DataFrame, start_year: int = 2009, end_year: int = 2018
) -> DataFrame:
    """Usable daily prices of the year range, one row per quote row and sector of its ticker.

    Daily rows of one ticker can be a large share of the table, so the join
    to the company sectors is a :func:`keyed_join`: broadcast when the
    sector list is small enough, salted otherwise.
    """
    rows = filter_years(usable_rows(prices), start_year, end_year)
    rows = rows.select("ticker", "date", "close", "volume")
    tagged = keyed_join(rows, ticker_sectors(companies), ["ticker"])
    return tagged.select("ticker", "date", "close", "volume", "sector")


def sector_member_years(
    prices: DataFrame,
    companies: DataFrame,
    start_year: int | None = 2009,
    end_year: int | None = 2018,
    scale: int | None = 2,
) -> DataFrame:
    """Per sector, year and member ticker: first and last close, rounded change, volume.

    ``start_year``/``end_year`` of ``None`` keep every year in the data.
    """
    rows = prices
    if start_year is not None or end_year is not None:
        rows = filter_years(rows, start_year or 1, end_year or 9998)
    years = period_stats(rows, "year", "close", scale=scale, volume=True)
    members = with_sector(years, companies)
    return members.select(
        "sector",
        "year",
        "ticker",
        F.col("first_price").alias("first_close"),
        F.col("last_price").alias("last_close"),
        "pct_change",
        "volume",
    )


def _best(measure: str) -> Column:
    """Struct whose minimum is the member with the largest ``measure``, NULLs last, ties to the smallest ticker."""
    m = F.col(measure)
    return F.struct(m.isNull().alias("missing"), (-m).alias("neg"), F.col("ticker"), m.alias("value"))


def sector_change(members: DataFrame, scale: int | None = 2) -> DataFrame:
    """Summed first and last closes per sector and year and their change: a ratio of sums."""
    out = members.groupBy("sector", "year").agg(
        F.sum("first_close").alias("first_sum"), F.sum("last_close").alias("last_sum")
    )
    return out.withColumn("sector_pct_change", round_to(pct_change("first_sum", "last_sum"), scale))


def top_gainer(members: DataFrame, ties: str = "first") -> DataFrame:
    """Per sector and year, the member with the highest change (NULLs last).

    ``ties="first"`` keeps the smallest ticker among equals, ``ties="all"``
    every tied member.
    """
    if ties == "all":
        return top_per_group(members, ["sector", "year"], "pct_change").select(
            "sector", "year", F.col("ticker").alias("top_gainer"), F.col("pct_change").alias("top_gainer_pct")
        )
    out = members.groupBy("sector", "year").agg(F.min(_best("pct_change")).alias("g"))
    return out.select(
        "sector", "year", F.col("g.ticker").alias("top_gainer"), F.col("g.value").alias("top_gainer_pct")
    )


def top_volume(members: DataFrame, ties: str = "first") -> DataFrame:
    """Per sector and year, the member with the largest volume (NULLs last).

    ``ties="first"`` keeps the smallest ticker among equals, ``ties="all"``
    every tied member.
    """
    if ties == "all":
        return top_per_group(members, ["sector", "year"], "volume").select(
            "sector", "year", F.col("ticker").alias("top_volume_ticker"), F.col("volume").alias("top_volume")
        )
    out = members.groupBy("sector", "year").agg(F.min(_best("volume")).alias("v"))
    return out.select(
        "sector",
        "year",
        F.col("v.ticker").alias("top_volume_ticker"),
        F.col("v.value").alias("top_volume"),
    )


def top_per_group(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Every row whose ``measure`` no other row of its group exceeds.

    The group maximum comes from an aggregate and is matched back with a
    null-safe equality, so when every value of a group is NULL all its rows
    are kept. Groups are few and large (every member of a sector-year), so
    the maxima, one row per group, meet the rows through :func:`keyed_join`:
    broadcast after a count, salted beyond it.
    """
    best = df.groupBy(*keys).agg(F.max(measure).alias("_best"))
    joined = keyed_join(df, best, list(keys))
    return joined.where(F.col(measure).eqNullSafe(F.col("_best"))).drop("_best")


def sector_year_measures(members: DataFrame, scale: int | None = 2) -> DataFrame:
    """Sector change, best gainer and most traded member, all in one aggregation per sector and year."""
    out = members.groupBy("sector", "year").agg(
        F.sum("first_close").alias("first_sum"),
        F.sum("last_close").alias("last_sum"),
        F.min(_best("pct_change")).alias("g"),
        F.min(_best("volume")).alias("v"),
    )
    return out.select(
        "sector",
        "year",
        round_to(pct_change("first_sum", "last_sum"), scale).alias("sector_pct_change"),
        F.col("g.ticker").alias("top_gainer"),
        F.col("g.value").alias("top_gainer_pct"),
        F.col("v.ticker").alias("top_volume_ticker"),
        F.col("v.value").alias("top_volume"),
    )


def sector_year_measures_all_ties(members: DataFrame, scale: int | None = 2) -> DataFrame:
    """Like :func:`sector_year_measures`, but one row per tied best gainer and tied volume leader.

    The member table (one row per sector, year and member) feeds three
    branches, so it is computed once and checkpointed.
    """
    members = cut_lineage(members)
    change = sector_change(members, scale).select("sector", "year", "sector_pct_change")
    gainers = top_gainer(members, ties="all")
    leaders = top_volume(members, ties="all")
    return change.join(gainers, ["sector", "year"]).join(leaders, ["sector", "year"])


def sector_daily_index(
    prices: DataFrame, companies: DataFrame, start_year: int = 2009, end_year: int = 2018
) -> DataFrame:
    """Level of each sector on every date one of its members has a price, 100 times current by first closes.

    Each year stands on its own. ``members`` counts the tickers with a price
    so far in the year; each adds its first close and the latest close so
    far. Prices are first reduced to one row per ticker and date, which says by how much the
    ticker changes its sector's sums that day. Adding those up by sector and
    date leaves windows of a year's dates at most, however many tickers or rows there are.
    """
    rows = filter_years(usable_rows(prices), start_year, end_year)
    days = rows.groupBy("ticker", F.year("date").alias("year"), "date").agg(F.min("close").alias("low"), F.max("close").alias("high"))
    before = F.lag("high").over(Window.partitionBy("ticker", "year").orderBy("date"))
    steps = days.withColumn("before", before).select(
        "ticker",
        "year",
        "date",
        (F.col("high") - F.coalesce("before", F.lit(0.0))).alias("current"),
        F.when(F.col("before").isNull(), F.col("low")).alias("first"),
    )
    daily = with_sector(steps, companies).groupBy("sector", "year", "date").agg(
        F.count("first").alias("joined"), F.sum("first").alias("first"), F.sum("current").alias("current")
    )
    so_far = Window.partitionBy("sector", "year").orderBy("date")
    members, first, current = (F.sum(c).over(so_far) for c in ("joined", "first", "current"))
    return daily.select("sector", "date", members.alias("members"), F.try_divide(current * 100, first).alias("index_level"))
