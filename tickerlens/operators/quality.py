"""Data-quality views over the price and company tables.

They explain what the reports do with dirty input: repeated ticker-days,
tickers the sector report drops, tickers that count in several sectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import is_known_sector
from tickerlens.operators.filters import usable_rows
from tickerlens.operators.sectors import ticker_sectors
from tickerlens.sources.landed import (
    BAD_VALUE,
    BLANK,
    FIELD_COUNT,
    HEADER,
    OK,
    classify_price_lines,
    resent_lines,
)

# Issues flagged by quote_anomalies, in the order they are listed.
QUOTE_ISSUES = ("missing_value", "zero_price", "high_below_low", "weekend_date", "untidy_ticker")


def duplicate_quote_days(prices: DataFrame) -> DataFrame:
    """``(ticker, date)`` reported more than once: row count, distinct closes, close range.

    Grouping on the ticker *and* the date keeps a ticker with many rows per
    day spread over many groups; the aggregate is combined map-side.
    """
    rows = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    out = rows.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("close").alias("distinct_closes"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
    )
    return out.where(F.col("rows") >= F.lit(2))


def unmatched_tickers(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Tickers with usable price rows but no company row of known sector.

    ``rows`` counts the usable rows; ``has_company`` tells whether some
    company row carries the ticker (with an unknown sector). Prices are
    reduced to one row per ticker before the two small joins.
    """
    counts = usable_rows(prices).groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    orphans = counts.join(ticker_sectors(companies).select("ticker"), "ticker", "left_anti")
    listed = companies.select("ticker").distinct().withColumn("has_company", F.lit(True))
    out = orphans.join(listed, "ticker", "left")
    return out.select("ticker", "rows", F.coalesce("has_company", F.lit(False)).alias("has_company"))


def company_sector_conflicts(companies: DataFrame) -> DataFrame:
    """Tickers whose company rows name two or more known sectors.

    ``sectors`` lists them in ascending binary order; a ticker has at most a
    handful of sector values, so the collected set stays small.
    ``company_rows`` counts all its rows, repeats included.
    """
    out = companies.groupBy("ticker").agg(
        F.array_sort(F.collect_set(F.when(is_known_sector("sector"), F.col("sector")))).alias("sectors"),
        F.count(F.lit(1)).alias("company_rows"),
    )
    return out.where(F.size("sectors") >= F.lit(2))


def quote_anomalies(prices: DataFrame) -> DataFrame:
    """Price rows with suspicious values, each with the list of its issues.

    ``missing_value``: a price, the volume or the date is NULL;
    ``zero_price``: open, close or low is 0; ``high_below_low``: high and low
    look swapped; ``weekend_date``: dated on a Saturday or Sunday;
    ``untidy_ticker``: the ticker has lower-case letters or outer spaces, so
    it counts as a ticker of its own. A row-wise filter: no shuffle.
    """
    price_cols = ("open", "close", "adj_close", "low", "high")
    missing = F.lit(False)
    for c in (*price_cols, "volume", "date"):
        missing = missing | F.col(c).isNull()
    zero = (F.col("open") == 0) | (F.col("close") == 0) | (F.col("low") == 0)
    checks = {
        "missing_value": missing,
        "zero_price": F.coalesce(zero, F.lit(False)),
        "high_below_low": F.coalesce(F.col("high") < F.col("low"), F.lit(False)),
        "weekend_date": F.coalesce(F.dayofweek("date").isin(1, 7), F.lit(False)),
        "untidy_ticker": F.col("ticker") != F.upper(F.trim(F.col("ticker"))),
    }
    issues = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in QUOTE_ISSUES]), lambda x: x.isNotNull()
    )
    flagged = prices.select(*prices.columns, issues.alias("issues"))
    return flagged.where(F.size("issues") > 0).select(
        "ticker", "date", "open", "close", "low", "high", "volume", "issues"
    )


def feed_file_quality(feed: DataFrame) -> DataFrame:
    """Per landed price file: how many lines it has of each kind, and how many repeat earlier text.

    One aggregation over the classified lines (combined map-side) joined to
    the per-file count of resent lines; both sides hold one row per file.
    """
    kinds = classify_price_lines(feed).groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("kind") == F.lit(k), 1)).alias(name)
          for k, name in ((HEADER, "headers"), (BLANK, "blank"), (FIELD_COUNT, "field_count"),
                          (BAD_VALUE, "bad_value"), (OK, "loaded"))],
    )
    resent = resent_lines(feed).groupBy("file_name").agg(F.count(F.lit(1)).alias("resent"))
    out = kinds.join(resent, "file_name", "left")
    return out.select(
        "file_name", "arrived_at", "lines", "headers", "blank", "field_count", "bad_value", "loaded",
        F.coalesce("resent", F.lit(0)).cast("bigint").alias("resent"),
    )
