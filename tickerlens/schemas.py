"""Fixed schemas of the inputs and of the landed text files.

The price and company files are never schema-inferred: a typed schema is
applied on read, so a bad value becomes NULL instead of changing a column's
type for the whole file.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Daily bar of one ticker, in the column order of a historical price file.
PRICE_COLUMNS = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date")

# The five columns of a company file, in file order.
COMPANY_COLUMNS = ("ticker", "exchange", "name", "sector", "industry")

PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)

COMPANIES = T.StructType([T.StructField(c, T.StringType()) for c in COMPANY_COLUMNS])

# Saved records of prices joined to their sector, one tuple per line.
JOINED_RECORDS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("sector", T.StringType()),
    ]
)

TICKER_SUMMARY = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("min_low", T.DoubleType()),
    ]
)

SECTOR_YEAR_REPORT = T.StructType(
    [
        T.StructField("sector", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("sector_pct_change", T.DoubleType()),
        T.StructField("top_gainer", T.StringType()),
        T.StructField("top_gainer_pct", T.DoubleType()),
        T.StructField("top_volume_ticker", T.StringType()),
        T.StructField("top_volume", T.LongType()),
    ]
)

SIMILAR_PAIRS = T.StructType(
    [
        T.StructField("ticker_a", T.StringType()),
        T.StructField("ticker_b", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("pct_a", T.DoubleType()),
        T.StructField("pct_b", T.DoubleType()),
    ]
)
