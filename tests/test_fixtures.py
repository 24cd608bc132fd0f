"""Hand-built inputs for the three reports, each row chosen to catch one mistake."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from support import assert_rows_match
from tickerlens.plans.pairs import MONTH_EDGE_DAYS, similar_pairs
from tickerlens.plans.summary import ticker_summary
from tickerlens.schemas import PRICES

D = dt.date


def prices_df(spark, rows):
    """Price rows from (ticker, open, close, adj_close, low, high, volume, date) tuples."""
    return spark.createDataFrame(rows, PRICES)


def short_prices(spark, rows):
    """Price rows from (ticker, date, close, volume); other prices copy the close."""
    return prices_df(spark, [(t, c, c, c, c, c, v, d) for t, d, c, v in rows])


# All rows below are invented for the tests.
SUMMARY_ROWS = [
    ("AAA", 11.0, 12.0, 11.9, 10.5, 100.5, 300, D(2018, 6, 29)),
    ("AAA", 9.8, 10.0, 9.9, 9.5, 10.2, 100, D(2016, 1, 4)),
    ("AAA", 50.0, 55.0, 54.0, 49.0, 99.9, 200, D(2017, 3, 1)),
    ("BBB", 21.0, 20.0, 20.0, 19.0, 22.0, 10, D(2015, 2, 2)),
    ("BBB", 16.0, 15.0, 15.0, 14.0, 17.0, 3000000000, D(2018, 8, 24)),
    ("ONE", 5.0, 5.0, 5.0, 4.0, 6.0, 1, D(2018, 8, 24)),
    ("ZER", 0.0, 0.0, 0.0, 0.0, 1.0, 1, D(2010, 1, 4)),
    ("ZER", 2.0, 2.0, 2.0, 1.0, 3.0, 1, D(2010, 12, 31)),
    ("DUP", 10.0, 10.0, 10.0, 9.0, 11.0, 1, D(2012, 1, 3)),
    ("DUP", 10.0, 8.0, 8.0, 7.0, 11.0, 1, D(2012, 1, 3)),
    ("DUP", 12.0, 12.0, 12.0, 11.0, 13.0, 1, D(2012, 12, 31)),
    # Rows a report cannot use: no close, no date.
    ("DUP", 1.0, None, 1.0, 0.5, 500.0, 1, D(2013, 1, 2)),
    ("DUP", 1.0, 99.0, 1.0, 0.5, 500.0, 1, None),
]

SUMMARY_EXPECTED = [
    ("BBB", D(2015, 2, 2), D(2018, 8, 24), -25.0, 22.0, 14.0),
    ("ONE", D(2018, 8, 24), D(2018, 8, 24), 0.0, 6.0, 4.0),
    ("AAA", D(2016, 1, 4), D(2018, 6, 29), 20.0, 100.5, 9.5),
    ("DUP", D(2012, 1, 3), D(2012, 12, 31), 50.0, 13.0, 7.0),
    ("ZER", D(2010, 1, 4), D(2010, 12, 31), None, 3.0, 0.0),
]


def test_ticker_summary_fixture(spark):
    out = ticker_summary(prices_df(spark, SUMMARY_ROWS)).collect()
    assert_rows_match(out, SUMMARY_EXPECTED, ordered=True)


def test_ticker_summary_ignores_input_order(spark):
    df = prices_df(spark, SUMMARY_ROWS[::-1]).repartition(7)
    assert_rows_match(ticker_summary(df).collect(), SUMMARY_EXPECTED, ordered=True)


def test_ticker_summary_limit(spark):
    out = ticker_summary(prices_df(spark, SUMMARY_ROWS), limit=2).collect()
    assert_rows_match(out, SUMMARY_EXPECTED[:2], ordered=True)


# Company rows and prices invented for the tests.
STOCK_ROWS = [
    ("AAA", "NYSE", 'ALPHA "A", INC.', "TECHNOLOGY", "SOFTWARE"),
    ("BBB", "NASDAQ", "BETA CORP", "TECHNOLOGY", "HARDWARE"),
    ("CCC", "NYSE", "GAMMA", "HEALTH CARE", "DRUGS"),
    ("DDD", "NYSE", "DELTA", "HEALTH CARE", "DRUGS"),
    ("DDD", "NYSE", "DELTA", "HEALTH CARE", "DRUGS"),
    ("NAA", "NYSE", "SOME FUND", "N/A", "N/A"),
    ("EMP", "NYSE", "EMPTY", "", None),
]

SECTOR_PRICES = [
    ("AAA", D(2008, 12, 31), 1.0, 999),
    ("AAA", D(2009, 1, 2), 10.0, 100),
    ("AAA", D(2009, 12, 31), 15.0, 100),
    ("BBB", D(2009, 3, 2), 100.0, 500),
    ("BBB", D(2009, 11, 30), 110.0, 500),
    ("AAA", D(2018, 1, 2), 10.0, 50),
    ("AAA", D(2018, 12, 31), 12.0, 50),
    ("BBB", D(2018, 1, 2), 50.0, 60),
    ("BBB", D(2018, 12, 31), 60.0, 40),
    ("AAA", D(2019, 1, 2), 99.0, 999),
    ("CCC", D(2010, 1, 4), 20.0, 10),
    ("CCC", D(2010, 12, 31), 18.0, 10),
    ("DDD", D(2010, 1, 4), 40.0, 5),
    ("DDD", D(2010, 12, 31), 20.0, 5),
    ("NAA", D(2009, 1, 2), 7.0, 7),
    ("ORP", D(2009, 1, 2), 7.0, 7),
    ("EMP", D(2009, 1, 2), 7.0, 7),
]

SECTOR_EXPECTED = [
    ("HEALTH CARE", 2010, -36.67, "CCC", -10.0, "CCC", 20),
    ("TECHNOLOGY", 2009, 13.64, "AAA", 50.0, "BBB", 1000),
    ("TECHNOLOGY", 2018, 20.0, "AAA", 20.0, "AAA", 100),
]


# Monthly series invented for the tests: (ticker, first_day, delta, dec_delta, skip_month).
PAIR_SPEC = [
    ("A", 1, 1.0, 1.0, 0),
    ("B", 1, 1.5, 1.5, 0),
    ("C", 1, 2.0, 2.0, 0),
    ("D", 1, 1.0, 9.0, 0),
    ("E", 1, 1.0, 1.0, 6),
    ("G", 1, 0.45, 0.45, 0),
    ("H", 2, 20.0, 20.0, 0),
]


def pair_prices(spark):
    rows = []
    for ticker, first_day, delta, dec_delta, skip in PAIR_SPEC:
        for month in range(1, 13):
            if month == skip:
                continue
            last = 100.0 + (dec_delta if month == 12 else delta)
            rows.append((ticker, D(2017, month, first_day), 100.0, 1))
            rows.append((ticker, D(2017, month, 28), last, 1))
    return short_prices(spark, rows)


def pairs_of(df):
    return sorted({(r.ticker_a, r.ticker_b) for r in df.collect()})


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        ({}, [("A", "B"), ("B", "C")]),
        ({"inclusive": False}, []),
        ({"both_directions": True}, [("A", "B"), ("B", "A"), ("B", "C"), ("C", "B")]),
        ({"tolerance": 0.6, "inclusive": False}, [("A", "B"), ("A", "G"), ("B", "C")]),
        (
            {"tolerance": 0.6, "inclusive": False, "days": MONTH_EDGE_DAYS},
            [("A", "B"), ("A", "G"), ("B", "C"), ("G", "H")],
        ),
    ],
)
def test_similar_pairs_fixture(spark, kwargs, expected):
    out = similar_pairs(pair_prices(spark), **kwargs)
    assert pairs_of(out) == expected
    assert out.count() == 12 * len(expected)


def test_similar_pairs_rows_are_months_in_order(spark):
    rows = similar_pairs(pair_prices(spark)).collect()
    assert [r.month for r in rows[:12]] == list(range(1, 13))
    assert all(r.pct_a == 1.0 and r.pct_b == 1.5 for r in rows[:12])


def test_similar_pairs_rejects_negative_tolerance(spark):
    with pytest.raises(ValueError):
        similar_pairs(pair_prices(spark), tolerance=-0.1)


def test_similar_pairs_zero_tolerance_pairs_equal_profiles(spark):
    prices = pair_prices(spark)
    twin = prices.where(F.col("ticker") == "A").withColumn("ticker", F.lit("A2"))
    out = similar_pairs(prices.unionByName(twin), tolerance=0.0)
    assert pairs_of(out) == [("A", "A2")]
