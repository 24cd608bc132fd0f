"""Building blocks: the alternative pair route, sinks, period statistics and filters."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from support import assert_rows_match, sf_dir
from tickerlens.operators.filters import filter_days, filter_years, within
from tickerlens.operators.joins import hot_key_join, keyed_join
from tickerlens.operators.periods import boundary_rows, period_endpoints, price_extremes, trading_span, yearly_volume
from tickerlens.functions import month_label, print_number
from tickerlens.operators.similarity import (
    monthly_matches,
    monthly_profiles,
    pair_details,
    pair_month_map,
    pair_months,
    qualifying_pairs,
    similarity_join,
)
from tickerlens.schemas import PRICES
from tickerlens.operators.sectors import top_gainer, top_volume
from tickerlens.sources.landed import resent_lines
from tickerlens.sources.sinks import drop_table, formatted_lines, load_table, materialize, write_report
from tickerlens.sources.tables import read_prices


def test_monthly_match_route_equals_grid_join(spark):
    # Made up for the test: close changes, one pair apart in June only, and one ticker on its own.
    closes = {"AA": 1.0, "BB": 1.25, "CC": 1.5, "DD": 1.5, "EE": 8.0}
    rows = [(t, 2017, m, x + (t == "DD" and m == 6)) for t, x in closes.items() for m in range(1, 13)]
    changes = spark.createDataFrame(rows, "ticker string, year int, month int, pct_change double")
    matches = monthly_matches(changes, 0.5, both_directions=False)
    pairs = qualifying_pairs(matches, 12, group_cols=("year",))
    assert {(r["ticker_a"], r["ticker_b"], r["months"]) for r in pairs.collect()} == {("AA", "BB", 12), ("AA", "CC", 12), ("BB", "CC", 12)}
    details = pair_details(matches, pairs, group_cols=("year",))
    expected = [(2017, a, b, m, closes[a], closes[b]) for a, b in (("AA", "BB"), ("AA", "CC"), ("BB", "CC")) for m in range(1, 13)]
    assert_rows_match(details.collect(), expected)
    profiles = monthly_profiles(changes, ("year", "ticker"))
    assert_rows_match(pair_months(similarity_join(profiles, group_cols=("year",)), ("year",)).collect(), expected)
    nested = pair_month_map(similarity_join(profiles, group_cols=("year",))).where("ticker_b = 'BB'").first()["months"]
    assert nested == {m: [1.0, 1.25] for m in range(1, 13)}


def test_month_labels_and_printed_numbers(spark):
    labels = [r[0] for r in spark.range(0, 14).select(month_label("id")).collect()]
    assert labels == [None, "GEN", "FEB", "MAR", "APR", "MAG", "GIU", "LUG", "AGO", "SET", "OTT", "NOV", "DIC", None]
    printed = {20.0: "20.0", -36.67: "-36.67", 0.0: "0.0", 9.99e14: "999000000000000.0", 1e16: "1e+16", -1.25e20: "-1.25e+20", None: "None"}
    rows = spark.createDataFrame([(x,) for x in printed], "x double").select("x", print_number("x").alias("text")).collect()
    assert {r["x"]: r["text"] for r in rows} == printed


def test_materialize_and_catalog_tables(spark, workdir):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    stored = materialize(df, os.path.join(workdir, "t"))
    assert sorted(r.x for r in stored.collect()) == [0, 2, 4, 6, 8]
    again = materialize(df.where("id < 2"), os.path.join(workdir, "t"))
    assert again.count() == 2
    table = load_table(df, "tickerlens_test_table", os.path.join(workdir, "catalog_table"))
    assert table.count() == 5
    drop_table(spark, "tickerlens_test_table")
    assert not spark.catalog.tableExists("tickerlens_test_table")


def test_formatted_lines(spark):
    df = spark.createDataFrame([("A", 1.5)], "t string, v double")
    assert formatted_lines(df, "%s -> %.1f", "t", "v").first().value == "A -> 1.5"


def test_period_building_blocks(spark):
    # Invented rows: two tickers, repeated first date, a NULL close and a NULL volume.
    rows = [
        ("A", 1.0, 10.0, 10.0, 9.0, 11.0, 5, dt.date(2017, 1, 3)),
        ("A", 1.0, 12.0, 12.0, 8.0, 13.0, None, dt.date(2017, 1, 3)),
        ("A", 1.0, 15.0, 15.0, 14.0, 16.0, 7, dt.date(2017, 1, 31)),
        ("A", 1.0, None, 15.0, 1.0, 99.0, 7, dt.date(2017, 2, 1)),
        ("B", 1.0, 20.0, 20.0, 19.0, 21.0, 1, dt.date(2018, 5, 2)),
    ]
    prices = spark.createDataFrame(rows, PRICES)
    span = {r.ticker: (r.first_date, r.last_date) for r in trading_span(prices).collect()}
    assert span["A"] == (dt.date(2017, 1, 3), dt.date(2017, 1, 31))
    ends = {(r.ticker, r.year, r.month): (r.first_price, r.last_price) for r in period_endpoints(prices, "month").collect()}
    assert ends[("A", 2017, 1)] == (10.0, 15.0)
    assert {r.ticker: (r.max_high, r.min_low) for r in price_extremes(prices).collect()}["A"] == (16.0, 8.0)
    assert {(r.ticker, r.year): r.volume for r in yearly_volume(prices).collect()} == {("A", 2017): 12, ("B", 2018): 1}
    edges = sorted((r.edge, r.close) for r in boundary_rows(prices, "month").collect() if r.ticker == "A")
    assert edges == [("first", 10.0), ("first", 12.0), ("last", 15.0)]
    assert filter_years(prices, 2018, 2018).count() == 1
    assert filter_days(prices, (31,)).count() == 1
    got = spark.createDataFrame([(1.0, 1.5), (1.0, None)], "a double, b double").select(within("a", "b", 0.5).alias("w"))
    assert [r.w for r in got.collect()] == [True, False]


def test_write_report_with_template(spark, workdir):
    df = spark.createDataFrame([("A", 1.5), ("B", -2.0)], "t string, v double")
    out = os.path.join(workdir, "lines")
    write_report(df, out, template="%s\t%.2f %%")
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["A\t1.50 %", "B\t-2.00 %"]


def test_rankings_keep_all_ties(spark):
    members = spark.createDataFrame(
        [("S", 2018, "AAA", 20.0, 100), ("S", 2018, "BBB", 20.0, 100), ("S", 2018, "CCC", None, 5)],
        "sector string, year int, ticker string, pct_change double, volume bigint",
    )
    assert sorted(r.top_gainer for r in top_gainer(members, ties="all").collect()) == ["AAA", "BBB"]
    assert [r.top_gainer for r in top_gainer(members).collect()] == ["AAA"]
    assert sorted(r.top_volume_ticker for r in top_volume(members, ties="all").collect()) == ["AAA", "BBB"]


def test_keyed_join_salted_path_equals_plain_join(spark):
    # Invented rows: one hot key with most of the rows, a key listed twice on the small side.
    big = spark.createDataFrame(
        [("HOT", i, float(i)) for i in range(300)] + [("B", 1, 1.0), ("C", 2, 2.0), ("NONE", 3, 3.0)],
        "ticker string, n int, v double",
    )
    small = spark.createDataFrame([("HOT", "X"), ("B", "Y"), ("B", "Z"), ("C", "X")], "ticker string, sector string")
    expected = sorted(map(tuple, big.join(small, "ticker").collect()))
    for rows in (0, 10):
        got = sorted(map(tuple, keyed_join(big, small, ["ticker"], broadcast_rows=rows, salt_buckets=7).collect()))
        assert got == expected


def test_hot_key_paths_give_the_same_rows(spark):
    feed = spark.read.parquet(os.path.join(sf_dir("odd"), "quote_feed.parquet"))
    assert sorted(map(tuple, resent_lines(feed, hot_rows=1).collect())) == sorted(map(tuple, resent_lines(feed).collect()))
    prices = read_prices(spark, os.path.join(sf_dir("sf0.001"), "quotes.parquet"))
    forced = boundary_rows(prices, "month", hot_rows=3).collect()
    assert sorted(map(tuple, forced)) == sorted(map(tuple, boundary_rows(prices, "month").collect()))


def test_hot_key_join_spreads_a_hot_key(spark):
    # Invented rows: one key with 100 rows, two ordinary keys, one key without a partner.
    big = spark.createDataFrame([("H", i) for i in range(100)] + [("A", 1), ("B", 2), ("Z", 3)], "k string, n int")
    per_key = spark.createDataFrame([("H", "h", 100), ("A", "a", 1), ("B", "b", 1)], "k string, v string, rows bigint")
    got = hot_key_join(big, per_key, ["k"], "rows", capacity=7)
    assert got.columns == ["k", "n", "v"]
    assert sorted(map(tuple, got.collect())) == sorted([("H", i, "h") for i in range(100)] + [("A", 1, "a"), ("B", 2, "b")])
