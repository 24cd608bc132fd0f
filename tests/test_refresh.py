"""Jobs that refresh stored tables, on small tables with known answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from support import assert_rows_match
from tickerlens.__main__ import main as cli
from tickerlens.operators.groups import linked_groups
from tickerlens.operators.history import company_history
from tickerlens.plans import refresh
from tickerlens.plans.pairs import profile_pairs
from tickerlens.plans.summary import ticker_year_summary
from tickerlens.schemas import COMPANIES, COMPANY_COLUMNS, PRICES
from tickerlens.sources.folders import live_parts
from tickerlens.sources.tables import read_companies, read_prices


def rows_of(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def bar(ticker, day, close, volume=1):
    return ticker, 1.0, float(close), 1.0, 1.0, 1.0, volume, dt.date.fromisoformat(day)


@pytest.fixture()
def market(spark, workdir):
    """Made-up tables and landed lines of two tickers and their sectors."""
    prices = [bar("AA", "2017-01-03", 10), bar("AA", "2017-06-01", 12), bar("AA", "2018-01-02", 5), bar("BB", "2018-02-01", 7, 9)]
    prices += [("AA", 1.0, 2.0, 1.0, 1.0, 1.0, 1, None)]
    feed = ["ticker,open,close,adj_close,low,high,volume,date", " ", "AA,1,20,1,1,1,3,2018-01-02", "AA,1,30,1,1,1,3,2018-12-03",
            "CC,1,4,1,1,1,3,2018-12-03", "CC,1,4,1,1,1,3,03/12/2018", "CC,1,4", ",1,4,1,1,1,3,2018-12-03", "BB,x,8,1,1,1,,2018-02-01"]
    companies = [("AA", "NYSE", "A", "TECH", "I"), ("BB", "NYSE", "B, INC", "TECH", "I"), ("BB", "NYSE", "B, INC", "TECH", "I")]
    updates = ["ticker,exchange,name,sector,industry", "", 'BB,NYSE,"B ""2"", INC",ENERGY,I', 'CC,NYSE,"C,ENERGY,I', "CC,NYSE,C", ",NYSE,C,ENERGY,I", "CC,NYSE,C,ENERGY,I"]
    tables = {name: f"{workdir}/{name}.parquet" for name in ("prices", "companies", "feed", "updates")}
    spark.createDataFrame(prices, PRICES).write.parquet(tables["prices"])
    spark.createDataFrame(companies, COMPANIES).write.parquet(tables["companies"])
    when = dt.datetime(2019, 1, 1)
    spark.createDataFrame([(i, "f", i, when, x) for i, x in enumerate(feed)], "seq long, file_name string, line_no long, arrived_at timestamp, line string").write.parquet(tables["feed"])
    spark.createDataFrame([("f", i, when, x) for i, x in enumerate(updates)], "file_name string, line_no long, arrived_at timestamp, line string").write.parquet(tables["updates"])
    return tables


def test_market_refresh_in_place_accounts_for_every_line(spark, workdir, market):
    inputs = (market["prices"], market["companies"], market["feed"], market["updates"])
    found = refresh.market_data_refresh_job(spark, *inputs, f"{workdir}/out", market["prices"], market["companies"])
    assert rows_of(found) == [("companies", 7, 1, 1, 3, 2, 1, 1, 3), ("prices", 9, 1, 1, 3, 4, 2, 2, 7)]
    reasons = {s: sorted(r["reason"] for r in spark.read.parquet(f"{workdir}/out/quarantine/{s}").collect()) for s in ("prices", "companies")}
    assert reasons == {"prices": ["field_count", "no_date", "no_ticker"], "companies": ["field_count", "no_ticker", "quoting"]}
    assert sorted(os.listdir(f"{workdir}/out/reports")) == ["sector_years", "similar_pairs", "ticker_summary"]
    tables = [rows_of(read(spark, path)) for read, path in ((read_prices, inputs[0]), (read_companies, inputs[1]))]
    again = refresh.market_data_refresh_job(spark, *inputs, f"{workdir}/out", market["prices"], market["companies"])
    assert [tuple(r)[-3:] for r in again.orderBy("source").collect()] == [(2, 0, 3), (4, 0, 7)]
    assert tables == [rows_of(read(spark, path)) for read, path in ((read_prices, inputs[0]), (read_companies, inputs[1]))]


def test_month_merge_rewrites_only_touched_months(spark, workdir, market, monkeypatch):
    table = f"{workdir}/by-month"
    refresh.store_prices_by_month(read_prices(spark, market["prices"]), table)
    before, rows = live_parts(spark, table), rows_of(refresh.read_prices_by_month(spark, table))
    monkeypatch.setattr(refresh, "publish", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stopped when all new months are stored
        refresh.price_table_month_merge_job(spark, table, market["feed"])
    monkeypatch.undo()
    assert rows_of(refresh.read_prices_by_month(spark, table)) == rows
    account = rows_of(refresh.price_table_month_merge_job(spark, table, market["feed"]))
    assert account == sorted([(None, None, 1, 1, 0, 0, False), (2017, 1, 1, 1, 0, 0, False), (2017, 6, 1, 1, 0, 0, False),
                              (2018, 1, 1, 1, 1, 0, True), (2018, 2, 1, 1, 1, 0, True), (2018, 12, 0, 2, 0, 2, True)], key=repr)
    after = live_parts(spark, table)
    assert {part for part in after if after[part] != before.get(part)} == {f"year=2018/month={m}" for m in (1, 2, 12)}
    merged = rows_of(refresh.read_prices_by_month(spark, table))
    refresh.price_table_month_merge_job(spark, table, market["feed"])
    assert rows_of(refresh.read_prices_by_month(spark, table)) == merged and len(merged) == 7


def test_month_merge_compares_only_rows_of_landed_days(spark, workdir, monkeypatch):
    table, feed, compared = f"{workdir}/by-month", f"{workdir}/feed.parquet", []
    again = [bar("AA", "2018-01-02", 5)] * 2 + [bar(None, "2018-01-02", 6)] + [bar("AA", "2018-01-03", 7)] * 2 + [bar(None, "2018-01-03", 8)]
    refresh.store_prices_by_month(spark.createDataFrame([*again, bar("BB", "2018-01-02", 9), ("AA", *bar("AA", "2018-01-02", 5)[1:7], None)], PRICES), table)
    spark.createDataFrame([(1, "AA,1,20,1,1,1,1,2018-01-02"), (2, "CC,1,30,1,1,1,1,2018-01-02")], "seq long, line string").write.parquet(feed)
    upsert = refresh.upsert
    monkeypatch.setattr(refresh, "upsert", lambda rows, *others: compared.extend(rows.collect()) or upsert(rows, *others))
    account = rows_of(refresh.price_table_month_merge_job(spark, table, feed))
    assert {row["date"].day for row in compared} == {2} and len(compared) == 4
    assert account == [(2018, 1, 7, 7, 1, 1, True), (None, None, 1, 1, 0, 0, False)]
    merged = [(r["ticker"], r["date"] and r["date"].day, r["close"]) for r in refresh.read_prices_by_month(spark, table).collect()]
    kept = [("AA", 3, 7.0), ("AA", 3, 7.0), (None, 3, 8.0), (None, 2, 6.0), ("BB", 2, 9.0), ("AA", None, 5.0)]
    assert sorted(merged, key=repr) == sorted([*kept, ("AA", 2, 20.0), ("CC", 2, 30.0)], key=repr)


def test_yearly_figures_equal_a_full_rebuild(spark, workdir, market):
    inputs = (market["prices"], market["companies"], market["feed"], market["updates"])
    found = {(r["ticker"], r["year"]): r for r in refresh.ticker_year_refresh_job(spark, *inputs, f"{workdir}/years").collect()}
    assert set(found) == {("AA", 2018), ("BB", 2018), ("CC", 2018)}
    aa = found["AA", 2018]
    assert (aa["landed_dates"], aa["old_first_close"], aa["new_first_close"], aa["new_last_close"], aa["new_volume"]) == (2, 5.0, 20.0, 30.0, 6)
    assert found["CC", 2018]["old_volume"] is None
    refresh.market_data_refresh_job(spark, *inputs, f"{workdir}/out")
    merged = read_prices(spark, f"{workdir}/out/tables/prices")
    stored = refresh.read_parts(spark, f"{workdir}/years/figures", refresh.YEAR_FIGURES)
    assert_rows_match(stored.collect(), ticker_year_summary(merged).collect())
    again = refresh.ticker_year_refresh_job(spark, *inputs, f"{workdir}/years").collect()
    assert all(r["old_last_close"] == r["new_last_close"] for r in again) and len(again) == 3


def monthly_bars(changes, year):
    """Two closes a month for each ticker: 100, and 100 plus its change."""
    return [bar(t, f"{year}-{m:02d}-{day}", 100 + x * (day == 20)) for t, x in changes.items() for m in range(1, 13) for day in (10, 20)]


def test_refreshed_pairs_equal_a_full_join(spark, workdir):
    prices, feed = f"{workdir}/prices.parquet", f"{workdir}/feed.parquet"
    old = monthly_bars({"AA": 1, "BB": 1.25, "CC": 5, "DD": 5.25, "EE": 9}, 2018) + monthly_bars({"AA": 1, "BB": 1}, 2017)
    spark.createDataFrame(old, PRICES).write.parquet(prices)
    # CC leaves DD in June, EE moves next to BB, FF is new, and DD is landed again as it was.
    landed = [("CC", "2018-06-20", 190)] + [("DD", "2018-06-20", 105.25)]
    landed += [(t, f"2018-{m:02d}-{d}", 100 + 1.5 * (d == 20)) for t in ("EE", "FF") for m in range(1, 13) for d in (10, 20)]
    lines = [(i, f"{t},1,{close},1,1,1,1,{day}") for i, (t, day, close) in enumerate(landed)]
    spark.createDataFrame(lines, "seq long, line string").write.parquet(feed)
    found = {tuple(r)[:4]: r["new_gap"] for r in refresh.similar_pairs_refresh_job(spark, prices, feed, f"{workdir}/out").collect()}
    added = {(2018, a, b, "added") for a, b in (("AA", "EE"), ("AA", "FF"), ("BB", "EE"), ("BB", "FF"), ("EE", "FF"))}
    assert set(found) == added | {(2017, "AA", "BB", "kept"), (2018, "AA", "BB", "kept"), (2018, "CC", "DD", "removed")}
    assert found[2018, "CC", "DD", "removed"] == pytest.approx(84.75) and found[2018, "AA", "BB", "kept"] == pytest.approx(0.25)
    merged = refresh.merge_quotes(read_prices(spark, prices), refresh.parse_price_lines(spark.read.parquet(feed), keep=("seq",)))
    stored = refresh.read_parts(spark, f"{workdir}/out/pairs", refresh.STORED_PAIRS, [f"pairs:_year={y}" for y in (2017, 2018)])
    columns = ["year", "ticker_a", "ticker_b", "profile_a", "profile_b"]
    assert_rows_match(stored.collect(), profile_pairs(merged, None).select(columns).collect())
    again = refresh.similar_pairs_refresh_job(spark, prices, feed, f"{workdir}/out").collect()
    assert {r["status"] for r in again} == {"kept"} and len(again) == 7


def test_history_of_a_company(spark):
    listed = [("AA", "X", "a", "S", None), ("BB", "X", "b", "S", "I"), ("BB", "X", "b", "T", "I"), ("CC", "X", "c", "S", "I"), ("CC", "X", "c", "S", "I")]
    day = [dt.datetime(2019, 7, d) for d in range(1, 5)]
    sent = [
        (day[0], 1, ("AA", "X", "a", "S", None)),  # as listed: opens nothing
        (day[1], 1, ("AA", "X", "wrong", "S", None)), (day[1], 2, ("AA", "X", "new", "S", None)),
        (day[2], 1, ("AA", "X", "new", "S", None)), (day[3], 1, ("AA", "X", "a", "S", None)),
        (day[0], 3, ("BB", "X", "b", "S", "I")),  # one of two listed records: closes both
        (day[1], 3, ("DD", "X", "d", "S", "I")), (day[2], 3, (None, "X", "d", "S", "I")),
    ]  # made up for the test
    columns = "file_name string, arrived_at timestamp, line_no long, " + ", ".join(f"{c} string" for c in COMPANY_COLUMNS)
    updates = spark.createDataFrame([("f", when, no, *record) for when, no, record in sent], columns)
    found = [(r["ticker"], r["name"], r["sector"], r["valid_from"], r["valid_to"]) for r in company_history(spark.createDataFrame(listed, COMPANIES), updates).collect()]
    assert sorted(found, key=repr) == sorted([
        ("AA", "a", "S", None, day[1]), ("AA", "new", "S", day[1], day[3]), ("AA", "a", "S", day[3], None),
        ("BB", "b", "S", None, day[0]), ("BB", "b", "T", None, day[0]), ("BB", "b", "S", day[0], None),
        ("CC", "c", "S", None, None), ("DD", "d", "S", day[1], None),
    ], key=repr)


def test_groups_of_chains_and_hubs(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    hub = [("hub", f"leaf{i}") for i in range(30)]
    pairs = spark.createDataFrame([*chain, *hub, ("x", "x"), ("x", None), ("b", "a")], "ticker_a string, ticker_b string")
    found = {r["name"]: (r["group_name"], r["group_size"]) for r in linked_groups(pairs).collect()}
    expected = {f"n{i:03d}": ("n000", 41) for i in range(41)} | {name: ("hub", 31) for pair in hub for name in pair}
    assert found == expected | {"a": ("a", 2), "b": ("a", 2)}
    assert linked_groups(pairs.limit(0)).count() == 0


def test_refresh_commands(spark, workdir, market):
    months, history = f"{workdir}/months", f"{workdir}/history"
    assert cli(["merge-months", "--from-table", market["prices"], "--prices", months, "--input", market["feed"]]) == 0
    assert refresh.read_prices_by_month(spark, months).count() == 7
    assert cli(["company-history", "--companies", market["companies"], "--company-lines", market["updates"], "--output", history]) == 0
    assert spark.read.parquet(history).where("valid_to IS NULL").count() == 3
