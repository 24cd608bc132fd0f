"""Whole jobs: written output, reruns and text inputs."""

from __future__ import annotations

import os

from support import assert_rows_match, sf_dir
from tickerlens.__main__ import main as cli
from tickerlens.plans import jobs
from tickerlens.plans.summary import ticker_summary
from tickerlens.sources.sinks import read_report
from tickerlens.sources.tables import read_prices
from tickerlens.schemas import TICKER_SUMMARY

SMALL = sf_dir("sf0.001")


def test_summary_job_writes_csv_and_rerun_replaces_it(spark, workdir):
    prices = f"{SMALL}/quotes.parquet"
    out = os.path.join(workdir, "summary")
    first = jobs.ticker_summary_job(spark, prices, out).collect()
    second = jobs.ticker_summary_job(spark, prices, out).collect()
    assert first == second
    assert_rows_match(first, ticker_summary(read_prices(spark, prices)).collect(), ordered=True)
    header = open([os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".csv")][0]).readline()
    assert header.strip() == "ticker,first_date,last_date,pct_change,max_high,min_low"


def test_malformed_price_lines_are_dropped(spark, workdir):
    path = os.path.join(workdir, "prices_raw.csv")
    # Made-up price file with a repeated header, a blank line, short and long lines.
    with open(path, "w") as fh:
        fh.write("ticker,open,close,adj_close,low,high,volume,date\n")
        fh.write("AAA,1,2,2,1,3,10,2019-07-01\n")
        fh.write("\n")
        fh.write("ticker,open,close,adj_close,low,high,volume,date\n")
        fh.write("BBB,1,2,2,1,3,10\n")
        fh.write("CCC,1,2,2,1,3,10,2019-07-01,\n")
        fh.write("DDD,x,2,2,1,3,10,2019-07-02\n")
    rows = read_prices(spark, path, drop_malformed=True).collect()
    assert [(r.ticker, r.open, r.close) for r in rows] == [("AAA", 1.0, 2.0), ("DDD", None, 2.0)]


def test_tuple_dump_text_files(spark, workdir):
    dump = os.path.join(workdir, "join_object")
    os.makedirs(dump)
    # Made-up saved records.
    with open(os.path.join(dump, "part-00000"), "w") as fh:
        fh.write("('AAA', 20.0, 1500.0, '2010-01-04', 'HEALTH CARE')\n\n")
        fh.write("('BBB', None, 12.0, '2011-02-03', 'ENERGY')  \n")
    out = jobs.tuple_dump_to_csv_job(spark, dump, os.path.join(workdir, "records"))
    got = sorted((r.ticker, r.close, r.volume, str(r.date), r.sector) for r in out.collect())
    assert got == [("AAA", 20.0, 1500.0, "2010-01-04", "HEALTH CARE"), ("BBB", None, 12.0, "2011-02-03", "ENERGY")]


def test_command_line_summary(spark, workdir):
    out = os.path.join(workdir, "cli-summary")
    assert cli(["ticker-summary", "--input", f"{SMALL}/quotes.parquet", "--output", out]) == 0
    assert read_report(spark, out, TICKER_SUMMARY).count() == read_prices(spark, f"{SMALL}/quotes.parquet").select("ticker").distinct().count()


def test_quote_merge_rerun_gives_the_same_table(spark, workdir):
    quotes, feed = f"{SMALL}/quotes.parquet", f"{SMALL}/quote_feed.parquet"
    out = os.path.join(workdir, "merged")
    first = sorted(map(tuple, jobs.quote_feed_upsert_job(spark, quotes, feed, out).collect()), key=repr)
    second = sorted(map(tuple, jobs.quote_feed_upsert_job(spark, quotes, feed, out).collect()), key=repr)
    assert first == second
    keys = {(r[0], r[-1]) for r in first}
    assert len(first) >= len(keys)


def test_table_commands_load_merge_in_place_and_quarantine(spark, workdir):
    feed, lines = f"{SMALL}/quote_feed.parquet", f"{SMALL}/company_lines.parquet"
    prices, companies, kinds = (os.path.join(workdir, n) for n in ("prices", "companies", "kinds"))
    assert cli(["load-prices", "--input", feed, "--output", prices]) == 0
    assert cli(["load-companies", "--input", lines, "--output", companies]) == 0
    assert cli(["quarantine", "--input", feed, "--output", kinds]) == 0
    assert spark.read.parquet(companies).count() > 0
    assert jobs.loaded_price_rows(spark, kinds).count() > 0
    for command, landed, table, keys in (
        ("merge-prices", feed, prices, ["ticker", "date"]),
        ("merge-companies", lines, companies, ["ticker"]),
    ):
        for _ in range(2):
            assert cli([command, "--input", landed, "--table", table, "--output", table]) == 0
        merged = spark.read.parquet(table).dropna(subset=keys)
        assert merged.count() == merged.select(*keys).distinct().count() > 0
