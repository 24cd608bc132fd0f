"""Parsing of landed price lines, company lines and tuple records.

Every line here is made up for the tests, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt
import os

from tickerlens.plans.jobs import feed_quarantine_job, loaded_price_rows
from tickerlens.sources.landed import (
    loadable_price_lines,
    parse_company_lines,
    parse_price_lines,
    quarantine_price_lines,
    resent_lines,
)
from tickerlens.sources.tuple_dump import parse_tuple_lines

FEED_LINES = [
    "ticker,open,close,adj_close,low,high,volume,date",
    "AAA,1.5,2,2,1,2.5,100,2019-07-01",
    "  BBB,-1.25,3.0,3.0,1.0,4.0,7,2019-07-02 \t",
    "",
    "   ",
    "CCC,1,2,3,4,5,6",
    "CCC,1,2,3,4,5,6,2019-07-01,",
    "DDD,N/A,2,2,1,2.5,100,2019-07-01",
    "EEE,1.,2,2,1,2.5,100,2019-07-01",
    "FFF,1,2,2,1,2.5,1.5,07/01/2019",
    "GGG,,,,,,,",
    ",1,2,2,1,2.5,100,2019-07-01",
    "HHH,1,2,2,1,2.5,100,2019-02-30",
    "AAA,1.5,2,2,1,2.5,100,2019-07-01",
    "ticker,junk",
    "ERROR upstream timeout; partial file follows",
]


def feed_df(spark):
    rows = [(i + 1, "drop/prices_20190701.csv", i + 1, dt.datetime(2019, 7, 1, 22), line)
            for i, line in enumerate(FEED_LINES)]
    return spark.createDataFrame(rows, "seq bigint, file_name string, line_no bigint, arrived_at timestamp, line string")


def test_price_lines_are_parsed_with_fixed_schema(spark):
    rows = {r.line_no: r for r in parse_price_lines(feed_df(spark)).collect()}
    assert sorted(rows) == [2, 3, 8, 9, 10, 11, 12, 13, 14]
    assert rows[2].open == 1.5 and rows[2].volume == 100 and rows[2].date == dt.date(2019, 7, 1)
    assert rows[3].ticker == "BBB" and rows[3].open == -1.25 and rows[3].date == dt.date(2019, 7, 2)
    assert rows[8].open is None and rows[8].close == 2.0
    assert rows[9].open is None
    assert rows[10].volume is None and rows[10].date is None
    assert all(getattr(rows[11], c) is None for c in ("open", "close", "volume", "date"))
    assert rows[12].ticker is None
    assert rows[13].date is None


def test_quarantine_lists_each_failed_line_once(spark):
    got = {r.line_no: r.reason for r in quarantine_price_lines(feed_df(spark)).collect()}
    assert got == {
        4: "blank",
        5: "blank",
        6: "field_count",
        7: "field_count",
        8: "bad_value",
        9: "bad_value",
        10: "bad_value",
        12: "bad_value",
        13: "bad_value",
        16: "field_count",
    }
    loaded = {r.line_no for r in loadable_price_lines(feed_df(spark)).collect()}
    assert loaded == {2, 3, 11, 14}


def test_quarantine_keeps_untrimmed_text(spark):
    rows = {r.line_no: r.line for r in quarantine_price_lines(feed_df(spark)).collect()}
    assert rows[5] == "   "


def test_resent_lines_point_at_first_arrival(spark):
    got = [(r.seq, r.first_seq) for r in resent_lines(feed_df(spark)).collect()]
    assert got == [(14, 2)]


COMPANY_LINES = [
    "ticker,exchange,name,sector,industry",
    'AAA,NYSE,"ALPHA ""A"", INC.",TECHNOLOGY,SOFTWARE',
    '"BBB","NASDAQ","Beta, Corp","HEALTH CARE","DRUGS"',
    "CCC,NYSE,Gamma,N/A,N/A",
    "DDD,NYSE,Delta,,",
    "EEE,NYSE,Eps,FINANCE",
    'FFF,NYSE,"Unbalanced,FINANCE,BANKS',
    'GGG,NYSE,Ga"mma,FINANCE,BANKS',
    "",
    "HHH,NYSE,Émile Société,ENERGY ,OIL",
]


def test_company_lines_read_quoted_fields(spark):
    rows = [("drop/companies_201907.csv", i + 1, dt.datetime(2019, 8, 1), line) for i, line in enumerate(COMPANY_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, arrived_at timestamp, line string")
    got = {r.line_no: r for r in parse_company_lines(df).collect()}
    assert sorted(got) == [2, 3, 4, 5, 10]
    assert got[2].name == 'ALPHA "A", INC.'
    assert got[3].ticker == "BBB" and got[3].name == "Beta, Corp" and got[3].sector == "HEALTH CARE"
    assert got[4].sector == "N/A"
    assert got[5].sector is None and got[5].industry is None
    assert got[10].name == "Émile Société" and got[10].sector == "ENERGY "


def test_tuple_records(spark):
    lines = [
        "('ABCD', 20.0, 1500.0, '2010-01-04', 'HEALTH CARE')",
        "   ",
        "('EFG', None, 12.0, '2011-02-03', 'CONSUMER  GOODS')   ",
        "('ABCD', 20.0, 1500.0, '2010-01-04', 'HEALTH CARE')",
    ]
    df = spark.createDataFrame([("dump/part-00000", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = [tuple(r)[1:] for r in parse_tuple_lines(df).orderBy("line_no").collect()]
    assert got == [
        (1, "ABCD", 20.0, 1500.0, dt.date(2010, 1, 4), "HEALTH CARE"),
        (3, "EFG", None, 12.0, dt.date(2011, 2, 3), "CONSUMER  GOODS"),
        (4, "ABCD", 20.0, 1500.0, dt.date(2010, 1, 4), "HEALTH CARE"),
    ]


def test_quarantine_job_splits_every_line_once(spark, workdir):
    source = os.path.join(workdir, "feed.parquet")
    feed_df(spark).write.parquet(source)
    out = os.path.join(workdir, "classified")
    quarantined = {r.line_no: r.reason for r in feed_quarantine_job(spark, source, out).collect()}
    loaded = {r.line_no for r in loaded_price_rows(spark, out).collect()}
    assert quarantined == {r.line_no: r.reason for r in quarantine_price_lines(feed_df(spark)).collect()}
    assert loaded == {r.line_no for r in loadable_price_lines(feed_df(spark)).collect()}
    assert loaded.isdisjoint(quarantined) and len(loaded) + len(quarantined) == len(FEED_LINES) - 2
