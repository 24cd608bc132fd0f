"""Jobs that replace what they read, joins on either side of their size limit, and pairs with known answers."""

import datetime as dt

import pytest

from tickerlens.operators.joins import SAFE_JOINS, keyed_join
from tickerlens.plans import jobs, pairs
from tickerlens.schemas import PRICES
from tickerlens.sources.sinks import materialize
from tickerlens.streaming.feed import read_latest_bars


@pytest.mark.parametrize("how", SAFE_JOINS)
def test_keyed_join_returns_the_same_rows_beyond_the_limit(spark, how):
    big = spark.createDataFrame([(k, i) for i in range(40) for k in (1, 2, None)], "k int, i int")
    small = spark.createDataFrame([(1, "a"), (3, "c")], "k int, v string")
    rows = [sorted(map(repr, keyed_join(big, small, ["k"], how, broadcast_rows=limit).collect())) for limit in (10, 0)]
    assert rows[0] == rows[1] and rows[0]


def test_keyed_join_refuses_joins_that_return_unmatched_small_rows(spark):
    with pytest.raises(ValueError):
        keyed_join(spark.range(1), spark.range(1), ["id"], "full")


def test_a_table_can_be_replaced_by_what_is_made_from_it(spark, workdir):
    path = f"{workdir}/prices table"
    spark.range(5).write.parquet(path)
    for expected in (6, 7):
        table = spark.read.parquet(path)
        assert materialize(table.union(spark.range(1)), path).count() == expected


def flat_prices(changes, year=2017):
    """Two closes a month for each ticker, 100 and then 100 plus the month's change."""
    return [
        (ticker, 1.0, close, close, 1.0, 1.0, 1, dt.date(year, month, day))
        for ticker, change in changes.items()
        for month in range(1, 13)
        for day, close in ((3, 100.0), (20, 100.0 + change + month / 8))
    ]


def test_known_similar_pairs_in_every_form(spark):
    prices = spark.createDataFrame(flat_prices({"AA": 0.0, "BB": 0.25, "CC": 0.4375, "DD": 9.0, "EE": 1e20}), PRICES)
    expected = {("AA", "BB"), ("AA", "CC"), ("BB", "CC")}
    both = expected | {(b, a) for a, b in expected}
    nested = pairs.similar_pairs_nested(prices).collect()
    assert {(r["ticker_a"], r["ticker_b"]) for r in nested} == expected
    assert {tuple(r) for r in pairs.twelve_month_pairs(prices).collect()} == {(a, b, 12) for a, b in both}
    assert {r[:2] for r in pairs.similar_profile_pairs(prices).collect()} == expected
    labelled = pairs.similar_pairs_labelled(prices).collect()
    assert len(labelled) == 36 and {a + " - " + b for a, b in expected} <= {v for r in labelled for v in r}
    ordered = [(r["ticker_a"], r["ticker_b"], r["month"]) for r in pairs.similar_pairs(prices).collect()]
    assert ordered == sorted((a, b, m) for a, b in expected for m in range(1, 13))
    sweep = dict(pairs.pairs_by_tolerance(prices, [0.1, 0.3, 0.5]).collect())
    assert list(sweep.values()) == [0, 2, 3]


def test_quarantine_of_an_empty_feed(spark, workdir):
    feed = f"{workdir}/feed"
    spark.createDataFrame([], "seq long, file_name string, line_no long, arrived_at timestamp, line string").write.parquet(feed)
    assert jobs.feed_quarantine_job(spark, feed, f"{workdir}/out").count() == 0


def test_latest_bar_survives_a_new_checkpoint(spark, workdir):
    columns = "ticker string, open double, close double, adj_close double, low double, high double, volume long, date date, seq long"
    for batch, seq in ((1, 3), (0, 4)):  # batch numbers start again with a new checkpoint
        row = ("A", 1.0, float(seq), 1.0, 1.0, 1.0, 1, dt.date(2019, 7, 1), seq)
        spark.createDataFrame([row], columns).write.parquet(f"{workdir}/bars/batch_id={batch}")
    assert [r["seq"] for r in read_latest_bars(spark, f"{workdir}/bars").collect()] == [4]
