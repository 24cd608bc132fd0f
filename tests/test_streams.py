"""Streams over landed price files: results, restarts and retried batches."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from support import assert_rows_match, sf_dir
from tickerlens.__main__ import main as cli
from tickerlens.plans.summary import ticker_summary
from tickerlens.schemas import PRICE_COLUMNS
from tickerlens.sources.landed import parse_price_lines
from tickerlens.streaming import feed as streams

FEED = os.path.join(sf_dir("odd"), "quote_feed.parquet")


def land(spark, landing, lo, hi):
    """Deliver the feed lines with lo < seq <= hi as new files in the landing folder."""
    lines = spark.read.parquet(FEED).where((F.col("seq") > lo) & (F.col("seq") <= hi))
    lines.repartition(3).write.mode("append").parquet(landing)


def expected_summary(spark):
    rows = parse_price_lines(spark.read.parquet(FEED), keep=())
    return ticker_summary(rows).collect()


def test_summary_stream_survives_restart(spark, workdir):
    landing, table, checkpoint = (os.path.join(workdir, n) for n in ("landing", "table", "checkpoint"))
    top = spark.read.parquet(FEED).agg(F.max("seq")).first()[0]
    land(spark, landing, 0, top // 2)
    streams.start_feed_summary(spark, landing, table, checkpoint, files_per_trigger=1).awaitTermination()
    first_batches = len(os.listdir(table))
    land(spark, landing, top // 2, top)
    streams.start_feed_summary(spark, landing, table, checkpoint, files_per_trigger=1).awaitTermination()
    assert len(os.listdir(table)) > first_batches
    got = streams.read_feed_summary(spark, table).collect()
    assert_rows_match(got, expected_summary(spark))


def test_rerun_without_new_files_changes_nothing(spark, workdir):
    landing, table, checkpoint = (os.path.join(workdir, n) for n in ("landing", "table", "checkpoint"))
    land(spark, landing, 0, 10**12)
    streams.start_latest_bars(spark, landing, table, checkpoint).awaitTermination()
    before = sorted(os.listdir(table))
    streams.start_latest_bars(spark, landing, table, checkpoint).awaitTermination()
    assert sorted(os.listdir(table)) == before


def test_stream_command_line(spark, workdir):
    landing, table, checkpoint = (os.path.join(workdir, n) for n in ("landing", "table", "checkpoint"))
    land(spark, landing, 0, 10**12)
    assert cli(["summary-stream", "--input", landing, "--table", table, "--checkpoint", checkpoint]) == 0
    assert_rows_match(streams.read_feed_summary(spark, table).collect(), expected_summary(spark))


def test_tables_read_empty_before_the_first_batch(spark, workdir):
    landing, table, checkpoint = (os.path.join(workdir, n) for n in ("landing", "table", "checkpoint"))
    os.mkdir(landing)
    streams.start_latest_bars(spark, landing, table, checkpoint).awaitTermination()
    bars = streams.read_latest_bars(spark, table)
    assert bars.columns == [*PRICE_COLUMNS, "seq"] and bars.count() == 0


def test_a_mistyped_table_path_is_an_error(spark, workdir):
    with pytest.raises(AnalysisException):
        streams.read_feed_summary(spark, os.path.join(workdir, "nothing")).count()
