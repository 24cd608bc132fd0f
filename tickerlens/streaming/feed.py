"""Structured Streaming over landed price lines.

The landed lines are read incrementally as a file stream. Each micro-batch is
summed up by itself, one row per key, so the streams carry no state that grows with
the keys ever seen. Each batch becomes a part of a versioned table
(see :mod:`tickerlens.sources.folders`), named after the stream and the batch: a
batch that is retried replaces its earlier try, and a stream that goes on with a
new checkpoint adds to what others have written. Readers merge all rows of a key by their
values: the bar with the largest ``seq``, the earliest and latest price, the extremes.
The order of batches and rows that come twice make no difference.

So that reading stays quick, every few parts of about the same size are merged
into one while the stream goes on, and rows that later ones supersede are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerlens.functions import pct_change, round_to
from tickerlens.operators.merge import latest_per_key
from tickerlens.schemas import PRICE_COLUMNS, PRICES, TICKER_SUMMARY
from tickerlens.sources.folders import folder_exists, fresh_name, last_version, live_parts, names_in, publish, read_parts
from tickerlens.sources.landed import parse_price_lines

# Columns of a landed price line as stored by the landing process.
LANDED_LINES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# The latest-bar table: a daily bar and the landing sequence number of its line.
LATEST_BARS = T.StructType([*PRICES.fields, T.StructField("seq", T.LongType())])

# The summary table keeps what summaries of the same ticker can be merged from.
SUMMARY_PARTS = (
    T.StructType()
    .add("ticker", "string")
    .add("first_date", "date")
    .add("first_close", "double")
    .add("last_date", "date")
    .add("last_close", "double")
    .add("max_high", "double")
    .add("min_low", "double")
)

# Parts of one level that are merged into one of the next; a table has a few parts a level.
MERGED_PARTS = 8


def landed_line_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the landed line files under ``path`` (Parquet), oldest files first."""
    reader = spark.readStream.schema(LANDED_LINES).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def replay_lines(lines: DataFrame, landing: str, files: int = 8) -> None:
    """Deliver stored lines once more to a landing folder, in ``files`` files by ascending ``seq``."""
    columns = LANDED_LINES.fieldNames()
    lines.select(*columns).repartitionByRange(files, "seq").sortWithinPartitions("seq").write.mode("append").parquet(landing)


def _stream_id(spark: SparkSession, checkpoint_path: str) -> str:
    """The id that Spark gave to the stream of a checkpoint when it was first started."""
    return json.loads(spark.read.text(f"{checkpoint_path}/metadata").first()[0])["id"]


def merge_parts(
    spark: SparkSession, table_path: str, schema: T.StructType, merged: Callable[[DataFrame], DataFrame], parts: int = MERGED_PARTS
) -> int:
    """Merge the parts of each level of a stream table once there are ``parts`` of them; returns how many were merged.

    Streams may write and readers read meanwhile. If it stops midway, the table
    stays as it was.
    """
    done = level = 0
    live = live_parts(spark, table_path)
    while level <= max((int(part.split("/")[0]) for part in live), default=-1):
        own = {part: folder for part, folder in live.items() if int(part.split("/")[0]) == level}
        if len(own) >= parts:
            folder = fresh_name("merged")
            merged(read_parts(spark, table_path, schema, own)).write.parquet(f"{table_path}/{folder}")
            publish(spark, table_path, {f"{level + 1}/{folder}": folder}, dropped=own)
            done += len(own)
            live = live_parts(spark, table_path)
        level += 1
    return done


def _batch_writer(
    updates: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint_path: str,
    merged: Callable[[DataFrame], DataFrame],
    parts: int,
):
    def write(lines: DataFrame, batch_id: int) -> None:
        spark, batch = lines.sparkSession, updates(lines)
        folder = fresh_name("batch")
        batch.write.parquet(f"{table_path}/{folder}")
        publish(spark, table_path, {f"0/{_stream_id(spark, checkpoint_path)}-{batch_id}": folder})
        merge_parts(spark, table_path, batch.schema, merged, parts)

    return write


def _read_log(spark: SparkSession, table_path: str, schema: T.StructType) -> DataFrame:
    """All rows of a stream's table.

    The table is empty from the start of its stream to the first batch; a path
    without a table raises an error.
    """
    if last_version(spark, table_path):
        return read_parts(spark, table_path, schema)
    return spark.read.schema(schema).parquet(table_path)


def _start(
    lines: DataFrame,
    updates: Callable[[DataFrame], DataFrame],
    table_path: str,
    checkpoint_path: str,
    available_now: bool,
    merged: Callable[[DataFrame], DataFrame],
    merged_parts: int,
) -> StreamingQuery:
    spark = lines.sparkSession
    if not last_version(spark, table_path):
        # So that the table can be read from the start, with any batches that lie there without a version.
        batches = [name for name in names_in(spark, table_path) if name.startswith("batch_id=")]
        publish(spark, table_path, {f"0/{name}": name for name in batches})
    if folder_exists(spark, f"{checkpoint_path}/state"):
        # Begun by a version that kept state: Spark goes on with such a checkpoint only if the stream still does.
        lines, updates = updates(lines), lambda batch: batch
    writer = (
        lines.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_batch_writer(updates, table_path, checkpoint_path, merged, merged_parts))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _summary_parts(rows: DataFrame, first: Column, last: Column) -> DataFrame:
    """The earliest and latest (date, close) and the extremes of each ticker."""
    agg = rows.groupBy("ticker").agg(
        F.min(first).alias("_first"), F.max(last).alias("_last"), F.max("high").alias("max_high"), F.min("low").alias("min_low")
    )
    return agg.select(
        "ticker",
        F.col("_first.date").alias("first_date"),
        F.col("_first.close").alias("first_close"),
        F.col("_last.date").alias("last_date"),
        F.col("_last.close").alias("last_close"),
        "max_high",
        "min_low",
    )


def summary_updates(lines: DataFrame) -> DataFrame:
    """Lifetime summary parts per ticker from a batch of landed lines (order-independent aggregates)."""
    rows = parse_price_lines(lines, keep=("seq",))
    rows = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull())
    bar = F.struct("date", "close")
    return _summary_parts(rows, bar, bar)


def latest_bar_updates(lines: DataFrame) -> DataFrame:
    """Latest bar per ``(ticker, date)`` of a batch of landed lines: the line with the largest ``seq``."""
    rows = parse_price_lines(lines, keep=("seq",))
    rows = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    values = [c for c in PRICE_COLUMNS if c not in ("ticker", "date")]
    agg = rows.groupBy("ticker", "date").agg(
        F.max(F.struct(F.col("seq"), *[F.col(c) for c in values])).alias("_row")
    )
    return agg.select(
        "ticker", *[F.col(f"_row.{c}").alias(c) for c in values], "date", F.col("_row.seq").alias("seq")
    )


def start_feed_summary(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    merged_parts: int = MERGED_PARTS,
) -> StreamingQuery:
    """Keep the per-ticker summary table at ``table_path`` up to date from landed lines."""
    lines = landed_line_stream(spark, feed_path, files_per_trigger)
    return _start(lines, summary_updates, table_path, checkpoint_path, available_now, _merged_summaries, merged_parts)


def start_latest_bars(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    merged_parts: int = MERGED_PARTS,
) -> StreamingQuery:
    """Keep the latest-bar table at ``table_path`` up to date from landed lines."""
    lines = landed_line_stream(spark, feed_path, files_per_trigger)
    return _start(lines, latest_bar_updates, table_path, checkpoint_path, available_now, _merged_bars, merged_parts)


def _merged_summaries(log: DataFrame) -> DataFrame:
    """One row per ticker from summaries of parts of its bars."""
    log = log.withColumnsRenamed({"max_high": "high", "min_low": "low"})
    first = F.struct(F.col("first_date").alias("date"), F.col("first_close").alias("close"))
    last = F.struct(F.col("last_date").alias("date"), F.col("last_close").alias("close"))
    return _summary_parts(log, first, last)


def _merged_bars(log: DataFrame) -> DataFrame:
    """The bar with the largest ``seq`` of each ticker and date."""
    values = [c for c in PRICE_COLUMNS if c not in ("ticker", "date")]
    return latest_per_key(log, ["ticker", "date"], ["seq"], values).select(*PRICE_COLUMNS, "seq")


def read_feed_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """The current summary table written by :func:`start_feed_summary`."""
    merged = _merged_summaries(_read_log(spark, table_path, SUMMARY_PARTS))
    change = round_to(pct_change("first_close", "last_close"), 2)
    return merged.withColumn("pct_change", change).select(*TICKER_SUMMARY.fieldNames())


def read_latest_bars(spark: SparkSession, table_path: str) -> DataFrame:
    """The current latest-bar table written by :func:`start_latest_bars`."""
    return _merged_bars(_read_log(spark, table_path, LATEST_BARS))


def delivered_rows_by_file(lines: DataFrame, bars: DataFrame) -> DataFrame:
    """How many rows each landed file loaded, and how many of them the latest-bar table still shows.

    ``file_name, loaded_rows, live_rows, superseded_rows``, also for files that
    load nothing. ``seq`` tells landed lines apart, so a shown bar leads back to its line.
    """
    loaded = parse_price_lines(lines, keep=("seq",)).where("ticker IS NOT NULL AND date IS NOT NULL")
    counted = (
        lines.select("seq", "file_name")
        .join(loaded.select("seq", F.lit(1).alias("loaded")), "seq", "left")
        .join(bars.select("seq", F.lit(1).alias("live")), "seq", "left")
        .groupBy("file_name")
        .agg(F.count("loaded").alias("loaded_rows"), F.count("live").alias("live_rows"))
    )
    return counted.withColumn("superseded_rows", F.col("loaded_rows") - F.col("live_rows"))
