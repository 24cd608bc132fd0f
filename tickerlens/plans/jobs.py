"""Whole jobs: read inputs from storage, build a report, write it.

Each job takes its input and output locations, replaces earlier output at
those locations, and returns the written report read back, in report order.
Intermediate tables are written next to the output (``<output>_tables``),
which cuts lineage at the expensive aggregation and lets a rerun after a
lost executor start from stored data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.operators.merge import merge_companies, merge_quotes
from tickerlens.operators.sectors import sector_member_years, sector_year_measures, ticker_sectors
from tickerlens.plans.pairs import PAIR_ORDER, similar_pairs
from tickerlens.plans.sector_report import REPORT_ORDER, sector_year_report
from tickerlens.plans.summary import ticker_summary
from tickerlens.schemas import PRICE_COLUMNS, SECTOR_YEAR_REPORT, SIMILAR_PAIRS, TICKER_SUMMARY
from tickerlens.sources.landed import (
    BAD_VALUE,
    BLANK,
    FIELD_COUNT,
    OK,
    classify_price_lines,
    parse_company_lines,
    parse_price_lines,
)
from tickerlens.sources.sinks import materialize, read_report, write_report
from tickerlens.sources.tables import read_companies, read_lines, read_prices
from tickerlens.sources.tuple_dump import parse_tuple_lines


TUPLE_RECORDS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("sector", T.StringType()),
    ]
)


def summary_order() -> list:
    """Report order of the lifetime summary: latest last date first, then ticker."""
    return [F.col("last_date").desc(), F.col("ticker").asc()]


def tables_path(output_path: str) -> str:
    """Folder for a job's intermediate tables, beside its output."""
    return output_path.rstrip("/") + "_tables"


def _line_keys(lines: DataFrame, wanted: tuple[str, ...] = ("file_name", "line_no")) -> tuple[str, ...]:
    return tuple(c for c in wanted if c in lines.columns)


def _write_and_read(report: DataFrame, output_path: str, schema: T.StructType, order) -> DataFrame:
    spark = report.sparkSession
    write_report(report, output_path)
    return read_report(spark, output_path, schema).orderBy(*order)


def ticker_summary_job(spark: SparkSession, prices_path: str, output_path: str, fmt: str | None = None) -> DataFrame:
    """Lifetime summary per ticker from the price table at ``prices_path``, written as CSV."""
    report = ticker_summary(read_prices(spark, prices_path, fmt))
    return _write_and_read(report, output_path, TICKER_SUMMARY, summary_order())


def sector_year_report_job(
    spark: SparkSession,
    prices_path: str,
    companies_path: str,
    output_path: str,
    start_year: int = 2009,
    end_year: int = 2018,
    fmt: str | None = None,
) -> DataFrame:
    """Sector-year report from the price and company tables, written as CSV.

    Company names with quotes and commas are read intact (quote-aware CSV or
    Parquet). The ticker sectors and the per-member yearly figures are
    stored as intermediate tables and replaced on a rerun.
    """
    prices = read_prices(spark, prices_path, fmt)
    companies = read_companies(spark, companies_path, fmt)
    tables = tables_path(output_path)
    sectors = materialize(ticker_sectors(companies), f"{tables}/ticker_sectors")
    members = materialize(
        sector_member_years(prices, sectors, start_year, end_year), f"{tables}/sector_member_years"
    )
    report = sector_year_measures(members).select(*[f.name for f in SECTOR_YEAR_REPORT.fields])
    report = report.orderBy(*REPORT_ORDER)
    return _write_and_read(report, output_path, SECTOR_YEAR_REPORT, REPORT_ORDER[:2])


def similar_pairs_job(
    spark: SparkSession,
    prices_path: str,
    output_path: str,
    year: int = 2017,
    tolerance: float = 0.5,
    fmt: str | None = None,
) -> DataFrame:
    """Similar pairs of ``year`` from the price table, one CSV row per pair and month."""
    report = similar_pairs(read_prices(spark, prices_path, fmt), year, tolerance)
    return _write_and_read(report, output_path, SIMILAR_PAIRS, PAIR_ORDER)


def feed_ticker_summary_job(
    spark: SparkSession, feed_path: str, output_path: str, fmt: str | None = None
) -> DataFrame:
    """Lifetime summary per ticker from landed price lines, written as CSV.

    Lines are parsed with the fixed price schema; headers, blank and
    malformed lines are dropped. ``fmt`` is ``parquet`` for a table of
    lines or ``text`` for plain files (default: by the path's extension).
    """
    lines = read_lines(spark, feed_path, fmt)
    rows = parse_price_lines(lines, keep=_line_keys(lines))
    return _write_and_read(ticker_summary(rows), output_path, TICKER_SUMMARY, summary_order())


def price_file_load_job(spark: SparkSession, feed_path: str, table_path: str) -> DataFrame:
    """Load landed price lines into the typed price table at ``table_path``, replacing it."""
    lines = read_lines(spark, feed_path)
    return materialize(parse_price_lines(lines, keep=_line_keys(lines)), table_path)


def feed_quarantine_job(spark: SparkSession, feed_path: str, output_path: str) -> DataFrame:
    """Split landed price lines into loaded rows and quarantined lines in one pass.

    Every line is classified once and written to ``output_path`` partitioned
    by its kind (``kind=ok`` holds the loaded price rows; ``blank``,
    ``field_count`` and ``bad_value`` the quarantined lines; headers are set
    apart in ``kind=header``). Returns the quarantine: ``seq, file_name,
    line_no, line, reason`` with the untrimmed line text.
    """
    classified = classify_price_lines(read_lines(spark, feed_path, "parquet"))
    classified.write.mode("overwrite").partitionBy("kind").parquet(output_path)
    stored = spark.read.schema(classified.schema).parquet(output_path)
    failed = stored.where(F.col("kind").isin(BLANK, FIELD_COUNT, BAD_VALUE))
    return failed.select("seq", "file_name", "line_no", "line", F.col("kind").alias("reason"))


def loaded_price_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """The loaded price rows written by :func:`feed_quarantine_job`."""
    stored = spark.read.parquet(output_path)
    return stored.where(F.col("kind") == F.lit(OK)).select("seq", "file_name", "line_no", *PRICE_COLUMNS)


def company_file_load_job(spark: SparkSession, lines_path: str, table_path: str) -> DataFrame:
    """Load landed company lines into the typed company table at ``table_path``, replacing it."""
    lines = read_lines(spark, lines_path)
    return materialize(parse_company_lines(lines, keep=_line_keys(lines)), table_path)


def tuple_dump_to_csv_job(
    spark: SparkSession, dump_path: str, output_path: str, fmt: str | None = None
) -> DataFrame:
    """Convert saved tuple-notation records into CSV with a header at ``output_path``."""
    lines = read_lines(spark, dump_path, fmt)
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    rows = parse_tuple_lines(lines)
    write_report(rows, output_path)
    return read_report(spark, output_path, TUPLE_RECORDS)


def quote_feed_upsert_job(spark: SparkSession, quotes_path: str, feed_path: str, merged_path: str) -> DataFrame:
    """Merge landed price lines into the price table and store the merged table at ``merged_path``.

    The inputs are never modified, so a rerun, or a restart after a failure,
    recomputes the same table and replaces the partial or earlier one.
    """
    quotes = read_prices(spark, quotes_path)
    feed_rows = parse_price_lines(read_lines(spark, feed_path, "parquet"), keep=("seq",))
    return materialize(merge_quotes(quotes, feed_rows), merged_path)


def company_upsert_job(spark: SparkSession, companies_path: str, lines_path: str, merged_path: str) -> DataFrame:
    """Apply landed company updates to the company table and store the result at ``merged_path``."""
    companies = read_companies(spark, companies_path)
    updates = parse_company_lines(
        read_lines(spark, lines_path, "parquet"), keep=("file_name", "line_no", "arrived_at")
    )
    return materialize(merge_companies(companies, updates), merged_path)


def refreshed_ticker_summary_job(
    spark: SparkSession, quotes_path: str, feed_path: str, output_path: str
) -> DataFrame:
    """Merge the landed lines into the price table, then rebuild the lifetime summary over it."""
    merged = quote_feed_upsert_job(spark, quotes_path, feed_path, f"{tables_path(output_path)}/quotes")
    return _write_and_read(ticker_summary(merged), output_path, TICKER_SUMMARY, summary_order())


def refreshed_sector_year_report_job(
    spark: SparkSession,
    quotes_path: str,
    feed_path: str,
    companies_path: str,
    lines_path: str,
    output_path: str,
) -> DataFrame:
    """Merge landed price and company files, then rebuild the 2009-2018 sector-year report."""
    tables = tables_path(output_path)
    merged_quotes = quote_feed_upsert_job(spark, quotes_path, feed_path, f"{tables}/quotes")
    merged_companies = company_upsert_job(spark, companies_path, lines_path, f"{tables}/companies")
    report = sector_year_report(merged_quotes, merged_companies)
    return _write_and_read(report, output_path, SECTOR_YEAR_REPORT, REPORT_ORDER[:2])
