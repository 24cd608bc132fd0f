"""Named queries over a data folder.

Every function here takes a session and a folder holding the standard
tables (``quotes``, ``companies``, ``quote_feed``, ``company_lines``,
``tuple_dump``, each as ``<name>.parquet``) and returns the query's result
as a DataFrame. Jobs that write output put it in a fresh folder below the
session's shared checkpoint directory and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import quality, sectors
from tickerlens.plans import jobs, pairs, refresh, summary
from tickerlens.session import scratch_path
from tickerlens.sources import landed
from tickerlens.sources.sinks import write_report
from tickerlens.sources.tables import read_companies, read_prices
from tickerlens.streaming import feed as feed_streams


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_prices(spark, table_path(folder, "quotes"))


def _companies(spark: SparkSession, folder: str) -> DataFrame:
    return read_companies(spark, table_path(folder, "companies"))


def _lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _members(spark: SparkSession, folder: str) -> DataFrame:
    return sectors.sector_member_years(_quotes(spark, folder), _companies(spark, folder))


# Lifetime summary ---------------------------------------------------------------------------


def ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime summary per ticker, latest last trading date first."""
    return summary.ticker_summary(_quotes(spark, folder))


def ticker_summary_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the lifetime summary in report order."""
    return summary.ticker_summary(_quotes(spark, folder), limit=10)


def ticker_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and calendar year: span, first and last close, change and volume."""
    return summary.ticker_year_summary(_quotes(spark, folder))


def ticker_month_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and calendar month: span, first and last close and the unrounded change."""
    return summary.ticker_month_change(_quotes(spark, folder))


def month_boundary_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct close on the first and last trading date of each ticker-month."""
    return summary.month_boundary_rows(_quotes(spark, folder))


def quote_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows with missing, zero, swapped or weekend values or an untidy ticker."""
    return quality.quote_anomalies(_quotes(spark, folder))


def duplicate_quote_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ticker-days reported more than once."""
    return quality.duplicate_quote_days(_quotes(spark, folder))


# Sector report ------------------------------------------------------------------------------


def ticker_sectors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ticker and known-sector pairs."""
    return sectors.ticker_sectors(_companies(spark, folder))


def sector_tagged_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Usable 2009-2018 daily prices tagged with each known sector of their ticker."""
    return sectors.sector_tagged_prices(_quotes(spark, folder), _companies(spark, folder))


def sector_member_years(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector, year and member: first and last close, rounded change, volume."""
    return _members(spark, folder)


def sector_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: summed first and last closes and the ratio-of-sums change."""
    return sectors.sector_change(_members(spark, folder)).select(
        "sector", "year", "first_sum", "last_sum", "sector_pct_change"
    )


def sector_year_top_gainer(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: the member with the highest rounded change."""
    return sectors.top_gainer(_members(spark, folder))


def sector_year_top_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per sector and year: the member with the largest total volume."""
    return sectors.top_volume(_members(spark, folder))


def sector_daily_index(spark: SparkSession, folder: str) -> DataFrame:
    """Level of every sector on each trading date of 2009-2018, how its yearly change came about."""
    return sectors.sector_daily_index(_quotes(spark, folder), _companies(spark, folder))


def unmatched_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Traded tickers that the sector report drops for lack of a known sector."""
    return quality.unmatched_tickers(_quotes(spark, folder), _companies(spark, folder))


def company_sector_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers whose company rows name several known sectors."""
    return quality.company_sector_conflicts(_companies(spark, folder))


# Similar pairs ------------------------------------------------------------------------------


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """2017 pairs within 0.5 points in every month, one row per pair and month."""
    return pairs.similar_pairs(_quotes(spark, folder))


def similar_pairs_both_directions(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs listed in both orders."""
    return pairs.similar_pairs(_quotes(spark, folder), both_directions=True)


def similar_pairs_strict_06(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs under the strict bound of less than 0.6 points."""
    return pairs.similar_pairs(_quotes(spark, folder), tolerance=0.6, inclusive=False)


def similar_pairs_listed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs reading only the 1st and the 28th to 31st, strict 0.6 bound."""
    return pairs.similar_pairs(
        _quotes(spark, folder), tolerance=0.6, inclusive=False, days=pairs.MONTH_EDGE_DAYS
    )


def similar_pairs_open_price(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs measured on opening prices."""
    return pairs.similar_pairs(_quotes(spark, folder), price="open")


def similar_pairs_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs with monthly changes rounded to 2 places before comparing."""
    return pairs.similar_pairs(_quotes(spark, folder), scale=2)


def similar_pairs_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs, one row per pair with a month map."""
    return pairs.similar_pairs_nested(_quotes(spark, folder))


def similar_pairs_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Number of similar 2017 pairs at each tolerance from 0.1 to 1.0, to choose one before a long run."""
    return pairs.pairs_by_tolerance(_quotes(spark, folder), [i / 10 for i in range(1, 11)])


def similar_ticker_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of tickers that similar 2017 pairs link, so that each can be counted once."""
    return pairs.similar_groups(_quotes(spark, folder))


def closest_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten tickers that moved most like each in 2017, also where no similar pair exists."""
    return pairs.closest_tickers(_quotes(spark, folder))


def similar_pair_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many years in a row each similar pair stayed similar."""
    return pairs.pair_streaks(_quotes(spark, folder))


def similar_pairs_labelled(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs with ``A - B`` labels and month abbreviations."""
    return pairs.similar_pairs_labelled(_quotes(spark, folder))


def similar_pairs_top10(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten rows of the similar-pairs output."""
    return pairs.similar_pairs(_quotes(spark, folder), limit=10)


def similar_pairs_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Similar pairs inside every calendar year of the data."""
    return pairs.similar_pairs_by_year(_quotes(spark, folder))


def monthly_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """12-month 2017 change profiles of tickers with a change in every month."""
    return pairs.year_profiles_report(_quotes(spark, folder))


def profile_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Similar 2017 pairs with both profiles."""
    return pairs.similar_profile_pairs(_quotes(spark, folder))


def monthly_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of 2017, ordered pairs of distinct tickers within 0.5 points."""
    return pairs.month_matches(_quotes(spark, folder))


def qualifying_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs matching within 0.5 points in all 12 months of 2017, with the count."""
    return pairs.twelve_month_pairs(_quotes(spark, folder))


# Landed files -------------------------------------------------------------------------------


def price_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed price lines loaded into a typed price table."""
    return jobs.price_file_load_job(spark, table_path(folder, "quote_feed"), scratch_path(spark, "prices"))


def company_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed company lines loaded into a typed company table."""
    return jobs.company_file_load_job(
        spark, table_path(folder, "company_lines"), scratch_path(spark, "companies")
    )


def feed_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed price lines that cannot be loaded, with the reason.

    One pass stores every classified line (loaded rows and quarantined lines
    side by side); the quarantine is returned.
    """
    return jobs.feed_quarantine_job(spark, table_path(folder, "quote_feed"), scratch_path(spark, "quarantine"))


def feed_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed price file: counts of headers, blank, malformed, bad, loaded and resent lines."""
    return quality.feed_file_quality(_lines(spark, folder, "quote_feed")).orderBy("file_name")


def feed_resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines whose exact text was delivered before."""
    return landed.resent_lines(_lines(spark, folder, "quote_feed"))


def tuple_dump_to_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Saved tuple-notation records converted to CSV, read back."""
    return jobs.tuple_dump_to_csv_job(spark, table_path(folder, "tuple_dump"), scratch_path(spark, "records"))


def quote_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The price table with the landed lines merged in by ticker and date."""
    return jobs.quote_feed_upsert_job(
        spark, table_path(folder, "quotes"), table_path(folder, "quote_feed"), scratch_path(spark, "quotes")
    )


def company_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The company table with the landed updates applied by ticker."""
    return jobs.company_upsert_job(
        spark,
        table_path(folder, "companies"),
        table_path(folder, "company_lines"),
        scratch_path(spark, "companies"),
    )


def refreshed_ticker_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime summary rebuilt over the price table merged with the landed lines."""
    return jobs.refreshed_ticker_summary_job(
        spark, table_path(folder, "quotes"), table_path(folder, "quote_feed"), scratch_path(spark, "summary")
    )


def refreshed_sector_year_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sector-year report rebuilt over the merged price and company tables."""
    return jobs.refreshed_sector_year_report_job(
        spark,
        table_path(folder, "quotes"),
        table_path(folder, "quote_feed"),
        table_path(folder, "companies"),
        table_path(folder, "company_lines"),
        scratch_path(spark, "sector-report"),
    )


def company_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each company's record with the time it was valid."""
    return refresh.company_history_job(
        spark, table_path(folder, "companies"), table_path(folder, "company_lines"), scratch_path(spark, "history")
    )


def market_data_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files merged into both tables and reports, with an account of every line."""
    tables = [table_path(folder, name) for name in ("quotes", "companies", "quote_feed", "company_lines")]
    return refresh.market_data_refresh_job(spark, *tables, scratch_path(spark, "market-data"))


def price_table_month_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed prices merged into a table stored by month, with an account of every month."""
    table = scratch_path(spark, "prices-by-month")
    refresh.store_prices_by_month(_quotes(spark, folder), table)
    return refresh.price_table_month_merge_job(spark, table, table_path(folder, "quote_feed"))


def ticker_year_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored yearly figures brought up to date where prices have landed, before and after."""
    tables = [table_path(folder, name) for name in ("quotes", "companies", "quote_feed", "company_lines")]
    return refresh.ticker_year_refresh_job(spark, *tables, scratch_path(spark, "ticker-years"))


def similar_pairs_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stored similar pairs of every year brought up to date with landed prices."""
    return refresh.similar_pairs_refresh_job(
        spark, table_path(folder, "quotes"), table_path(folder, "quote_feed"), scratch_path(spark, "stored-pairs")
    )


# Whole jobs ---------------------------------------------------------------------------------


def ticker_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """The lifetime-summary job, written to a fresh folder and read back."""
    return jobs.ticker_summary_job(spark, table_path(folder, "quotes"), scratch_path(spark, "summary"))


def sector_year_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The sector-year job, written to a fresh folder and read back."""
    return jobs.sector_year_report_job(
        spark, table_path(folder, "quotes"), table_path(folder, "companies"), scratch_path(spark, "sector-report")
    )


def similar_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    """The similar-pairs job, written to a fresh folder and read back."""
    return jobs.similar_pairs_job(spark, table_path(folder, "quotes"), scratch_path(spark, "pairs"))


def feed_ticker_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime summary from landed price text, written to a fresh folder and read back."""
    return jobs.feed_ticker_summary_job(spark, table_path(folder, "quote_feed"), scratch_path(spark, "summary"))


# Streams ------------------------------------------------------------------------------------


def _landed_files(folder: str) -> str:
    """Pattern matching the landed price-line files of ``folder``."""
    return f"{folder.rstrip('/')}/quote_feed*.parquet"


def feed_ticker_summary_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the summary stream over all landed lines available now, then read its table."""
    base = scratch_path(spark, "summary-stream")
    query = feed_streams.start_feed_summary(spark, _landed_files(folder), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return feed_streams.read_feed_summary(spark, f"{base}/table")


def feed_latest_quotes_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the latest-bar stream over all landed lines available now, then read its table."""
    base = scratch_path(spark, "latest-stream")
    query = feed_streams.start_latest_bars(spark, _landed_files(folder), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return feed_streams.read_latest_bars(spark, f"{base}/table")


def feed_latest_quotes_stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """The latest-bar table after its stream stopped halfway through the landed lines and went on later."""
    base, lines = scratch_path(spark, "restarted-stream"), _lines(spark, folder, "quote_feed")
    middle = lines.agg(F.avg("seq")).first()[0] or 0
    for part in (lines.where(F.col("seq") <= middle), lines.where(F.col("seq") > middle)):
        feed_streams.replay_lines(part, f"{base}/landing", files=2)
        query = feed_streams.start_latest_bars(spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint")
        query.awaitTermination()
    return feed_streams.read_latest_bars(spark, f"{base}/table")


def latest_quotes_compaction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each landed file that the latest-bar table shows, its batches merged while its stream ran."""
    base, lines = scratch_path(spark, "merged-stream"), _lines(spark, folder, "quote_feed")
    feed_streams.replay_lines(lines, f"{base}/landing", files=6)
    query = feed_streams.start_latest_bars(
        spark, f"{base}/landing", f"{base}/table", f"{base}/checkpoint", files_per_trigger=1, merged_parts=3
    )
    query.awaitTermination()
    return feed_streams.delivered_rows_by_file(lines, feed_streams.read_latest_bars(spark, f"{base}/table"))
