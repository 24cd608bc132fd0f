"""Command-line entry point for the batch jobs, for ``spark-submit`` or ``python -m tickerlens``.

Examples::

    spark-submit -m tickerlens ticker-summary --input prices.parquet --output out/summary
    python -m tickerlens sector-report --input prices.csv --companies companies.csv --output out/sectors
    python -m tickerlens similar-pairs --input prices.parquet --output out/pairs --year 2017
    python -m tickerlens feed-summary --input landed/quote_feed --output out/feed_summary
    python -m tickerlens tuple-dump --input dumps/join_object --output out/records
    python -m tickerlens load-prices --input landed/quote_feed.parquet --output tables/prices
    python -m tickerlens merge-prices --input landed/quote_feed.parquet --table tables/prices --output tables/prices
    python -m tickerlens quarantine --input landed/quote_feed.parquet --output tables/classified_lines
    python -m tickerlens refresh-market-data --prices tables/prices --companies tables/companies \\
        --input landed/quote_feed.parquet --company-lines landed/company_lines.parquet --output out/refresh --in-place
    python -m tickerlens merge-months --prices tables/prices_by_month --input landed/quote_feed.parquet
    python -m tickerlens summary-stream --input landing/ --table tables/summary --checkpoint ck/summary
    python -m tickerlens latest-bars-stream --input landing/ --table tables/bars --checkpoint ck/bars --keep-running

Each batch job replaces earlier output at ``--output``. The streams process the
landed files available now and stop, or keep running with ``--keep-running``;
restarting with the same ``--checkpoint`` resumes where they stopped.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tickerlens.plans import jobs, refresh
from tickerlens.session import build_session
from tickerlens.sources.tables import read_prices
from tickerlens.streaming import feed as streams


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="input table (Parquet folder or CSV file)")
        p.add_argument("--output", required=True, help="output folder, replaced if present")
        p.add_argument(
            "--format", default=None, help="input format: parquet, csv or text (default: by extension)"
        )
        return p


    job("ticker-summary", "lifetime summary per ticker")
    sector = job("sector-report", "per sector and year: change, best gainer, most traded")
    sector.add_argument("--companies", required=True, help="company table")
    sector.add_argument("--start-year", type=int, default=2009)
    sector.add_argument("--end-year", type=int, default=2018)
    pairs = job("similar-pairs", "ticker pairs whose monthly changes stay close all year")
    pairs.add_argument("--year", type=int, default=2017)
    pairs.add_argument("--tolerance", type=float, default=0.5)
    job("feed-summary", "lifetime summary from landed price lines")
    job("tuple-dump", "tuple-notation records to CSV")
    for name, help_text in (
        ("load-prices", "price table from landed price lines"),
        ("load-companies", "company table from landed company lines"),
        ("quarantine", "landed price lines split into loaded rows and lines that can't be loaded"),
        ("merge-prices", "price table with landed price lines merged in"),
        ("merge-companies", "company table with landed company lines merged in"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="Parquet table of landed lines")
        p.add_argument("--output", required=True, help="table folder, replaced if present")
        if name.startswith("merge"):
            p.add_argument("--table", required=True, help="table to merge into; may be the same folder as --output")
    refresh_data = sub.add_parser("refresh-market-data", help="merge landed price and company files, rebuild the reports")
    merge_months = sub.add_parser("merge-months", help="merge landed price lines into a price table stored by month")
    history = sub.add_parser("company-history", help="every version of each company's record")
    for p in (refresh_data, merge_months):
        p.add_argument("--prices", required=True, help="price table")
        p.add_argument("--input", required=True, help="Parquet table of landed price lines")
    for p in (refresh_data, history):
        p.add_argument("--companies", required=True, help="company table")
        p.add_argument("--company-lines", required=True, help="Parquet table of landed company lines")
        p.add_argument("--output", required=True, help="output folder")
    refresh_data.add_argument("--in-place", action="store_true", help="put the merged tables in place of the given ones")
    merge_months.add_argument("--from-table", help="price table to store by month first, if --prices is new")
    for name, help_text in (
        ("summary-stream", "keep the lifetime summary table current from landed price files"),
        ("latest-bars-stream", "keep the latest bar per ticker and date current from landed price files"),
    ):
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--input", required=True, help="landing folder of Parquet line files")
        p.add_argument("--table", required=True, help="change-log table folder")
        p.add_argument("--checkpoint", required=True, help="stream checkpoint folder")
        p.add_argument("--files-per-trigger", type=int, default=None)
        p.add_argument("--keep-running", action="store_true", help="wait for new files instead of stopping")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    already_running = SparkSession.getActiveSession() is not None
    spark = build_session(f"tickerlens-{args.job}")
    if args.job == "ticker-summary":
        jobs.ticker_summary_job(spark, args.input, args.output, args.format)
    elif args.job == "sector-report":
        jobs.sector_year_report_job(
            spark, args.input, args.companies, args.output, args.start_year, args.end_year, args.format
        )
    elif args.job == "similar-pairs":
        jobs.similar_pairs_job(spark, args.input, args.output, args.year, args.tolerance, args.format)
    elif args.job == "feed-summary":
        jobs.feed_ticker_summary_job(spark, args.input, args.output, args.format)
    elif args.job == "tuple-dump":
        jobs.tuple_dump_to_csv_job(spark, args.input, args.output, args.format)
    elif args.job == "load-prices":
        jobs.price_file_load_job(spark, args.input, args.output)
    elif args.job == "load-companies":
        jobs.company_file_load_job(spark, args.input, args.output)
    elif args.job == "quarantine":
        jobs.feed_quarantine_job(spark, args.input, args.output)
    elif args.job == "merge-prices":
        jobs.quote_feed_upsert_job(spark, args.table, args.input, args.output)
    elif args.job == "merge-companies":
        jobs.company_upsert_job(spark, args.table, args.input, args.output)
    elif args.job == "refresh-market-data":
        merged = (args.prices, args.companies) if args.in_place else ()
        refresh.market_data_refresh_job(
            spark, args.prices, args.companies, args.input, args.company_lines, args.output, *merged
        ).show(truncate=False)
    elif args.job == "merge-months":
        if args.from_table:
            refresh.store_prices_by_month(read_prices(spark, args.from_table), args.prices)
        refresh.price_table_month_merge_job(spark, args.prices, args.input).where("rewritten").show(1000)
    elif args.job == "company-history":
        refresh.company_history_job(spark, args.companies, args.company_lines, args.output)
    elif args.job in ("summary-stream", "latest-bars-stream"):
        start = streams.start_feed_summary if args.job == "summary-stream" else streams.start_latest_bars
        query = start(
            spark,
            args.input,
            args.table,
            args.checkpoint,
            available_now=not args.keep_running,
            files_per_trigger=args.files_per_trigger,
        )
        query.awaitTermination()
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
