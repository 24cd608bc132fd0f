"""Jobs that bring stored tables and reports up to date after files have landed.

Each can be stopped anywhere and run again: tables are replaced only once the new
one is stored, and running with the same files again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import month_number, year_number
from tickerlens.operators.history import company_history
from tickerlens.operators.joins import keyed_join
from tickerlens.operators.merge import latest_per_key, merge_companies, merge_quotes, upsert
from tickerlens.operators.sectors import sector_year_measures, with_sector
from tickerlens.operators.similarity import monthly_changes, monthly_profiles, plan_grid, similarity_join
from tickerlens.plans.jobs import similar_pairs_job, ticker_summary_job
from tickerlens.plans.sector_report import REPORT_ORDER, sector_year_report
from tickerlens.plans.summary import ticker_year_summary
from tickerlens.schemas import PRICE_COLUMNS, PRICES, SECTOR_YEAR_REPORT
from tickerlens.session import cut_lineage
from tickerlens.sources.folders import fresh_name, last_version, live_parts, names_in, publish, read_parts
from tickerlens.sources.landed import (
    BLANK,
    HEADER,
    OK,
    merge_kinds_of_company_lines,
    merge_kinds_of_price_lines,
    parse_company_lines,
    parse_price_lines,
)
from tickerlens.sources.sinks import materialize, write_report
from tickerlens.sources.tables import read_companies, read_lines, read_prices

COMPANY_LINE_KEYS = ("file_name", "line_no", "arrived_at")

COUNTS = ("lines", "blank", "headers", "rejected", "accepted", "replaced_keys", "new_keys", "table_rows")
LINE_ACCOUNT = T.StructType([T.StructField("source", T.StringType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])


def landed_prices(lines: DataFrame) -> DataFrame:
    """The latest landed row of each ticker and date, stored: merges read it several times."""
    rows = parse_price_lines(lines, keep=("seq",)).where("ticker IS NOT NULL AND date IS NOT NULL")
    values = [c for c in PRICE_COLUMNS if c not in ("ticker", "date")]
    return cut_lineage(latest_per_key(rows, ["ticker", "date"], ["seq"], values).select(*PRICE_COLUMNS))


# Market data -----------------------------------------------------------------------------------


def quarantine_job(lines: DataFrame, path: str) -> DataFrame:
    """Store the classified lines that can't be merged at ``path``, with the reason."""
    rejected = lines.where(~F.col("kind").isin(OK, BLANK, HEADER)).withColumnRenamed("kind", "reason")
    return materialize(rejected, path)


def _line_counts(lines: DataFrame) -> dict[str, int]:
    kind = F.col("kind")
    kinds = {"blank": kind == BLANK, "headers": kind == HEADER, "rejected": ~kind.isin(OK, BLANK, HEADER), "accepted": kind == OK}
    counts = [F.count(F.lit(1)).alias("lines"), *[F.count_if(found).alias(name) for name, found in kinds.items()]]
    return lines.agg(*counts).first().asDict()


def _key_counts(landed: DataFrame, table: DataFrame, keys: list[str]) -> dict[str, int]:
    """How many of the landed keys a table holds and how many it lacks."""
    landed = landed.select(*keys).distinct()
    held = table.select(*keys).join(landed, keys, "left_semi").distinct().withColumn("held", F.lit(1))
    counts = [F.count("held").alias("replaced_keys"), F.count_if(F.col("held").isNull()).alias("new_keys")]
    return landed.join(held, keys, "left").agg(*counts).first().asDict()


def _refresh_table(
    table: DataFrame,
    lines: DataFrame,
    parse: Callable[..., DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    keep: tuple[str, ...],
    keys: list[str],
    quarantine_path: str,
    merged_path: str,
) -> dict[str, int]:
    """Set aside what can't be merged of some classified lines, merge the rest, and count both."""
    quarantine_job(lines, quarantine_path)
    rows = parse(lines.where(F.col("kind") == OK), keep=keep)
    # Counted before the merged table may take the place of the given one.
    counts = _line_counts(lines) | _key_counts(rows, table, keys)
    return counts | {"table_rows": materialize(merge(table, rows), merged_path).count()}


def market_data_refresh_job(
    spark: SparkSession,
    prices_path: str,
    companies_path: str,
    feed_path: str,
    lines_path: str,
    output_path: str,
    merged_prices_path: str | None = None,
    merged_companies_path: str | None = None,
) -> DataFrame:
    """Merge landed price and company files, rebuild the reports and account for every line.

    Below ``output_path`` the job writes ``quarantine`` (rejected lines with
    the reason), ``reports`` and, unless other paths are given, the merged
    ``tables``. The merged tables may take the place of the given ones. Returns
    a row per source: what its lines were, how many keys of the given table
    they replaced or added, and the rows of the merged table.
    """
    merged_prices_path = merged_prices_path or f"{output_path}/tables/prices"
    merged_companies_path = merged_companies_path or f"{output_path}/tables/companies"
    quarantine = f"{output_path}/quarantine"
    accounts = {
        "prices": _refresh_table(
            read_prices(spark, prices_path),
            merge_kinds_of_price_lines(read_lines(spark, feed_path, "parquet")),
            parse_price_lines, merge_quotes, ("seq",), ["ticker", "date"], f"{quarantine}/prices", merged_prices_path,
        ),
        "companies": _refresh_table(
            read_companies(spark, companies_path),
            merge_kinds_of_company_lines(read_lines(spark, lines_path, "parquet")),
            parse_company_lines, merge_companies, COMPANY_LINE_KEYS, ["ticker"], f"{quarantine}/companies", merged_companies_path,
        ),
    }
    ticker_summary_job(spark, merged_prices_path, f"{output_path}/reports/ticker_summary")
    similar_pairs_job(spark, merged_prices_path, f"{output_path}/reports/similar_pairs")
    report = sector_year_report(read_prices(spark, merged_prices_path), read_companies(spark, merged_companies_path))
    write_report(report, f"{output_path}/reports/sector_years")
    rows = [(source, *[counts[name] for name in COUNTS]) for source, counts in accounts.items()]
    return spark.createDataFrame(rows, LINE_ACCOUNT)


def company_history_job(spark: SparkSession, companies_path: str, lines_path: str, history_path: str) -> DataFrame:
    """Store every version of each company's record at ``history_path``."""
    updates = parse_company_lines(read_lines(spark, lines_path, "parquet"), keep=COMPANY_LINE_KEYS)
    return materialize(company_history(read_companies(spark, companies_path), updates), history_path)


# Tables stored by period -------------------------------------------------------------------------


def _store_by(rows: DataFrame, table: str, columns: list[str]) -> dict[str, str]:
    """Write ``rows`` to a new folder, split by ``columns``; returns the folder of each part, not yet published.

    The rebalance hint gives large parts several tasks and small ones a single file.
    """
    spark, run = rows.sparkSession, fresh_name("rows")
    rows.hint("rebalance", *columns).write.partitionBy(*columns).parquet(f"{table}/{run}")
    parts = [""]
    for _ in columns:
        parts = [f"{part}/{name}" for part in parts for name in names_in(spark, f"{table}/{run}{part}") if "=" in name]
    return {part.strip("/"): f"{run}{part}" for part in parts}


def _store_by_year(rows: DataFrame, table: str, kind: str = "") -> dict[str, str]:
    """As :func:`_store_by`, in parts ``<kind>_year=...`` that keep their year column."""
    parts = _store_by(rows.withColumn("_year", F.col("year")), table, ["_year"])
    return {f"{kind}{part}": folder for part, folder in parts.items()}


def _with_month(prices: DataFrame) -> DataFrame:
    return prices.withColumn("year", year_number("date")).withColumn("month", month_number("date"))


def store_prices_by_month(prices: DataFrame, table: str) -> None:
    """Store a price table by calendar month, with one further month for rows without a date."""
    version = last_version(prices.sparkSession, table)
    publish(prices.sparkSession, table, _store_by(_with_month(prices), table, ["year", "month"]), made_from=version)


def read_prices_by_month(spark: SparkSession, table: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """The price table stored by month, or some of its months."""
    return read_parts(spark, table, PRICES, months and [f"year={year}/month={month}" for year, month in months])


def price_table_month_merge_job(spark: SparkSession, table: str, feed_path: str) -> DataFrame:
    """Merge landed price lines into a table stored by month, rewriting only the months they touch.

    Returns a row per month: its rows before and after, how many landed keys
    replaced rows or were new, and whether the month was rewritten.
    """
    version = last_version(spark, table)
    old, landed = read_prices_by_month(spark, table), landed_prices(read_lines(spark, feed_path, "parquet"))
    touched = [tuple(row) for row in _with_month(landed).select("year", "month").distinct().collect()]
    keys, period = ["ticker", "date"], ["year", "month"]
    if touched:
        before = read_prices_by_month(spark, table, touched)
        # Landed rows replace only rows of their own days, so no others are shuffled to be compared.
        # However large the tables are, a list of days stays small enough to broadcast.
        days = F.broadcast(landed.select("date").distinct())
        same_days, other_days = (before.join(days, "date", how).select(*PRICE_COLUMNS) for how in ("left_semi", "left_anti"))
        added = _store_by(_with_month(other_days.union(upsert(same_days, landed, keys))), table, period)
        publish(spark, table, added, made_from=version)
        # Each key is compared once, so none is hot and one bucket is enough.
        held = keyed_join(same_days.select(*keys).distinct(), landed.select(*keys), keys, "left_semi", salt_buckets=1)
    else:
        held = landed.select(*keys)
    months = [_with_month(rows).groupBy(*period).count() for rows in (old, read_prices_by_month(spark, table), held, landed)]
    names = ("old_rows", "new_rows", "replaced_keys", "landed_keys")
    # Counts side by side; grouping keeps the rows without a month together.
    counts = [rows.select(*period, *[F.when(F.lit(name == own), F.col("count")).alias(name) for name in names]) for rows, own in zip(months, names, strict=True)]
    side_by_side = counts[0].union(counts[1]).union(counts[2]).union(counts[3]).groupBy(*period)
    account = side_by_side.agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])
    new, rewritten = F.col("landed_keys") - F.col("replaced_keys"), F.col("landed_keys") > 0
    return account.select(*period, *names[:3], new.alias("new_keys"), rewritten.alias("rewritten"))


# Yearly figures ----------------------------------------------------------------------------------

YEAR_FIGURES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("first_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("first_close", T.DoubleType()),
        T.StructField("last_close", T.DoubleType()),
        T.StructField("pct_change", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)


def _touched_prices(prices: DataFrame, landed: DataFrame, touched: DataFrame) -> DataFrame:
    """Price rows, after the merge, of the touched tickers and years."""
    keys = ["ticker", "year"]
    rows = keyed_join(prices.withColumn("year", year_number("date")), touched.select(*keys), keys, "left_semi")
    return upsert(rows.select(*PRICE_COLUMNS), landed, ["ticker", "date"])


def _figures(prices: DataFrame) -> DataFrame:
    return ticker_year_summary(prices).select(*[F.col(f.name).cast(f.dataType) for f in YEAR_FIGURES])


def ticker_year_refresh_job(
    spark: SparkSession, prices_path: str, companies_path: str, feed_path: str, lines_path: str, output_path: str
) -> DataFrame:
    """Bring stored yearly ticker figures and the sector report up to date with landed files.

    The figures lie in ``<output_path>/figures``, stored by year; the first
    run computes them from the price table. Only tickers and years with
    landed prices are computed again, and only their years rewritten. Returns
    these tickers and years with their figures before and after.
    """
    table, keys = f"{output_path}/figures", ["ticker", "year"]
    prices, landed = read_prices(spark, prices_path), landed_prices(read_lines(spark, feed_path, "parquet"))
    if not last_version(spark, table):
        publish(spark, table, _store_by_year(_figures(prices), table), made_from=0)
    version = last_version(spark, table)
    touched = cut_lineage(landed.groupBy("ticker", year_number("date").alias("year")).agg(F.count("*").alias("landed_dates")))
    years = [f"_year={row['year']}" for row in touched.select("year").distinct().collect()]
    old = read_parts(spark, table, YEAR_FIGURES, years)
    new = cut_lineage(_figures(_touched_prices(prices, landed, touched)))
    if years:
        refreshed = old.join(touched.select(*keys), keys, "left_anti").select(*YEAR_FIGURES.names).union(new)
        replaced = {part: folder for part, folder in live_parts(spark, table, version).items() if part in years}
        publish(spark, table, _store_by_year(refreshed, table), replaced, version)
    updates = parse_company_lines(read_lines(spark, lines_path, "parquet"), keep=COMPANY_LINE_KEYS)
    companies = merge_companies(read_companies(spark, companies_path), updates)
    members = with_sector(read_parts(spark, table, YEAR_FIGURES).where("year BETWEEN 2009 AND 2018"), companies)
    report = sector_year_measures(members).select(*SECTOR_YEAR_REPORT.names).orderBy(*REPORT_ORDER)
    write_report(report, f"{output_path}/sector_years")
    figures = ("first_close", "last_close", "pct_change", "volume")
    sides = [rows.select(*keys, *[F.col(c).alias(f"{side}_{c}") for c in figures]) for rows, side in ((old, "old"), (new, "new"))]
    found = touched.join(sides[0], keys, "left").join(sides[1], keys, "left")
    return found.select(*keys, "landed_dates", *[f"{side}_{c}" for c in figures for side in ("old", "new")])


# Similar pairs of all years ----------------------------------------------------------------------

YEAR, CHANGES = T.StructField("year", T.IntegerType()), T.ArrayType(T.DoubleType())
STORED_PAIRS = T.StructType(
    [
        YEAR,
        T.StructField("ticker_a", T.StringType()),
        T.StructField("ticker_b", T.StringType()),
        T.StructField("profile_a", CHANGES),
        T.StructField("profile_b", CHANGES),
    ]
)
STORED_PROFILES = T.StructType([YEAR, T.StructField("ticker", T.StringType()), T.StructField("profile", CHANGES)])
PAIRS, PROFILES = "pairs:", "profiles:"  # kinds of parts of one table, so that they are published together


def _profiles(prices: DataFrame) -> DataFrame:
    """The complete profiles of every year, stored."""
    return cut_lineage(monthly_profiles(monthly_changes(prices, None), keys=("year", "ticker")))


def _pairs(profiles: DataFrame, tolerance: float, others: DataFrame | None = None) -> DataFrame:
    """Similar pairs among ``profiles``, or of ``profiles`` with ``others``, the smaller ticker first."""
    grid, capacity = plan_grid(profiles if others is None else others, ("year",))
    both = others is not None
    found = similarity_join(profiles, tolerance, True, both, ("year",), grid, capacity, others=others)
    turned = F.col("ticker_a") > F.col("ticker_b")
    columns = [
        F.when(turned, F.col(f"{name}_{other}")).otherwise(F.col(f"{name}_{own}")).alias(f"{name}_{own}")
        for name in ("ticker", "profile")
        for own, other in ("ab", "ba")
    ]
    return found.select("year", *columns).distinct()


def _largest_gap(a: str, b: str) -> Column:
    return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y)))


def similar_pairs_refresh_job(
    spark: SparkSession, prices_path: str, feed_path: str, output_path: str, tolerance: float = 0.5
) -> DataFrame:
    """Bring the stored similar pairs of every year up to date with landed price files.

    The pairs lie in ``<output_path>/pairs`` with the monthly changes of both
    tickers, beside the changes of all tickers; the first run computes both from the
    price table. Pairs whose tickers' changes stayed the same are taken
    over, and only tickers with other changes are compared with all others
    again. Only years with landed prices are rewritten. Returns every old and new pair, what
    became of it, and the largest difference of its months now.
    """
    table, keys, one = f"{output_path}/pairs", ["year", "ticker_a", "ticker_b"], ["year", "ticker"]
    prices, landed = read_prices(spark, prices_path), landed_prices(read_lines(spark, feed_path, "parquet"))
    if not last_version(spark, table):
        profiles = _profiles(prices)
        stored = _store_by_year(profiles, table, PROFILES) | _store_by_year(_pairs(profiles, tolerance), table, PAIRS)
        publish(spark, table, stored, made_from=0)
    version = last_version(spark, table)
    live = live_parts(spark, table, version)
    touched = cut_lineage(landed.select(year_number("date").alias("year"), "ticker").distinct())
    years = [f"_year={row['year']}" for row in touched.select("year").distinct().collect()]
    profiles = read_parts(spark, table, STORED_PROFILES, [PROFILES + year for year in years])
    pairs = read_parts(spark, table, STORED_PAIRS, [PAIRS + year for year in years])

    again = _profiles(_touched_prices(prices, landed, touched))
    current = cut_lineage(profiles.join(touched, one, "left_anti").unionByName(again))
    changed = cut_lineage(again.join(profiles, [*one, "profile"], "left_anti"))
    now = [current.toDF("year", f"ticker_{side}", f"now_{side}") for side in "ab"]
    old = cut_lineage(pairs.join(now[0], ["year", "ticker_a"], "left").join(now[1], ["year", "ticker_b"], "left"))
    same = F.col("profile_a").eqNullSafe(F.col("now_a")) & F.col("profile_b").eqNullSafe(F.col("now_b"))
    taken_over = old.where(same).select(*STORED_PAIRS.names)
    new = cut_lineage(taken_over.unionByName(_pairs(changed, tolerance, current)))
    if years:
        added = _store_by_year(current, table, PROFILES) | _store_by_year(new, table, PAIRS)
        replaced = {part: folder for part, folder in live.items() if part.split(":")[1] in years}
        publish(spark, table, added, replaced, version)

    before = old.select(*keys, F.lit(True).alias("was"), _largest_gap("now_a", "now_b").alias("now_gap"))
    both = before.join(new.select(*keys, _largest_gap("profile_a", "profile_b").alias("gap")), keys, "full")
    status = F.when(F.col("gap").isNull(), "removed").when(F.col("was"), "kept").otherwise("added")
    untouched = [part for part in live if part.startswith(PAIRS) and part.split(":")[1] not in years]
    others = read_parts(spark, table, STORED_PAIRS, untouched)
    return both.select(*keys, status.alias("status"), F.coalesce("gap", "now_gap").alias("new_gap")).union(
        others.select(*keys, F.lit("kept"), _largest_gap("profile_a", "profile_b"))
    )
