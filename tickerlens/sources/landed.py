"""Parsing of landed text files, one table row per delivered line.

Landed lines arrive as rows of ``(seq | arrived_at, file_name, line_no,
line)``. Parsing is done with built-in string functions on those rows, so
it is split across tasks like any scan and never depends on which file or
partition a line sits in.

Price lines: the line is stripped of outer white space and split at every
comma; exactly 8 fields are needed and a first field of ``ticker`` marks a
header. Empty fields are NULL; a price must be a plain decimal, a volume an
integer and a date a valid ``yyyy-MM-dd``, or the value is NULL.

Company lines: one CSV record of 5 fields, each either unquoted without a
double quote, or enclosed in double quotes with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions import plain_decimal, plain_integer, strict_date, strip_outer_space
from tickerlens.operators.joins import HOT_KEY_ROWS, hot_key_join
from tickerlens.schemas import COMPANY_COLUMNS, PRICE_COLUMNS

PRICE_FIELDS = len(PRICE_COLUMNS)
DECIMAL_FIELDS = ("open", "close", "adj_close", "low", "high")

# Line kinds assigned by classify_price_lines.
HEADER, BLANK, FIELD_COUNT, BAD_VALUE, OK = "header", "blank", "field_count", "bad_value", "ok"
# Further reasons why a line can't be merged.
QUOTING, NO_TICKER, NO_DATE = "quoting", "no_ticker", "no_date"

# A price line whose 8 fields all hold valid text: a non-empty ticker, five plain decimals,
# an integer volume and a yyyy-MM-dd date, any of the last seven possibly empty.
_DECIMAL = r"(-?[0-9]+(\.[0-9]+)?)?"
VALID_PRICE_LINE = "^[^,]+," + ",".join([_DECIMAL] * 5) + r",(-?[0-9]+)?,([0-9]{4}-[0-9]{2}-[0-9]{2})?$"

# One CSV field: a quoted field with doubled inner quotes, or an unquoted one without quotes.
CSV_FIELD = r'"(?:[^"]|"")*"|[^",]*'
COMPANY_RECORD = "^" + ",".join(f"({CSV_FIELD})" for _ in COMPANY_COLUMNS) + "$"
CSV_RECORD = f"^(?:{CSV_FIELD})(?:,(?:{CSV_FIELD}))*$"


def _empty_to_null(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def _split_lines(feed: DataFrame, line_col: str) -> DataFrame:
    """Trimmed text, field count and the raw text of each of the 8 fields (NULL when absent)."""
    cols = feed.columns
    text = feed.select(*cols, strip_outer_space(F.col(line_col)).alias("_text"))
    split = text.select(*cols, "_text", F.split("_text", ",", -1).alias("_fields"))
    return split.select(
        *cols,
        "_text",
        F.size("_fields").alias("_n"),
        *[F.get("_fields", i).alias(f"_raw_{name}") for i, name in enumerate(PRICE_COLUMNS)],
    )


def _kind() -> Column:
    """Line kind from the split columns.

    A well-formed line matches :data:`VALID_PRICE_LINE` as a whole; beyond
    the pattern only the volume's range and the date's calendar validity
    need a parse. Keeping this test compact matters: Spark pushes filters on
    the kind down to the scan and inlines it there.
    """
    volume, date = F.col("_raw_volume"), F.col("_raw_date")
    bad = (
        ~F.col("_text").rlike(VALID_PRICE_LINE)
        | ((volume != F.lit("")) & volume.try_cast("bigint").isNull())
        | ((date != F.lit("")) & F.try_to_date(date, "yyyy-MM-dd").isNull())
    )
    return (
        F.when(F.col("_text") == F.lit(""), F.lit(BLANK))
        .when(F.col("_raw_ticker") == F.lit("ticker"), F.lit(HEADER))
        .when(F.col("_n") != F.lit(PRICE_FIELDS), F.lit(FIELD_COUNT))
        .when(bad, F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )


def _typed(split: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The typed price columns of split lines; empty or invalid values are NULL."""
    parsers = {name: plain_decimal for name in DECIMAL_FIELDS}
    parsers["volume"] = plain_integer
    parsers["date"] = strict_date
    return split.select(
        *keep,
        _empty_to_null(F.col("_raw_ticker")).alias("ticker"),
        *[parse(F.col(f"_raw_{name}")).alias(name) for name, parse in parsers.items()],
    ).select(*keep, *PRICE_COLUMNS)


def classify_price_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed price columns and a ``kind`` to every landed line.

    ``kind`` is ``header``, ``blank``, ``field_count`` (not 8 fields),
    ``bad_value`` (empty ticker, or a non-empty field that does not parse)
    or ``ok``. Parsed columns hold NULL where a value is empty or invalid,
    and on lines without 8 fields.
    """
    split = _split_lines(feed, line_col).withColumn("kind", _kind())
    well_formed = F.col("_n") == F.lit(PRICE_FIELDS)
    typed = _typed(split, (*feed.columns, "kind", "_n"))
    return typed.select(
        *feed.columns, *[F.when(well_formed, F.col(c)).alias(c) for c in PRICE_COLUMNS], "kind"
    )


def parse_price_lines(
    feed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line"
) -> DataFrame:
    """Typed price rows of every 8-field, non-header line; invalid values are NULL.

    ``keep`` names the line columns carried in front of the price columns.
    """
    split = _split_lines(feed, line_col)
    loadable = split.where(
        (F.col("_text") != F.lit(""))
        & (F.col("_raw_ticker") != F.lit("ticker"))
        & (F.col("_n") == F.lit(PRICE_FIELDS))
    )
    return _typed(loadable, keep)


def quarantine_price_lines(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that cannot be loaded, with the reason: ``blank``, ``field_count`` or ``bad_value``.

    Headers are neither loaded nor listed. The line text is kept untrimmed.
    """
    split = _split_lines(feed, line_col).withColumn("reason", _kind())
    failed = split.where(F.col("reason").isin(BLANK, FIELD_COUNT, BAD_VALUE))
    return failed.select("seq", "file_name", "line_no", line_col, "reason")


def loadable_price_lines(
    feed: DataFrame, keep: tuple[str, ...] = ("seq", "file_name", "line_no"), line_col: str = "line"
) -> DataFrame:
    """Price rows of the lines that pass every check (the complement of the quarantine)."""
    split = _split_lines(feed, line_col).withColumn("kind", _kind())
    return _typed(split.where(F.col("kind") == F.lit(OK)), keep)


def resent_lines(feed: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Lines whose exact text already arrived at a smaller ``seq``, with that first ``seq``.

    The first arrival and the number of copies of each text come from one
    aggregate over a digest of the text, so that no line is shuffled whole. Matching lines back to it is a
    :func:`hot_key_join`, so a text delivered very many times (a third of
    all lines, say) is spread over several tasks instead of one.
    """
    text = strip_outer_space(F.col("line"))
    lines = feed.where((text != F.lit("")) & (F.split(text, ",", 2)[0] != F.lit("ticker")))
    lines = lines.select("seq", "file_name", "line_no", F.sha2("line", 256).alias("digest"))
    first = lines.groupBy("digest").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("_copies"))
    out = hot_key_join(lines, first, ["digest"], "_copies", hot_rows).where(F.col("seq") > F.col("first_seq"))
    return out.select("seq", "file_name", "line_no", "first_seq")


def parse_company_lines(
    lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line"
) -> DataFrame:
    """Typed company rows of the well-formed, non-header lines.

    A line must be exactly 5 CSV fields under the quoting rule above; other
    lines, blank lines and headers are dropped. Quoted fields lose their
    outer quotes and undouble inner ones; commas inside them are kept. An
    empty field is NULL; ``N/A`` stays text.
    """
    line = F.col(line_col)
    valid = lines.where(line.rlike(COMPANY_RECORD) & (strip_outer_space(line) != F.lit("")))
    cols = []
    for i, name in enumerate(COMPANY_COLUMNS, start=1):
        raw = F.regexp_extract(line, COMPANY_RECORD, i)
        quoted = raw.startswith('"')
        inner = F.regexp_replace(F.regexp_extract(raw, r'(?s)^"(.*)"\z', 1), '""', '"')
        value = F.when(quoted, inner).otherwise(raw)
        cols.append(_empty_to_null(value).alias(name))
    parsed = valid.select(*keep, *cols)
    return parsed.where(F.col("ticker").isNull() | (F.col("ticker") != F.lit("ticker")))


def merge_kinds_of_price_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``kind``: why a price line can't be merged by ticker and date, or ``header`` or ``ok``.

    Only the ticker and the date must be valid; other values may be missing.
    """
    split = _split_lines(lines, "line")
    kind = (
        F.when(F.col("_text") == "", BLANK)
        .when(F.col("_raw_ticker") == "ticker", HEADER)
        .when(F.col("_n") != PRICE_FIELDS, FIELD_COUNT)
        .when(F.col("_raw_ticker") == "", NO_TICKER)
        .when(strict_date(F.col("_raw_date")).isNull(), NO_DATE)
        .otherwise(OK)
    )
    return split.select(*lines.columns, kind.alias("kind"))


def merge_kinds_of_company_lines(lines: DataFrame) -> DataFrame:
    """``lines`` with ``kind``: why a company line can't be merged by ticker, or ``header`` or ``ok``."""
    line = F.col("line")
    first = F.regexp_extract(line, f"^({CSV_FIELD})(?:,|$)", 1)
    kind = (
        F.when(strip_outer_space(line) == "", BLANK)
        .when(first.isin("ticker", '"ticker"'), HEADER)
        .when(~line.rlike(CSV_RECORD), QUOTING)
        .when(~line.rlike(COMPANY_RECORD), FIELD_COUNT)
        .when(first.isin("", '""'), NO_TICKER)
        .otherwise(OK)
    )
    return lines.withColumn("kind", kind)
