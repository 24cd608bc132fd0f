"""Scalar Column expressions.

Everything here compiles to built-in Catalyst expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used by the line-oriented pair report, January first.
MONTH_LABELS = ("GEN", "FEB", "MAR", "APR", "MAG", "GIU", "LUG", "AGO", "SET", "OTT", "NOV", "DIC")

# A price written as a plain decimal: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# A volume written as an integer.
PLAIN_INTEGER = r"^-?[0-9]+$"
# The shape of an ISO calendar date; validity is checked by the parser.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(first: Column | str, last: Column | str) -> Column:
    """Percent change ``(last - first) / first * 100``; NULL when ``first`` is 0 or NULL.

    ``try_divide`` keeps the division NULL-safe under ANSI mode instead of
    raising on a zero first price.
    """
    a, b = as_column(first), as_column(last)
    return F.try_divide(b - a, a) * F.lit(100.0)


def round_to(x: Column | str, scale: int | None = 2) -> Column:
    """Round half away from zero to ``scale`` decimals, on the binary value.

    ``round(x * 10^scale) / 10^scale`` rounds the double that the product
    actually holds, so ``1.005`` (stored just below 1.005) gives 1.0, as
    C's ``round`` and DuckDB do. ``scale=None`` leaves the value as is.
    """
    c = as_column(x)
    if scale is None:
        return c
    factor = F.lit(float(10**scale))
    return F.round(c * factor) / factor


def year_number(date: Column | str) -> Column:
    return F.year(as_column(date)).cast("int")


def month_number(date: Column | str) -> Column:
    return F.month(as_column(date)).cast("int")


def day_of_month(date: Column | str) -> Column:
    return F.dayofmonth(as_column(date)).cast("int")


def is_known_sector(sector: Column | str) -> Column:
    """A sector usable by the sector reports: not NULL, not empty, not the literal ``N/A``.

    The text is compared exactly; case and surrounding spaces are kept.
    """
    s = as_column(sector)
    return s.isNotNull() & (s != F.lit("")) & (s != F.lit("N/A"))


# White space removed from both ends of a landed line: space, tab, line feed,
# vertical tab, form feed and carriage return.
OUTER_SPACE = " \t\n\x0b\f\r"


def strip_outer_space(text: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    Spark's one-argument ``trim`` removes only the space character, so the
    characters to strip are listed.
    """
    return F.trim(as_column(text), F.lit(OUTER_SPACE))


def plain_decimal(text: Column | str) -> Column:
    """Parse a plain decimal (``-12.50``) as DOUBLE; anything else is NULL."""
    t = as_column(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def plain_integer(text: Column | str) -> Column:
    """Parse an integer as BIGINT; anything else, or an overflow, is NULL."""
    t = as_column(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def strict_date(text: Column | str) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date; other layouts and impossible dates are NULL."""
    t = as_column(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def month_label(month: Column | str) -> Column:
    """Month number 1..12 to its abbreviation; NULL outside that range."""
    labels = F.array(*[F.lit(x) for x in MONTH_LABELS])
    return F.get(labels, as_column(month).cast("int") - F.lit(1))


def pair_label(a: Column | str, b: Column | str) -> Column:
    """The text label ``A - B`` of a ticker pair."""
    return F.concat_ws(" - ", as_column(a), as_column(b))


def print_number(x: Column | str, scale: int = 2) -> Column:
    """Print a value already rounded to ``scale`` places as its shortest decimal.

    The fixed ``%.{scale}f`` text of such a value is exact, so dropping its
    trailing zeros (keeping one digit after the point) gives the shortest
    text that reads back as the same double: 20.0, -36.67, 0.0.
    From 1e16 on values print in exponent form: 1e+16, -1.25e+20.
    NULL prints as ``None``.
    """
    c = as_column(x)
    fixed = F.format_string(f"%.{scale}f", c)
    text = F.regexp_replace(fixed, r"(\.[0-9]*?[0-9])0+$", "$1")
    # As text, a large double has the fewest digits that read back, as 1.0E16 or -1.25E20.
    exponent = F.regexp_replace(F.regexp_replace(c.cast("string"), r"\.0E", "E"), "E", "e+")
    return F.when(c.isNull(), F.lit("None")).when(F.abs(c) >= F.lit(1e16), exponent).otherwise(text)
