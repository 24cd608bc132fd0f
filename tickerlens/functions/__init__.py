"""Column expressions shared by the operators: all built-in Spark functions."""

from tickerlens.functions.columns import (
    MONTH_LABELS,
    as_column,
    day_of_month,
    is_known_sector,
    month_label,
    month_number,
    pair_label,
    pct_change,
    plain_decimal,
    plain_integer,
    print_number,
    round_to,
    strict_date,
    strip_outer_space,
    year_number,
)

__all__ = [
    "MONTH_LABELS",
    "as_column",
    "day_of_month",
    "is_known_sector",
    "month_label",
    "month_number",
    "pair_label",
    "pct_change",
    "plain_decimal",
    "plain_integer",
    "print_number",
    "round_to",
    "strict_date",
    "strip_outer_space",
    "year_number",
]
