"""Saved records in tuple notation, turned back into typed rows.

A record line looks like ``('ABCD', 20.0, 1500.0, '2010-01-04', 'HEALTH CARE')``:
text in single quotes, numbers as decimals, ``None`` for a missing value.
Values hold no comma or quote, so a record splits at its commas; quoted text
keeps its spaces and case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions import strict_date, strip_outer_space
from tickerlens.schemas import JOINED_RECORDS


def _value(field: Column) -> Column:
    """The text of one tuple element: quoted text unquoted, ``None`` as NULL."""
    v = strip_outer_space(field)
    quoted = F.regexp_extract(v, r"(?s)^'(.*)'\z", 1)
    return F.when(v == F.lit("None"), F.lit(None).cast("string")).when(v.startswith("'"), quoted).otherwise(v)


def parse_tuple_lines(
    lines: DataFrame,
    schema: T.StructType = JOINED_RECORDS,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    line_col: str = "line",
) -> DataFrame:
    """One typed row per non-blank line; blank lines give none, repeated lines repeat."""
    text = strip_outer_space(F.col(line_col))
    body = F.regexp_replace(F.regexp_replace(text, r"^\(", ""), r"\)$", "")
    fields = F.split(body, ",", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        v = _value(fields[i])
        if isinstance(field.dataType, T.DateType):
            typed = strict_date(v)
        elif isinstance(field.dataType, T.StringType):
            typed = v
        else:
            typed = v.try_cast(field.dataType)
        cols.append(typed.alias(field.name))
    return lines.where(text != F.lit("")).select(*keep, *cols)
