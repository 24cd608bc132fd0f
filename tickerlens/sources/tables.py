"""Typed scans of the price and company tables.

Tables can be Parquet (the default) or the delimited text files they are
exported as. Text is always read with a fixed schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.schemas import COMPANIES, PRICES
from tickerlens.sources.csv_text import READ_OPTIONS
from tickerlens.sources.landed import parse_price_lines
from tickerlens.sources.sinks import table_folder


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    lowered = path.rstrip("/").lower()
    return "csv" if lowered.endswith((".csv", ".txt")) else "parquet"


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None, line_breaks: bool = False
) -> DataFrame:
    """Read a table in Parquet or CSV and cast it to ``schema``'s columns and types.

    ``line_breaks`` is for CSV, see :func:`read_csv_table`.
    """
    kind = _format_of(path, fmt)
    if kind in ("csv", "text"):
        return read_csv_table(spark, path, schema, line_breaks=line_breaks)
    df = spark.read.parquet(table_folder(spark, path))
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields])


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, line_breaks: bool = False
) -> DataFrame:
    """Quote-aware CSV scan with a fixed schema.

    ``escape='"'`` reads doubled quotes inside quoted fields (``"ALPHA ""A"", INC."``)
    correctly; Spark's default escape character would split such fields.
    Values that do not parse as their column's type become NULL. A header line
    repeated inside the data is dropped as well as the first one. An empty
    field is NULL, a quoted empty one is empty text. With ``line_breaks``
    quoted fields may span lines; each file is then read by a single task.
    """
    reader = spark.read.schema(schema).options(**READ_OPTIONS).option("header", header)
    if line_breaks:
        reader = reader.options(multiLine=True, lineSep="\n")
    df = reader.csv(path)
    first = schema.fields[0].name
    return df.where(F.col(first).isNull() | (F.col(first) != F.lit(first)))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``(file_name, line)`` rows."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_lines(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Landed lines: a Parquet table of lines (``.parquet`` or ``fmt="parquet"``) or plain text files.

    Text files give ``(file_name, line)``; a table of lines keeps its own
    columns (such as ``seq``, ``line_no`` and ``arrived_at``).
    """
    kind = fmt or ("parquet" if path.rstrip("/").lower().endswith(".parquet") else "text")
    if kind == "parquet":
        return spark.read.parquet(path)
    return read_text_lines(spark, path)


def read_prices(
    spark: SparkSession, path: str, fmt: str | None = None, drop_malformed: bool = False
) -> DataFrame:
    """The 8-column daily price table.

    With ``drop_malformed`` the files are read as text lines and parsed
    line by line: headers (also repeated ones), blank lines and lines with
    other than 8 fields are dropped, and values that do not parse are NULL.
    Spark's own ``DROPMALFORMED`` mode is not used, because which rows it
    drops depends on the columns a query selects.
    """
    if drop_malformed:
        return parse_price_lines(read_text_lines(spark, path), keep=())
    return read_table(spark, path, PRICES, fmt)


def read_companies(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The 5-column company table; in CSV, quoted names may hold line breaks."""
    return read_table(spark, path, COMPANIES, fmt, line_breaks=True)
