"""Writers for reports and tables.

Reports are written as delimited text with a header and replace earlier
output at the same location. Tables are Parquet. A table that replaces
another is stored whole before it takes the other's place, so a load that
fails or is stopped leaves the old table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.sources.csv_text import READ_OPTIONS
from tickerlens.sources.folders import folder_exists, fresh_name, move_folder, names_in


def write_report(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    sep: str = ",",
    header: bool = True,
    single_file: bool = False,
    template: str | None = None,
) -> str:
    """Write a report as delimited text (``fmt="csv"``) or as plain lines (``fmt="text"``).

    With a ``printf``-style ``template`` each row is rendered from all its
    columns, in order, and written as text lines. Text fields keep their
    leading and trailing spaces. ``single_file`` coalesces to one part file;
    use it only for reports known to be small. Sorted reports keep their
    order across part files (part order follows the sort's range partitions).
    """
    out = df.coalesce(1) if single_file else df
    if template is not None:
        out = formatted_lines(out, template, *out.columns)
        fmt = "text"
    if fmt == "text":
        out.write.mode("overwrite").text(path)
        return path
    (
        out.write.mode("overwrite")
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return path


def read_report(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True
) -> DataFrame:
    """Read a report written by :func:`write_report` back with its schema.

    Text comes back unchanged, line breaks and empty text included. Each part
    file is read by one task, as line breaks may stand inside fields.
    """
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    return reader.options(header=header, sep=sep, multiLine=True, lineSep="\n").csv(path)


def formatted_lines(df: DataFrame, template: str, *cols: str) -> DataFrame:
    """Render rows as text lines with a ``printf``-style template."""
    return df.select(F.format_string(template, *[F.col(c) for c in cols]).alias("value"))


# Marks in the names of a table's sisters: written but not yet in place, and taken out of place.
NEXT, REPLACED = ".next", ".replaced"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as a Parquet table at ``path`` (replacing it) and return a scan of it.

    The returned frame reads the stored files, so later steps do not
    recompute ``df`` and its lineage is cut. ``df`` may read from ``path``:
    it is stored whole beside the old table, which is then renamed to
    ``<path>.replaced-...`` and kept. If the job stops between the two
    renames, :func:`table_folder` finds the new table.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    written = fresh_name(path + NEXT)
    df.write.parquet(written)
    if folder_exists(spark, path):
        move_folder(spark, path, fresh_name(path + REPLACED))
    move_folder(spark, written, path)
    return spark.read.schema(df.schema).parquet(path)


def table_folder(spark: SparkSession, path: str) -> str:
    """Where the table of ``path`` lies: there, or where a job stopped while putting it in place.

    A missing table is looked for among its finished successors; a path with
    neither is returned as it is, for the reader to complain about.
    """
    path = path.rstrip("/")
    folder, _, name = path.rpartition("/")
    if any(mark in path for mark in "*?[{") or folder_exists(spark, path):
        return path
    sisters = names_in(spark, folder or ".")
    if any(sister.startswith(f"{name}{REPLACED}-") for sister in sisters):
        for sister in sorted(sisters, reverse=True):
            found = f"{folder}/{sister}" if folder else sister
            if sister.startswith(f"{name}{NEXT}-") and folder_exists(spark, f"{found}/_SUCCESS"):
                return found
    return path


def load_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Load ``df`` into the catalog table ``name``, replacing its contents.

    The rows go to a new folder, below ``path`` or in the warehouse, and the
    table is pointed there once they are stored. Earlier folders are kept.
    """
    spark = df.sparkSession
    base = path or f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.data"
    folder = f"{base.rstrip('/')}/{fresh_name('load')}"
    df.write.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == df.schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        drop_table(spark, name)
        spark.catalog.createTable(name, folder, "parquet", df.schema)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the catalog table ``name`` if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
