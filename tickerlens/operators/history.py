"""The company list over time: every version of a record and when it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.merge import latest_per_key
from tickerlens.schemas import COMPANY_COLUMNS


def company_history(companies: DataFrame, update_rows: DataFrame) -> DataFrame:
    """Every version of each company's record with ``valid_from`` and ``valid_to``.

    ``companies`` is the list before any update; its distinct rows are valid
    from NULL on. ``update_rows`` are parsed company lines. A delivered
    record closes what was open for its ticker and opens a version, unless it
    equals the only open one in every field. Of one delivery, a ticker's last
    line counts. Open versions (``valid_to`` NULL) are the rows that merging
    the updates gives.

    Reducing the lines to one per ticker and delivery comes first, so the
    window over a ticker holds one row per delivered file at most.
    """
    record = F.struct(*COMPANY_COLUMNS)
    listed = companies.select(*COMPANY_COLUMNS).distinct()
    values = [c for c in COMPANY_COLUMNS if c != "ticker"]
    valid = update_rows.where(F.col("ticker").isNotNull())
    delivered = latest_per_key(valid, ["ticker", "arrived_at"], ["line_no", "file_name"], values)
    only = listed.groupBy("ticker").agg(F.count("*").alias("rows"), F.max(record).alias("listed")).where("rows = 1")
    in_order = Window.partitionBy("ticker").orderBy("arrived_at")
    # What is open when a record arrives equals the record before it: a record that opens nothing equals what is open.
    compared = delivered.join(only.select("ticker", "listed"), "ticker", "left").withColumn(
        "open", F.coalesce(F.lag(record).over(in_order), F.col("listed"))
    )
    opened = compared.where(~record.eqNullSafe(F.col("open")))
    versions = opened.select(
        *COMPANY_COLUMNS, F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(in_order).alias("valid_to")
    )
    first = opened.groupBy("ticker").agg(F.min("arrived_at").alias("valid_to"))
    before = listed.join(first, "ticker", "left").select(
        *COMPANY_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"
    )
    return before.unionByName(versions)
