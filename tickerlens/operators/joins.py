"""Joins of a large table to a small keyed table that stay fast when one key is hot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import cut_lineage

# Largest row count of the small side that is broadcast (a few tens of MB for narrow rows).
BROADCAST_ROWS = 1_000_000
# Buckets a hot key of the large side is split into when the small side is too big to broadcast.
SALT_BUCKETS = 16
# Joins whose result is the same however often the small side is copied into buckets.
SAFE_JOINS = ("inner", "left", "left_semi", "left_anti")


def keyed_join(
    big: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    salt_buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``keys`` without sending a hot key of ``big`` to one task.

    ``small`` is counted first. Up to ``broadcast_rows`` rows it is
    broadcast, so ``big`` is joined where it lies and never shuffled.
    Beyond that, each row of ``big`` goes to one of ``salt_buckets`` buckets
    by a hash of its columns (the same row always lands in the same bucket,
    so a retried task reproduces its output) and ``small`` is copied into
    every bucket; a key holding a large share of ``big`` is then spread over
    ``salt_buckets`` tasks. ``how`` must be a join that returns unmatched
    rows of ``big`` only: copies of ``small`` would return its own repeatedly.
    """
    if how not in SAFE_JOINS:
        raise ValueError(f"how must be one of {', '.join(SAFE_JOINS)}, not {how!r}")
    keys = list(keys)
    if small.count() <= broadcast_rows:
        return big.join(F.broadcast(small), keys, how)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets))
    salted_big = big.withColumn("_bucket", bucket)
    copied_small = small.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(copied_small, [*keys, "_bucket"], how).drop("_bucket")


# Rows of one key that one task of a hot-key join handles at most.
HOT_KEY_ROWS = 1_000_000


def hot_key_join(
    big: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    rows_col: str,
    capacity: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Inner join of ``big`` to ``per_key`` (one row per key) that splits keys with many rows.

    ``per_key[rows_col]`` says how many rows of ``big`` carry the key; it
    comes from the aggregate that built ``per_key``, which is stored once, as
    it is read twice. Keys with more than ``capacity`` rows are hot: their rows of
    ``big`` are spread over ``ceil(rows / capacity)`` buckets by a hash of
    the row, and their ``per_key`` row is copied into each bucket. The hot
    list has at most ``rows(big) / capacity`` entries and is broadcast.
    ``rows_col`` is not part of the output.
    """
    keys = list(keys)
    per_key = cut_lineage(per_key)
    hot = per_key.where(F.col(rows_col) > F.lit(capacity)).select(
        *keys, F.ceil(F.col(rows_col) / F.lit(capacity)).alias("_buckets")
    )
    hot = F.broadcast(hot)
    buckets = F.coalesce(F.col("_buckets"), F.lit(1))
    spread = big.join(hot, keys, "left").select(
        *big.columns, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), buckets).alias("_bucket")
    )
    copies = per_key.join(hot, keys, "left").select(
        *[c for c in per_key.columns if c != rows_col],
        F.explode(F.sequence(F.lit(0), buckets - F.lit(1))).alias("_bucket"),
    )
    return spread.join(copies, [*keys, "_bucket"], "inner").drop("_bucket")
