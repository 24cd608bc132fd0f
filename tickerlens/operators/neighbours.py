"""The nearest other profiles of every profile, however far away they are.

A similarity join needs a tolerance; this search has none, so it bounds itself:

* Profiles are dealt to blocks of about ``BLOCK_ROWS`` that lie close together.
* The ``k``-th nearest profile of a row's own block is an upper limit: no farther
  profile can be among its ``k`` nearest.
* Each row then visits only the blocks whose bounding box lies within that limit and
  brings back the ``k`` nearest it finds there. The best ``k`` of all visits remain.

A task compares the visitors from one block with the rows of another, so its size
doesn't depend on how many profiles there are or how many are alike, and pairs that are
not among a row's nearest never leave it. The boxes are held by every task: one row of 24
numbers for each block.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.operators.similarity import MONTHS, widest_months
from tickerlens.session import cut_lineage

BLOCK_ROWS = 1000
COMPARED_ROWS = 256  # visitors compared at once, which bounds the memory of a task


def _in_blocks(profiles: DataFrame, block_rows: int) -> DataFrame:
    """``ticker``, ``profile`` and ``block``; profiles of a block are alike in the months that spread most."""
    blocks = max(1, math.ceil(profiles.count() / block_rows))
    if blocks == 1:
        return profiles.select("ticker", "profile", F.lit(0).alias("block"))
    months = widest_months(profiles, 3)
    parts = math.ceil(blocks ** (1 / len(months)))
    shares = [i / parts for i in range(1, parts)]
    cuts = profiles.agg(*[F.percentile_approx(F.col("profile")[m], shares).alias(f"cuts{m}") for m in months]).first()
    places = [F.size(F.filter(F.lit(cuts[f"cuts{m}"]), lambda cut, m=m: cut < F.col("profile")[m])) for m in months]
    # The ticker comes last, so that a crowd of equal profiles is split too.
    dealt = profiles.repartitionByRange(blocks, *places, F.col("ticker"))
    return cut_lineage(dealt.select("ticker", "profile", F.spark_partition_id().alias("block")))


def _distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The largest difference in any month between each row and each of the others."""
    apart = np.zeros((len(rows), len(others)))
    for a, b in zip(rows.T, others.T, strict=True):
        np.maximum(apart, np.abs(a[:, None] - b[None, :]), out=apart)
    return apart


def _visits(k: int, boxes: dict[int, tuple[np.ndarray, np.ndarray]]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    numbers = np.array(list(boxes), np.int64)
    low, high = (np.array([box[side] for box in boxes.values()]) for side in (0, 1))

    def visits(block: pd.DataFrame) -> pd.DataFrame:
        """One row for each profile of a block and each block where a nearer one may be."""
        rows, found = np.stack(block["profile"]), []
        for start in range(0, len(rows), COMPARED_ROWS):
            part = rows[start : start + COMPARED_ROWS]
            # A row is at distance 0 from itself, so the k-th other is at position k.
            limit = np.partition(_distances(part, rows), k, axis=1)[:, k] if len(rows) > k else np.full(len(part), np.inf)
            for i, row in enumerate(part):
                apart = np.maximum(np.maximum(low - row, row - high), 0).max(axis=1)
                visited = numbers[apart <= limit[i]]
                found.append((np.full(len(visited), start + i), visited))
        row, target = (np.concatenate(column) for column in zip(*found, strict=True))
        return block.iloc[row].assign(target=target)[["block", "target", "ticker", "profile"]]

    return visits


def _nearest(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def nearest(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` members nearest to each visitor; among equally near ones, the first by name."""
        members = members.sort_values("ticker")
        names, others, parts = members["ticker"].to_numpy(), np.stack(members["profile"]), []
        for start in range(0, len(visitors), COMPARED_ROWS):
            part = visitors.iloc[start : start + COMPARED_ROWS]
            apart = _distances(np.stack(part["profile"]), others)
            own = part["ticker"].to_numpy()[:, None] == names[None, :]
            apart[own] = np.inf
            order = np.argsort(apart, axis=1, kind="stable")[:, :k]
            row = np.repeat(np.arange(len(part)), order.shape[1])
            order = order.ravel()
            parts.append(
                pd.DataFrame({"ticker": part["ticker"].to_numpy()[row], "neighbour": names[order], "distance": apart[row, order]})
            )
        found = pd.concat(parts)
        return found[found["ticker"] != found["neighbour"]]

    return nearest


def nearest_profiles(profiles: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` nearest other profiles of each: ``ticker, neighbour_rank, neighbour, distance``.

    ``profiles`` has one row per ``ticker`` with a ``profile`` of 12 finite
    numbers, and is read several times, so it should be stored. The distance
    is the largest difference in any month. Equal distances are ranked by the
    neighbour's name in binary text order. With ``k`` others or fewer, all are
    returned; a single profile has no rows.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k!r}")
    placed = _in_blocks(profiles, block_rows)
    month = [F.col("profile")[m] for m in range(MONTHS)]
    bounds = placed.groupBy("block").agg(F.array(*map(F.min, month)).alias("low"), F.array(*map(F.max, month)).alias("high"))
    boxes = {row["block"]: (np.array(row["low"]), np.array(row["high"])) for row in bounds.collect()}
    if not boxes:
        return profiles.select("ticker", F.lit(1).alias("neighbour_rank"), F.col("ticker").alias("neighbour"), F.lit(0.0).alias("distance"))

    visits = cut_lineage(
        placed.groupBy("block").applyInPandas(_visits(k, boxes), "block int, target int, ticker string, profile array<double>")
    )
    pairs = visits.select(F.col("block").alias("from_block"), F.col("target").alias("to_block")).distinct()
    members = pairs.join(placed.select(F.col("block").alias("to_block"), "ticker", "profile"), "to_block")
    found = (
        visits.groupBy("block", "target")
        .cogroup(members.groupBy("from_block", "to_block"))
        .applyInPandas(_nearest(k), "ticker string, neighbour string, distance double")
    )
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy("distance", "neighbour"))
    return found.withColumn("neighbour_rank", rank).where(F.col("neighbour_rank") <= k).select(
        "ticker", "neighbour_rank", "neighbour", "distance"
    )
