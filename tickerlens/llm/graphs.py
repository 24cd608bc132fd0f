"""Groups of rows and connected groups of ids, computed by Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.session import cut_lineage


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches that end where a group ends, with the groups' bounds, from rows sorted by their first column."""

    def joined(parts: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        batch = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        keys = batch.column(0).to_numpy()
        return batch, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy()
        last = int(np.argmax(keys == keys[-1]))
        if last or held and held[-1].column(0)[0].as_py() != keys[0]:
            if parts := [*held, *([batch.slice(0, last)] if last else [])]:
                yield joined(parts)
            held = []
        held.append(batch.slice(last))
    if held:
        yield joined(held)


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the smallest id that links lead to."""
    lowest = ids.copy()
    while True:
        reached = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reached == lowest).all():
            return lowest
        lowest = reached


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id is connected to, as (id, group_id).

    ``links`` has two id columns, a and b, with few different b for each a.
    First all ids that one a is linked to are linked to the smallest of them
    instead: where many a share their b, this leaves about one link an id.
    Every round, ids then take over the smallest group among their
    neighbours, and the group of that group, so the rounds grow with the
    logarithm of the longest chain. Each round's result is stored in the
    checkpoint folder.
    """
    reached = cut_lineage(links.groupBy("a").agg(F.collect_set("b").alias("reached"))).withColumn("b", F.array_min("reached"))
    among = reached.select("b", "reached").distinct().select(F.explode("reached").alias("a"), "b")
    fewer = reached.select("a", "b").union(among).where("a <> b")
    both = cut_lineage(fewer.union(fewer.select("b", "a")).distinct())
    groups = cut_lineage(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("group_id")))
    while True:
        near = (
            both.join(groups.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("group_id").alias("near"))
        )
        stepped = groups.join(near, "id").select("id", "group_id", F.least("group_id", "near").alias("near"))
        beyond = groups.select(F.col("id").alias("near"), F.col("group_id").alias("beyond"))
        moved = cut_lineage(
            stepped.join(beyond, "near", "left").select(
                "id", F.least("near", "beyond").alias("group_id"), F.col("group_id").alias("before")
            )
        )
        groups = moved.select("id", "group_id")
        if not moved.where("group_id <> before").limit(1).count():
            return groups
