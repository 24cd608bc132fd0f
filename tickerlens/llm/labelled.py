"""Labelled sample texts for classifiers, and scores for whole text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

HELD_OUT_FOLDS = 5


def fold(id_column: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds))


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """At most ``per_class`` texts of each label (0 and 1) from outside the held-out fold.

    ``docs`` has doc_id and text, ``labels`` doc_id and the label column. The
    bound keeps training equally long at any size; which rows are taken
    depends only on their ids. NULL labels are left out, NULL texts are empty.
    """
    known = labels.where(fold("doc_id", HELD_OUT_FOLDS) != 0).select("doc_id", F.col(label).alias("label"))
    chosen = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    # Bounded by per_class, so it is safe to broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    found = sample.orderBy("doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label").toArrow()
    return found.column("text").to_pylist(), found.column("label").to_numpy().astype(np.int64)


def with_score(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], text_column: str = "text") -> DataFrame:
    """``docs`` with a ``score`` column computed from each whole text, replacing one of that name."""
    kept = [c for c in docs.columns if c != "score"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(batch.column(kept.index(text_column))), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*kept, "score"])

    return docs.select(*kept).mapInArrow(add, StructType([docs.schema[c] for c in kept] + [StructField("score", DoubleType())]))


def fit_logistic(features: np.ndarray, labels: np.ndarray, share: float = 0.5, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights and intercept of a logistic regression, the rows with label 1 weighing ``share`` of all."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weight = (np.array([1 - share, share]) / np.bincount(labels, minlength=2).clip(1))[labels]
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (weight * (labels - chance)) - penalty * weights
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights
