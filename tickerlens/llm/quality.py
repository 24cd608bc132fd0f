"""Quality scores from a byte-level convolutional network in numpy.

Bytes are embedded, learned filters slide over the whole text, and each filter's
strongest answer is kept in every one of the overlapping chunks that cover it. The
chunks' mean and maximum are combined into the probability that the text is of good
quality. Nothing depends on words or language.

NULL and empty texts are read as a single blank. Without labels of both classes,
every text scores 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.labelled import HELD_OUT_FOLDS, fold, sample_texts, with_score
from tickerlens.llm.words import text_slices

SAMPLE_PER_CLASS = 1_500
GOOD_FROM = 0.3
SLICE_BYTES = 128 << 10
CHANNELS, WIDTH, STRIDE, FILTERS = 4, 12, 2, 32
HALF_CHUNK = 128  # windows; a chunk is two neighbouring halves, so each half is in two chunks
HALVES_AT_ONCE = 1024  # which bounds memory however long a text is
STEPS, BATCH_BYTES, RATE = 400, 64 << 10, 6e-3


class QualityModel:
    """A network with one convolution, max-pooling by chunk and a logistic output."""

    def __init__(self, texts: list[str], labels: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.parts = {
            "bytes": rng.normal(0, 0.5, (256, CHANNELS)).astype(np.float32),
            "filters": rng.normal(0, 0.2, (WIDTH * CHANNELS, FILTERS)).astype(np.float32),
            "bias": np.zeros(FILTERS, np.float32),
            "output": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
            "offset": np.zeros(1, np.float32),
        }
        self.trained = len(set(labels.tolist())) == 2
        if self.trained:
            self._train(texts, labels, rng)

    @staticmethod
    def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes with blanks after each text, where the windows start, and each text's first window."""
        lengths = np.diff(offsets)
        padded_at = offsets[:-1] + np.arange(len(lengths)) * (WIDTH + 1)
        padded = np.full(len(data) + len(lengths) * (WIDTH + 1), 0x20, np.uint8)
        padded[np.arange(len(data)) + np.repeat(np.arange(len(lengths)) * (WIDTH + 1), lengths)] = data
        counts = np.maximum(1, -(-lengths // STRIDE))
        first = np.concatenate([[0], np.cumsum(counts)])
        starts = np.repeat(padded_at - first[:-1] * STRIDE, counts) + np.arange(first[-1]) * STRIDE
        return padded, starts, first

    def _peaks(self, padded: np.ndarray, starts: np.ndarray, half_at: np.ndarray, places: bool):
        """Every filter's strongest answer in each half and, with ``places``, where the first window that gave it starts."""
        ends = np.append(half_at[1:], len(starts))
        peaks = np.empty((len(half_at), FILTERS), np.float32)
        windows = np.empty((len(half_at), FILTERS), np.int64) if places else None
        for a in range(0, len(half_at), HALVES_AT_ONCE):
            b = min(a + HALVES_AT_ONCE, len(half_at))
            own, at = starts[half_at[a] : ends[b - 1]], half_at[a:b] - half_at[a]
            embedded = self.parts["bytes"][padded[own[0] : own[-1] + WIDTH]]
            view = np.lib.stride_tricks.sliding_window_view(embedded.reshape(-1), WIDTH * CHANNELS)[::CHANNELS]
            answers = view[own - own[0]] @ self.parts["filters"]
            peaks[a:b] = np.maximum.reduceat(answers, at, axis=0)
            if places:
                reached = answers == np.repeat(peaks[a:b], ends[a:b] - half_at[a:b], axis=0)
                first = np.minimum.reduceat(np.where(reached, np.arange(len(own))[:, None], len(own)), at, axis=0)
                windows[a:b] = own[first]
        return peaks, windows

    def _forward(self, data: np.ndarray, offsets: np.ndarray, training: bool = False):
        padded, starts, first = self._windows(data, offsets)
        halves = -(-np.diff(first) // HALF_CHUNK)
        first_half = np.concatenate([[0], np.cumsum(halves)])
        half_at = np.repeat(first[:-1] - first_half[:-1] * HALF_CHUNK, halves) + np.arange(first_half[-1]) * HALF_CHUNK
        peaks, strongest = self._peaks(padded, starts, half_at, training)
        # A text's last half has no neighbour and is a chunk of its own.
        after = np.minimum(np.arange(len(peaks)) + 1, np.repeat(first_half[1:], halves) - 1)
        chunks = np.maximum(np.maximum(peaks, peaks[after]) + self.parts["bias"], 0)
        mean = np.add.reduceat(chunks, first_half[:-1], axis=0) / halves[:, None]
        most = np.maximum.reduceat(chunks, first_half[:-1], axis=0)
        pooled = np.concatenate([mean, most], axis=1)
        chance = 1 / (1 + np.exp(-np.clip(pooled @ self.parts["output"] + self.parts["offset"], -30, 30)))
        return chance, (padded, strongest, peaks, after, halves, first_half, chunks, most, pooled)

    def _slopes(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> dict:
        """The slope of the weighted log loss in every parameter."""
        chance, kept = self._forward(data, offsets, training=True)
        padded, window, peaks, after, halves, first_half, chunks, most, pooled = kept
        error = ((chance - labels) * weights).astype(np.float32)
        back = error[:, None] * self.parts["output"]
        text = np.repeat(np.arange(len(labels)), halves)
        strongest = chunks == most[text]
        ties = np.add.reduceat(strongest.astype(np.float32), first_half[:-1], axis=0)
        slope = back[text, :FILTERS] / halves[text][:, None] + back[text, FILTERS:] * strongest / ties[text]
        slope *= chunks > 0
        # To the half that holds a chunk's peak, and there to the first window that gave it.
        from_next = peaks[after] > peaks
        by_half = np.where(from_next, 0, slope)
        np.add.at(by_half, after, np.where(from_next, slope, 0))
        seen = padded[window[:, :, None] + np.arange(WIDTH)]
        inputs = self.parts["bytes"][seen].reshape(*window.shape, WIDTH * CHANNELS)
        spread = by_half[:, :, None] * self.parts["filters"].T[None]
        touched = seen.ravel()
        spread = spread.reshape(-1, CHANNELS)
        return {
            "bytes": np.stack([np.bincount(touched, spread[:, c], 256) for c in range(CHANNELS)], axis=1),
            "filters": np.einsum("hf,hfk->kf", by_half, inputs),
            "bias": slope.sum(axis=0),
            "output": error @ pooled,
            "offset": error.sum(keepdims=True),
        }

    def _train(self, texts: list[str], labels: np.ndarray, rng: np.random.Generator) -> None:
        """Adam over batches of whole texts; both classes weigh the same."""
        weights = (0.5 / np.bincount(labels, minlength=2))[labels] * len(labels)
        drift = {name: np.zeros_like(part) for name, part in self.parts.items()}
        spread = {name: np.zeros_like(part) for name, part in self.parts.items()}
        step = 0
        while step < STEPS:
            order = rng.permutation(len(texts))
            for start, end, data, offsets in text_slices(pa.array([texts[i] for i in order], pa.string()), BATCH_BYTES):
                step += 1
                rows = order[start:end]
                rate = RATE * max(0.02, 1 - step / STEPS)
                for name, slope in self._slopes(data, offsets, labels[rows], weights[rows] / len(rows)).items():
                    drift[name] += 0.1 * (slope - drift[name])
                    spread[name] += 0.001 * (slope**2 - spread[name])
                    self.parts[name] -= (
                        rate * (drift[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.999**step)) + 1e-6)
                    ).astype(np.float32)
                if step == STEPS:
                    break

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is of good quality, from 0 to 1."""
        if not self.trained:
            return np.ones(len(texts))
        found = [self._forward(data, offsets)[0] for _, _, data, offsets in text_slices(texts, SLICE_BYTES)]
        return np.concatenate(found).astype(np.float64) if found else np.zeros(0)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """A model from at most ``per_class`` labelled documents of good quality and as many of poor."""
    return QualityModel(*sample_texts(docs, labels, "quality", per_class))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_score(docs, model.score).select(
        "doc_id",
        (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
