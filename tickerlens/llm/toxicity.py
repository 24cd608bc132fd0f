"""Toxicity scores from two class-conditional Kneser-Ney language models.

One bigram model is estimated from toxic texts and one from ordinary texts. Both
discount their counts and give the discounted mass to lower orders, in the end to
continuation counts that the two models share. An expression that is rare in
either class is therefore about as likely under both, and only well attested
differences count. The score compares the length-normalised log-likelihoods of a
text under the two models, over the whole text and over its most toxic passage.

NULL and empty texts, and texts without a letter or digit, score like a text that
is as likely under both models. Without labels of both classes, every text scores 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.labelled import HELD_OUT_FOLDS, fit_logistic, fold, sample_texts, with_score
from tickerlens.llm.words import Words, find_words, mix, text_slices

SAMPLE_PER_CLASS = 2_500
TOXIC_SHARE = 0.3  # of texts, as far as the score is to assume
DISCOUNT = 5.0
PASSAGE_WORDS = 12
CLEAR = 1.5  # log ratio from which a word speaks clearly for a toxic text
TOXIC_FROM = 0.5


def word_pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each word the hash of the word before it in the same text, and a hash of both."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[: len(words.hashes)]
    starts = words.first[:-1]
    before[starts[starts < len(before)]] = 0
    return before, mix(before * np.uint64(3) + words.hashes)


class Lookup:
    """Numbers by 64-bit key, with a default for other keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.values, self.default = np.append(values[order], default), default

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.values[at], self.default)


class ToxicityModel:
    """Two Kneser-Ney models, kept as the log ratio of their probabilities."""

    def __init__(self, texts: list[str], labels: np.ndarray, discount: float = DISCOUNT):
        self.weights = None
        if len(set(labels.tolist())) < 2:
            return
        # Most texts give the counts, every fourth how far their ratios can be trusted.
        fitting = np.arange(len(texts)) % 4 != 0
        self._count([t for t, f in zip(texts, fitting, strict=True) if f], labels[fitting], discount)
        self.weights = fit_logistic(
            self.features(pa.array([t for t, f in zip(texts, fitting, strict=True) if not f], pa.string())), labels[~fitting], TOXIC_SHARE
        )

    def _count(self, texts: list[str], labels: np.ndarray, discount: float) -> None:
        found = []
        for start, end, data, offsets in text_slices(pa.array(texts, pa.string())):
            words = find_words(data, offsets)
            before, pairs = word_pairs(words)
            earlier = np.concatenate([np.zeros(1, np.uint64), before[:-1]])[: len(before)]
            owner = np.repeat(labels[start:end], np.diff(words.first))
            found.append((before, words.hashes, pairs, owner, mix(pairs * np.uint64(3) + earlier + owner.astype(np.uint64))))
        # A pair counts once for each word that stands before it, so that copied passages count once.
        _, once = np.unique(np.concatenate([places for *_, places in found]), return_index=True)
        columns = [list(column) for column in zip(*found, strict=True)][:4]
        del found
        # One column after another, so that no more than one is held twice.
        before, words, pairs, owner = (np.concatenate(columns.pop(0))[once] for _ in range(4))
        _, first, pair = np.unique(pairs, return_index=True, return_inverse=True)
        counts = np.stack([np.bincount(pair[owner == c], minlength=len(first)) for c in (0, 1)]).astype(np.float64)
        vocabulary, word = np.unique(words[first], return_inverse=True)
        contexts, context = np.unique(before[first], return_inverse=True)

        def per(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
            return np.stack([np.bincount(index, row, minlength=size) for row in values])

        # Continuation counts: in how many different contexts a word follows.
        follows = per(word, counts > 0, len(vocabulary))
        total = follows.sum(axis=1, keepdims=True)
        # What both models discounted for a word is its count in the distribution they share.
        discounted = np.minimum(follows, discount)
        shared = discounted.sum(axis=0) / discounted.sum()
        left = discounted.sum(axis=1, keepdims=True) / total
        single = np.maximum(follows - discount, 0) / total + left * shared
        seen = per(context, counts, len(contexts))
        backoff = (per(context, np.minimum(counts, discount), len(contexts)) + discount) / (seen + discount)
        # Other pairs are discounted whole, so they are as likely as their context and word alone say.
        kept = np.flatnonzero((counts > discount).any(axis=0))
        counts, context, word = counts[:, kept], context[kept], word[kept]
        double = np.maximum(counts - discount, 0) / (seen[:, context] + discount) + backoff[:, context] * single[:, word]

        def ratio(chances: np.ndarray) -> np.ndarray:
            return np.log(chances[1]) - np.log(chances[0])

        self.of_word = Lookup(vocabulary, ratio(single), float(np.log(left[1, 0] / left[0, 0])))
        self.of_context = Lookup(contexts, ratio(backoff), 0.0)
        self.of_pair = Lookup(pairs[first[kept]], ratio(double), np.nan)

    def features(self, texts: pa.Array) -> np.ndarray:
        """What is compared of each text.

        The mean log ratio of its words, the same by its standard error, the
        mean by which words exceed CLEAR, and the ratio of its most toxic passage.
        """
        rows = []
        for _, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets)
            before, pairs = word_pairs(words)
            ratios = self.of_pair(pairs)
            rare = np.isnan(ratios)
            ratios[rare] = self.of_word(words.hashes[rare]) + self.of_context(before[rare])
            sums = np.concatenate([[0.0], np.cumsum(ratios)])
            counts = np.diff(words.first)
            own = sums[words.first[1:]] - sums[words.first[:-1]]
            clear = np.concatenate([[0.0], np.cumsum(np.clip(ratios - CLEAR, 0, CLEAR))])
            clear = clear[words.first[1:]] - clear[words.first[:-1]]
            last = np.repeat(words.first[1:], counts)
            passages = (sums[np.minimum(np.arange(len(ratios)) + PASSAGE_WORDS, last)] - sums[:-1]) / PASSAGE_WORDS
            full = np.flatnonzero(counts)
            peak = np.zeros(len(counts))
            if len(full):
                peak[full] = np.maximum.reduceat(passages, words.first[full])
            size = np.maximum(counts, 1)
            rows.append(np.stack([own / size, own / np.sqrt(size), 100 * clear / (size + PASSAGE_WORDS), peak], axis=1))
        return np.concatenate(rows) if rows else np.zeros((0, 4))

    def score(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1."""
        if self.weights is None:
            return np.zeros(len(texts))
        inputs = self.features(texts)
        return 1 / (1 + np.exp(-np.clip(inputs @ self.weights[:-1] + self.weights[-1], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """A model from at most ``per_class`` toxic and as many ordinary labelled documents."""
    return ToxicityModel(*sample_texts(docs, labels, "toxic", per_class))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_score(docs, model.score).select(
        "doc_id",
        (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
