"""Held-out accuracy of the classifiers and the language model's arithmetic on texts made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tickerlens.llm import quality
from tickerlens.llm.interpolation import Block, estimates, interpolated_scores, learn_weights, pack, unpack
from tickerlens.llm.labelled import sample_texts, with_score
from tickerlens.llm.quality import QualityModel
from tickerlens.llm.toxicity import ToxicityModel


def sentences(rng, count, marked, mark):
    texts, labels = [], np.array([int(rng.random() < marked) for _ in range(count)])
    for label in labels:
        words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(60)]
        texts.append(mark(words, rng) if label else " ".join(words))
    return texts, labels


def test_toxicity_on_held_out_texts():
    def insult(words, rng):
        for _ in range(3):
            words.insert(rng.randrange(len(words)), rng.choice(["badword", "worseword"]))
        return " ".join(words)

    texts, labels = sentences(random.Random(1), 1200, 0.3, insult)
    scores = ToxicityModel(texts[:800], labels[:800]).score(pa.array([*texts[800:], "", None]))
    assert ((scores[:-2] >= 0.5) == labels[800:]).mean() > 0.95
    assert scores[-1] == scores[-2] < 0.5
    assert ToxicityModel(["a"], np.array([0])).score(pa.array(["a", None])).tolist() == [0, 0]


def test_quality_on_held_out_texts():
    texts, labels = sentences(random.Random(2), 500, 0.5, lambda words, rng: "!!# ".join(words))
    scores = QualityModel(texts[:350], 1 - labels[:350]).score(pa.array([*texts[350:], "", None, "x" * 300_000]))
    assert ((scores[:150] < 0.5) == labels[350:]).mean() > 0.95
    assert np.isfinite(scores).all() and scores[150] == scores[151]
    assert QualityModel([], np.zeros(0, int)).score(pa.array(["a"])).tolist() == [1]


def test_quality_of_a_long_text_is_the_same_however_it_is_cut(monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randint(0, 99)}" for _ in range(size)) for size in (1, 50, 20_000)]
    model = QualityModel(texts, np.array([0, 1, 1]))
    whole = model.score(pa.array(texts))
    monkeypatch.setattr(quality, "HALVES_AT_ONCE", 3)
    assert np.allclose(model.score(pa.array(texts)), whole, atol=1e-6)


def test_sample_leaves_out_the_held_out_fold_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(i, f"t{i}") for i in range(50)] + [(50, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i % 7 else None) for i in range(51)], "doc_id long, toxic int")
    texts, found = sample_texts(docs, labels, "toxic", 5)
    assert sorted(found.tolist()) == [0] * 5 + [1] * 5 and len(texts) == 10
    assert sample_texts(docs, labels.limit(0), "toxic", 5)[0] == []
    assert with_score(docs.limit(0), lambda texts: np.zeros(len(texts))).count() == 0


def test_packed_numbers():
    values = np.array([0, 5, 2**63, 2**64 - 1], np.uint64)
    assert (unpack(pack(values)) == values).all() and len(unpack(pack(values[:0]))) == 0


def test_language_model_base_score_is_add_one_smoothing(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("a B c dd é".split()) for _ in range(rng.randint(0, 9)))) for i in range(60)] + [(60, None), (61, "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in interpolated_scores(docs, "doc_id % 4 <> 1").collect()}
    tokens = {i: (t or "").lower().split() + ["<end>"] for i, t in rows}
    counts = Counter(w for i, words in tokens.items() if i % 4 != 1 for w in words)
    total = sum(counts.values())
    for i, words in tokens.items():
        row = found[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(words), total)
        assert row["n_known"] == sum(w in counts for w in words)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), rel_tol=1e-9)
        assert row["score"] < 0 and math.isfinite(row["score"])
    assert interpolated_scores(docs.limit(0), "true").count() == 0


def test_language_model_gives_probabilities_after_seen_and_unseen_contexts():
    learned = Block(pa.array(["a b a c", "a b", "b c c"]), np.ones(3, bool))
    known = ["a", "b", "c"]

    def counts(keys, index, wanted):
        return np.array([np.bincount(index, minlength=len(keys))[keys == key].sum() for key in wanted], np.int64)

    total, distinct = len(learned.word), 4  # three words and the end
    histogram = {(0, 9, 20): 3, (0, -1, 10): 2, (1, 4, 12): 9, (1, -1, 9): 2}
    weights = learn_weights(histogram, 1 / (distinct + 1))
    for context in ("a", "never"):
        # Every word that may follow, one never seen, and the end of the text.
        texts = [f"{context} {word}" for word in [*known, "new"]] + [context]
        asked = Block(pa.array(texts), np.zeros(len(texts), bool))
        words, pairs = counts(learned.words, learned.word, asked.words), counts(learned.pairs, learned.pair, asked.pairs)
        bucket, chance = estimates(asked, words, pairs, 3, total, distinct, deleted=False)
        mixed = (weights[bucket].T * chance).sum(axis=0)
        assert math.isclose(mixed[asked.first[:-1] + 1].sum(), 1, rel_tol=1e-9)


def test_pairs_with_equal_hashes_keep_estimates_below_one():
    block = Block(pa.array(["rare word", "word word"]), np.ones(2, bool))
    words = np.bincount(block.word, minlength=len(block.words))
    pairs = np.bincount(block.pair, minlength=len(block.pairs))
    for deleted in (True, False):
        # Each pair's count also has 1,000 of another pair with the same hash.
        _, chance = estimates(block, words, pairs + 1000, 2, len(block.word), len(block.words) - 1, deleted)
        assert (chance >= 0).all() and (chance <= 1).all()
        if deleted:
            assert chance[0, 1] == 0  # "rare" was seen once, so nothing is known to follow it


def test_requests_name_only_shards_with_keys():
    block = Block(pa.array(["a b c", "d e"]), np.ones(2, bool))
    rows = list(block.requests(10_000_000))
    assert len(rows) <= len(block.words) + len(block.pairs)
    for kind, keys in ((0, block.words), (1, block.pairs)):
        asked = [np.cumsum(unpack(packed), dtype=np.uint64) for k, _, packed, _ in rows if k == kind]
        assert (np.concatenate(asked) == keys).all()
        assert [shard for k, shard, _, _ in rows if k == kind] == sorted({s for k, s, _, _ in rows if k == kind})
