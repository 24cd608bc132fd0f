"""Words, shingles and fingerprints against plain Python versions."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tickerlens.llm.fingerprints import (
    containment, distinct_shingles, merge_sketches, merged_fingerprints, resemblance, sketch_texts, with_fingerprints,
)
from tickerlens.llm.words import count_words, find_words, plain_words, shingles, text_bytes, text_slices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def random_texts(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("aB é9 .\n中") for _ in range(rng.randint(0, 40))) for _ in range(count)] + ["", None, "one", "a b"]


def test_words_and_shingles_are_equal_exactly_where_the_text_is():
    texts = random_texts(300, 1)
    found = find_words(*text_bytes(pa.array(texts)))
    expected = [words_of(t) for t in texts]
    assert np.diff(found.first).tolist() == [len(w) for w in expected]
    flat = [w for text in expected for w in text]
    assert len(set(flat)) == len(set(found.hashes.tolist())) == len(set(zip(flat, found.hashes.tolist())))
    hashes, first = shingles(found, 2)
    runs = [[tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))] if w else [] for w in expected]
    assert np.diff(first).tolist() == [len(r) for r in runs]
    flat = [r for text in runs for r in text]
    assert len(set(flat)) == len(set(hashes.tolist())) == len(set(zip(flat, hashes.tolist())))


def test_plain_words_and_slices():
    for text in random_texts(100, 2):
        assert max(0, count_words(plain_words(text))) == len(words_of(text))
    parts = list(text_slices(pa.array(["ab", None, "é" * 10, "c"]), 3))
    assert [(a, b) for a, b, *_ in parts] == [(0, 2), (2, 3), (3, 4)]


def test_fingerprints_estimate_shared_shingles_and_merge():
    rng = random.Random(3)
    words = [f"w{rng.randint(0, 10**6)}" for _ in range(3000)]
    whole, part, other = " ".join(words), " ".join(words[:1500]), " ".join(f"x{w}" for w in words)
    a, b, c, empty = sketch_texts(pa.array([whole, part, other, None]))
    assert resemblance(a, b) == pytest.approx(0.5, abs=0.15) and resemblance(a, c) == 0
    assert containment(b, a) > 0.75 and distinct_shingles(a) == pytest.approx(2996, rel=0.3)
    assert empty == "" and resemblance(empty, empty) == 1 and resemblance(empty, a) == 0
    assert merge_sketches([a, b]) == a and merge_sketches([]) == ""


def test_fingerprint_columns(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (3, None, None)], "id int, text string, fingerprint string")
    found = with_fingerprints(docs, {"text": "fingerprint"})
    rows = {r["id"]: r["fingerprint"] for r in found.collect()}
    assert rows[1] == rows[2] != "" and rows[3] == ""
    groups = merged_fingerprints(found.selectExpr("id % 2 AS part", "fingerprint"), "part").collect()
    assert {(r["part"], r["texts"], r["fingerprint"]) for r in groups} == {(1, 2, rows[1]), (0, 1, rows[1])}
    assert with_fingerprints(docs.limit(0), {"text": "fingerprint"}).count() == 0
