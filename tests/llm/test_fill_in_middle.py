"""Fill-in-the-middle texts against plain slicing, and the way back."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm.fill_in_middle import SkipList, fill_in_middle, restored_text, unit_widths


@pytest.mark.parametrize("size", [0, 1, 16, 17, 5000])
def test_ranks_lead_to_the_right_code_points(size):
    rng = np.random.default_rng(size)
    widths = rng.integers(1, 9, size)
    units = SkipList(widths, rng)
    before = np.concatenate([[0], np.cumsum(widths)])
    ranks = range(size + 1) if size < 100 else [0, 1, size - 1, size, *rng.integers(0, size, 200)]
    assert [units.code_points_before(int(rank)) for rank in ranks] == [before[rank] for rank in ranks]


def test_units_cover_the_text():
    for text in ("", "one", "  two words ", "...", "a b\nc"):
        assert unit_widths(text, re.compile(r"\w+")).sum() == len(text)
    assert list(unit_widths(" ab cde", re.compile(r"\w+"))) == [4, 3]


def plain_version(doc, text):
    text, n = text or "", len(text or "")
    drawn = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i * 8 : i * 8 + 8], 16) for i in range(4))
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", a, b - a, "<S>" + text[b:] + "<P>" + text[:a] + "<M>" + text[a:b]
    return n, "psm", a, b - a, "<P>" + text[:a] + "<S>" + text[b:] + "<M>" + text[a:b]


def test_texts_match_a_plain_version_and_can_be_rebuilt(spark):
    # Made up for the test: marks, near marks, line ends and characters of every width.
    texts = ["", None, "x", "<P", "a<S>b", "<<MM>>S>", "line\r\nline\n", "\n", "é😀 " * 50, "$1 \\ $2", "long text " * 30000]
    rows = [(i, texts[i % len(texts)], "own") for i in range(220)]
    docs = spark.createDataFrame(rows, "doc long, body string, form string")
    made = fill_in_middle(docs, "doc", "body").withColumn("back", restored_text(F.col("output"), F.col("form")))
    found = {r["doc"]: r for r in made.collect()}
    assert len(found) == len(rows) and {r["form"] for r in found.values()} == {"plain", "psm", "spm"}
    for doc, text, _ in rows:
        row = found[doc]
        assert (row["n_units"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == plain_version(doc, text)
        assert row["back"] == (text or "")


def test_cuts_between_words_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "some words of a text") for i in range(60)], "doc_id long, text string")
    for row in fill_in_middle(docs, unit=r"\S+").where("form <> 'plain'").collect():
        assert row["n_units"] == 5 and row["prefix_chars"] in (0, 5, 11, 14, 16, 20)
    assert fill_in_middle(docs.limit(0)).count() == 0
