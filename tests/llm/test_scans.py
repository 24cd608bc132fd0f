"""Benchmark passages, licenses and personal data in small texts made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tickerlens.llm.decontamination import build_automata, find_contamination
from tickerlens.llm.licenses import TEMPLATES, TokenAutomaton, phrase_places, scan_licenses
from tickerlens.llm.personal_data import KINDS, find_personal_data, redact, vote_likelihoods

ITEM = "one two three four five six seven eight nine ten eleven"


def test_benchmark_passages_map_to_the_original_text(spark):
    items = spark.createDataFrame([(1, ITEM), (2, "Short item!"), (3, None), (None, "short item"), (4, ITEM)], "item_id long, text string")
    text = "é ONE, two three four five six seven eight nine ten - twelve. A short  ITEM"
    docs = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "short items", 5)], "doc_id long, text string, n_hit int")
    first, empty, clean = find_contamination(docs, items).orderBy("doc_id").collect()
    assert (first["n_words"], first["n_hit"], first["item_ids"]) == (15, 12, ["1", "2", "4"])
    assert [text[p["start"] : p["end"]] for p in first["passages"]] == ["ONE, two three four five six seven eight nine ten", "short  ITEM"]
    assert (empty["n_words"], empty["n_hit"]) == (0, 0) and clean["n_hit"] == 0
    assert find_contamination(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0
    assert len(list(build_automata([(1, ITEM), (2, ITEM + " x")], limit=5))) == 2


def test_license_templates_with_optional_and_open_regions(spark):
    automaton = TokenAutomaton("Copyright {{2}} all [[of the]] rights reserved")
    assert automaton.accepts("x copyright some one all rights reserved".split())
    assert automaton.accepts("copyright all of the rights reserved".split())
    assert not automaton.accepts("copyright by some one all rights reserved".split())
    assert not automaton.accepts("copyright all of rights reserved".split())
    plain = re.sub(r"\[\[|\]\]", "", TEMPLATES["mit-text"])
    rows = [(1, f"x {plain}"), (2, "The MIT license, Apache-License"), (3, None), (4, "Licensed under the Apache License, Version 2.0.")]
    found = scan_licenses(spark.createDataFrame(rows, "id int, text string")).orderBy("id").collect()
    assert found[0]["template_labels"] == ["mit-text"] and found[0]["score"] == 1
    assert (found[1]["places"], found[1]["phrase_labels"], found[1]["score"]) == ([1, 3], ["apache", "mit"], 0.5)
    assert (found[2]["n_words"], found[2]["places"], found[2]["score"]) == (0, [], 0)
    assert found[3]["template_labels"] == ["apache-2.0"]


def test_personal_data_spans_and_redaction(spark):
    # All addresses, numbers and credentials here are made up.
    secret = "ab12" * 8
    texts = {
        1: "write é.x@mail.example.org, or 10.0.0.255 not 10.0.0.256",
        2: "card 4111 1111 1111 1111 or 4111 1111 1111 1112; call +1 (132) 555-1352.",
        3: f'token = "{secret}"',
        4: None,
        5: "1." * 20_000 + "a" * 50_000,
        6: f'secret: "{secret * 20}"',
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_personal_data(docs)
    rows = {r["doc_id"]: r for r in found.collect()}
    named = {i: [(KINDS[s["rank"]], (texts[i] or "")[s["start"] : s["stop"]]) for s in r["spans"]] for i, r in rows.items() if i != 5}
    assert named[1] == [("email", ".x@mail.example.org"), ("ip", "10.0.0.255")]
    assert named[2] == [("card", "4111 1111 1111 1111"), ("phone", "+1 (132) 555-1352")]
    assert named[3] == [("secret", secret)] and rows[3]["fixed"] == [] and named[4] == []
    assert named[6] == [("secret", secret * 20)]
    clean = docs.join(found, "doc_id").select("doc_id", redact(F.col("text"), F.col("spans")).alias("t")).where("doc_id < 5")
    assert dict(clean.collect())[3] == 'token = "[secret]"'
    assert find_personal_data(docs.limit(0)).count() == 0


def test_labelers_that_agree_are_believed():
    likely = vote_likelihoods({0b111: 50, 0b011: 5, 0b000: 500, 0b100: 20}, 3)
    assert likely[0b111] > 0.95 and likely[0b000] < 0.05 and likely[0b011] > likely[0b100]
    assert vote_likelihoods({7: 3}, 3)[7] > 0.5


@pytest.mark.parametrize("text", ["", None])
def test_empty_texts_have_no_words(spark, text):
    docs = spark.createDataFrame([(1, text)], "id int, text string")
    assert scan_licenses(docs).first()["n_words"] == 0


def test_passages_match_a_plain_search_in_any_script(spark):
    """Made-up texts whose letters include bytes that show as white space in Latin-1."""
    rng = random.Random(6)
    letters = ["voilà", "un", "хорошо", "Р", "Å", "deux", "...", "x y", "B2", "b2"]
    texts = [" ".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(150)]
    items = [(i, " ".join(text.split(" ")[5 : 5 + rng.choice([2, 8, 14])])) for i, text in enumerate(texts[:60])] + [(90, None), (91, "...")]

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in find_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for doc, text in enumerate([*texts, None]):
        own, hit, seen = words(text), set(), set()
        for item, passage in items:
            parts = words(passage)
            size = min(10, len(parts))
            runs = {tuple(parts[i : i + size]) for i in range(len(parts) - size + 1)} if parts else set()
            places = [i for i in range(len(own) - size + 1) if tuple(own[i : i + size]) in runs]
            hit.update(j for i in places for j in range(i, i + size))
            seen |= {str(item)} if places else set()
        assert found[doc] == (len(own), len(hit), sorted(seen))


def test_large_benchmarks_are_searched_in_parts_with_the_same_result(spark):
    rng = random.Random(12)
    items = [(i, " ".join(rng.choice("àbcх ") for _ in range(rng.randint(0, 14)))) for i in range(40)] + [(None, "b b b"), (40, None)]
    texts = ["; ".join(rng.choice("àBcх ") for _ in range(60)) for _ in range(30)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, item_ids string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    assert find_contamination(docs, benchmark, part_bytes=200).orderBy("doc_id").collect() == whole
    assert 0 < sum(r["n_hit"] for r in whole) < sum(r["n_words"] for r in whole)


def test_places_of_a_phrase_in_a_very_long_text():
    """Made up: a text of 10 MB that is nearly all phrases; counting from its start each time would take hours."""
    plain = " voilà " + "mit license " * 800_000
    assert phrase_places(plain, "mit license") == list(range(1, 1_600_001, 2))
