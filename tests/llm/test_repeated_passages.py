"""Repeated passages against a plain search through all windows."""

import random

import pytest

from tickerlens.llm.repeated_passages import drop_repeated_passages, repeated_passages


def expected(rows, window):
    seen, kept = set(), {}
    for doc, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            if run in seen:
                gone.update(range(at, at + window))
            seen.add(run)
        kept[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return kept


def made_up_texts():
    """Texts with copies, near copies, shared passages at either end, repeats inside a text and odd white space."""
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefghij") + str(rng.randint(0, 300))
    passage, base = [word() for _ in range(23)], [word() for _ in range(150)]
    texts = [" ".join(base)] * 30
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(1, 3)):
            copy[rng.randrange(150)] = word()
        texts.append(" ".join(copy))
    for _ in range(120):
        texts.append("\n".join([word() for _ in range(rng.randint(0, 30))] + passage + [word() for _ in range(rng.randint(0, 30))]))
    texts += [" ".join(["same"] * n) for n in (19, 20, 21, 22, 80)] + ["x y " * 60]
    texts += ["", None, " ", " ".join(w.upper() for w in base), " ".join(base), " ".join(base) + "\u0085"]
    rng.shuffle(texts)
    return [(i * 7 - 300, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("group_pieces", [20_000, 10])
def test_kept_words_match_a_plain_search(spark, group_pieces, monkeypatch):
    monkeypatch.setattr("tickerlens.llm.repeated_passages.repeated_passages.__defaults__", ("doc_id", "text", 20, group_pieces))
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "own") for i, t in rows], "name long, body string, n_words string").repartition(6)
    found = {r["name"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in drop_repeated_passages(docs, "name", "body").collect()}
    assert found == expected(rows, 20)


def test_short_windows_and_tables_without_texts(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "x b c d e y"), (None, "a b c d e f")], "doc_id long, text string")
    assert [(r["doc_id"], r["passages"][0].asDict()) for r in repeated_passages(docs, window=4).collect()] == [(2, {"start": 1, "end": 5})]
    assert {r["kept_text"] for r in drop_repeated_passages(docs, window=4).collect()} == {"a b c d e f", "x y"}
    assert drop_repeated_passages(docs.limit(0)).count() == 0
