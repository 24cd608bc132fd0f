"""Every stage of the corpus pipeline on documents made up for the test.

They have NULL and repeated ids, and columns named like those that the stages add.
"""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "score string, n_hit int, spans string, others int, document int, number int"
)
QUESTION = "which of these seven rivers flows north through the old glass city of marrow"


def documents(spark, rows):
    full = [(i, t, "en", None, len(t or ""), f"own {i}", 7, "own", 1, 2, 3) for i, t in rows]
    return spark.createDataFrame(full, COLUMNS)


def kept(found):
    rows = found.collect()
    assert all((r["score"], r["n_hit"], r["spans"], r["others"], r["document"], r["number"]) == (f"own {r['doc_id']}", 7, "own", 1, 2, 3) for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


@pytest.fixture()
def prose():
    rng = random.Random(6)
    return lambda: " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(60))


def test_toxic_documents_go(spark, workdir, prose):
    rows = [(i, prose() + (" badword worseword badword" if i % 3 == 0 else "")) for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{workdir}/labels.parquet")
    odd = [(None, None), (1, ""), (1, rows[1][1])]
    found = kept(pipeline.drop_toxic(spark, documents(spark, rows + odd), workdir))
    assert found == sorted([r for r in rows + odd if "badword" not in (r[1] or "")], key=str)


def test_one_of_each_group_of_near_copies_stays(spark, workdir, prose):
    texts = [prose() for _ in range(5)]
    unique = [(i, t) for i, t in enumerate(texts)] + [(10 + i, t + " end") for i, t in enumerate(texts)] + [(20, None), (21, "")]
    found = kept(pipeline.drop_near_copies(spark, documents(spark, unique), workdir))
    assert found == sorted([*unique[:5], *unique[-2:]], key=str)

    repeated = [(1, texts[0]), (1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (5, texts[3])]
    found = kept(pipeline.drop_near_copies(spark, documents(spark, repeated), workdir))
    assert sorted(text for _, text in found) == sorted(texts[:4])


def test_documents_with_benchmark_passages_go(spark, workdir, prose):
    spark.createDataFrame([("q", QUESTION), (None, None)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")
    clean = [(1, prose()), (1, prose()), (None, None), (3, "which of these seven rivers")]
    dirty = [(4, f"{prose()} {QUESTION.upper()}! {prose()}")]
    assert kept(pipeline.drop_contaminated(spark, documents(spark, clean + dirty), workdir)) == sorted(clean, key=str)


def test_personal_data_is_replaced_in_its_own_document(spark, workdir):
    # The address is made up for the test.
    rows = [(1, "write to some.one@example.org now"), (1, "nothing here"), (None, "some.one@example.org"), (None, None)]
    found = pipeline.redact_personal_data(spark, documents(spark, rows), workdir)
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.collect())
    assert kept(found) == sorted([(1, "write to [email] now"), (1, "nothing here"), (None, "[email]"), (None, None)], key=str)


def test_tokens_of_every_document(spark, workdir):
    rows = pipeline.encode(spark, documents(spark, [(1, "It's new."), (1, ""), (None, None)]), workdir).collect()
    assert sorted(r["n_tokens"] for r in rows) == [0, 0, 4]
