"""Whitened embeddings against a direct eigendecomposition."""

import numpy as np
import pytest

from tickerlens.llm.whitening import empty_spectrum, joined, whiten, with_vector


def scattered(kind):
    rows = np.random.default_rng(3).integers(-500, 500, (300, 12))
    if kind == "flat":
        rows[:, 4:] = rows[:, :1]
    return {"few": rows[:4], "repeated": np.repeat(rows[:3], 40, axis=0)}.get(kind, rows)


@pytest.mark.parametrize("kind", ["plain", "flat", "few", "repeated"])
def test_updates_and_joined_spectra_give_the_scatter(kind):
    rows = scattered(kind)
    parts = [empty_spectrum(12) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[0] = with_vector(parts[0], row)
        parts[1 + i % 2] = with_vector(parts[1 + i % 2], row)
    apart = rows - rows.mean(axis=0)
    for found in (parts[0], joined(parts[1], parts[2])):
        assert found.n == len(rows) and (found.sums == rows.sum(axis=0)).all()
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(12), atol=1e-12)
        scatter = found.vectors * found.values @ found.vectors.T
        assert np.abs(scatter - apart.T @ apart).max() < 1e-5 * np.abs(apart.T @ apart).max()


def test_whitened_vectors_match_a_direct_decomposition(spark):
    rng = np.random.default_rng(5)
    entries = (rng.normal(size=(500, 10)) @ rng.normal(size=(10, 10)) + 3).astype(np.float32)
    # Made up for the test: vectors that can't be used.
    odd = [None, [], [None] * 10, [1.0] * 9 + [float("nan")], [1.0] * 9 + [float("inf")], [1e30] + [1.0] * 9, [1.0] * 3]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(entries)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "name long, v array<float>, n string").repartition(5)
    found = whiten(table, "name", "v", 4).collect()
    assert len(found) == 4 * 500 and {r["n"] for r in found} == {500}

    x = np.floor(1024 * entries.astype(np.float64)).astype(np.int64) + 100_000
    apart = 500 * x - x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(apart.T / 500, bias=True))
    white = np.zeros((500, 4))
    for r in found:
        white[r["name"], r["component"] - 1] = r["whitened"]
        assert r["deviation"] == (apart[r["name"]] ** 2).sum()
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
    expected = apart / 500 @ vectors[:, : -5 : -1] / np.sqrt(values[: -5 : -1])
    signs = np.sign((white * expected).sum(axis=0))
    assert np.abs(white * signs - expected).max() < 1e-9


def test_tables_without_variance_or_rows(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (2, [2.0, 3.0])], "vec_id long, embedding array<double>")
    assert whiten(table).count() == 0
    assert whiten(table.limit(0)).columns == whiten(table).columns
