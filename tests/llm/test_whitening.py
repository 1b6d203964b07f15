"""Whitened vectors against numpy on all rows at once."""

from __future__ import annotations

import numpy as np
import pytest

from coinledger.llm import whitening


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Made-up whole numbers in 6 dimensions; the first vector has as many copies as all others."""
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(80, 6)) @ rng.normal(size=(6, 6)) * 40
    return np.concatenate([np.repeat(mixed[:1], 80, axis=0), mixed]).astype(np.int64) + 1000


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_components_equal_numpy(spark, vectors, count_copies):
    rows = spark.createDataFrame([(i, v.tolist(), "clash") for i, v in enumerate(vectors)],
                                 "id long, `my.x` array<long>, whitened string").repartition(3)
    got = whitening.whiten_vectors(rows, "my.x", ["id", "whitened"], 4, count_copies).collect()
    assert len(got) == len(vectors) * 4
    fitted = vectors if count_copies else np.unique(vectors, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (vectors - sums / n) @ directions[:, ::-1] / np.sqrt(variances[::-1])
    for k in range(4):
        part = {r.doc.id: r for r in got if r.component == k + 1}
        found = np.array([part[i].whitened for i in range(len(vectors))])
        assert min(np.abs(found - want[:, k]).max(), np.abs(found + want[:, k]).max()) < 1e-9
        assert part[0].explained == pytest.approx(variances[::-1][k] / variances.sum())
        assert [part[i].deviation for i in range(len(vectors))] == ((n * vectors - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in got} == {n} and got[0].identity_error < 1e-9


@pytest.mark.parametrize("rows, expected", [
    ([], 0), ([(1, [1, 2, 3])], 0), ([(1, [1, 2, 3]), (2, [1, 2, 3])], 0),
    # Two distinct vectors differ in one direction.
    ([(1, [1, 2, 3]), (2, [1, 5, 3]), (3, None), (4, []), (1, [1, 2, 3])], 3),
])
def test_few_distinct_vectors(spark, rows, expected):
    frame = spark.createDataFrame(rows, "id long, x array<long>")
    got = whitening.whiten_vectors(frame, "x", ["id"]).collect()
    assert len(got) == expected
    assert all(abs(r.whitened) == pytest.approx(1) and r.explained == pytest.approx(1) for r in got)


def test_vectors_of_different_lengths_are_an_error(spark):
    with pytest.raises(ValueError, match="same length"):
        whitening.whiten_vectors(spark.createDataFrame([(1, [1]), (2, [1, 2])], "id long, x array<long>"), "x", ["id"])


def test_registered_columns(spark, sf0001):
    rows = whitening.whitened_embeddings(spark, sf0001)
    assert rows.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert rows.agg({"identity_error": "max"}).first()[0] < 1e-4
