"""Whitened embeddings against numpy's covariance of all vectors."""

import math
import os

import numpy as np
import pytest

from ledgerloom.llm import whitening
from ledgerloom.sources.tables import load


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_numpy(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    vectors = {r.vec_id: r.embedding for r in load(spark, folder, "embeddings").collect()
               if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)}
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for v in vectors.values()])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = dict(zip(vectors, (x - x.mean(axis=0)) @ axes / np.sqrt(values)))
    deviations = dict(zip(vectors, ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    got = whitening.whitened_embeddings(spark, folder).collect()
    assert len(got) == 8 * len(x)
    for row in got:
        assert abs(row.whitened) == pytest.approx(abs(expected[row.vec_id][row.component - 1]), abs=1e-9)
        assert (row.n, row.deviation) == (len(x), deviations[row.vec_id])
        assert row.explained == pytest.approx(values[row.component - 1] / values.sum()) and row.identity_error < 1e-9


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0, 0.5], "a"), (2, [2.0, 1.0, 0.5], "b"), (2, [4.0, 4.5, 0.5], None), (None, [0.0, 1.0, 0.5], "a"), (5, None, "a"),
            (6, [], "a"), (7, [1.0, None, 0.5], "a"), (8, [math.nan, 1.0, 0.5], "a"), (9, [math.inf, 1.0, 0.5], "a"), (10, [1.0], "a"),
            (11, [1e300, 1.0, 0.5], "a")]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string")
    model = whitening.fit(table)
    assert model.n == 4 and len(model.explained) == 2 and sum(model.explained) == pytest.approx(1)
    got = whitening.transform(table, model)
    assert got.columns == ["vec_id", "embedding", "deviation", "whitened"]
    assert sorted((r.vec_id or 0) for r in got.collect()) == [0, 1, 2, 2]
    assert whitening.identity_error(got, 2) < 1e-9
    assert whitening.fit(table.limit(0)) is None
    same = whitening.fit(table.filter("vec_id = 1"))
    assert same.explained == () and whitening.transform(table, same).first().whitened == []


def test_large_numbers_are_squared_exactly():
    block = np.array([[10 ** 12, -3], [7, 10 ** 12]])
    assert whitening.squares_of_pair_sums(block).tolist() == [
        4 * (10 ** 24 + 49), (10 ** 12 - 3) ** 2 + (10 ** 12 + 7) ** 2, 4 * (10 ** 24 + 9)]
