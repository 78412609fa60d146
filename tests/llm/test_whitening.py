"""Whitening of small made-up vectors, held against a library's eigenvectors and plain whole-number sums."""

import numpy as np
import pytest

from cardwatch.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x string"


@pytest.mark.parametrize("values", [[9, 4, 1, 0.5, 0.1], [5, 5, 5, 1, 1], [3, 0, 0, 0, 0], [2, 2 - 1e-12, 2 - 1e-9, 1, 0], [1e12, 1, 1e-3, 0, 0]])
def test_eigenvectors_of_known_matrices(values):
    base, _ = np.linalg.qr(np.random.default_rng(4).standard_normal((5, 5)))
    matrix = base @ np.diag(values) @ base.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_eigenvectors(matrix, 4)
    assert np.allclose(found, values[:4], rtol=1e-13, atol=1e-14 * values[0])
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * values[0])


def test_diagonal_and_single_matrices():
    found, vectors = whitening.leading_eigenvectors(np.diag([1.0, 3.0, 2.0]), 3)
    assert np.allclose(found, [3, 2, 1]) and np.allclose(np.abs(vectors), np.eye(3)[:, [1, 2, 0]])
    assert whitening.leading_eigenvectors(np.array([[7.0]]), 1)[0] == pytest.approx(7)


def test_whitened_vectors_against_a_plain_version(spark):
    random = np.random.default_rng(1)
    own = (random.standard_normal((60, 6)) * [5, 3, 2, 1, 1, 0.5]).astype(np.float32)
    rows = [(i, v.tolist(), "other") for i, v in enumerate(own)] + [(100 + i, own[0].tolist(), None) for i in range(40)]
    odd = [(None, own[1].tolist(), None), (-1, None, None), (-2, [None] * 6, None), (-3, [float("nan")] * 6, None),
           (-4, [float("inf")] * 6, None), (-5, [], None), (-6, [1.0, 2.0], None), (-7, [1e30] * 6, None)]
    table = spark.createDataFrame(rows + odd, VECTORS).repartition(4)
    whole = whitening.whole_vectors(table, "embedding")
    model = whitening.fit_whitening(whole, 4)

    x = np.floor(own.astype(float) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    variances, components = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert (model.n, model.sums.tolist()) == (len(fit), fit.sum(axis=0).tolist())
    assert np.allclose(model.variances, variances[::-1][:4]) and model.identity_error < 1e-9
    assert np.allclose(model.explained, variances[::-1][:4] / variances.sum())

    found = whitening.apply_whitening(whole, model, "vec_id").collect()
    assert len(found) == len(rows) + 1
    for row in found:
        own_x = x[{None: 1}.get(row["vec_id"], row["vec_id"] if (row["vec_id"] or 0) < 100 else 0)]
        expected = (own_x - fit.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(row["whitened"]), np.abs(expected), atol=1e-8)
        assert int(row["deviation"]) == sum(int(d) ** 2 for d in len(fit) * own_x - fit.sum(axis=0))


def test_large_deviations_stay_exact():
    x = np.array([[2**40, -(2**40)], [1, 2]])
    found = whitening._squares(x, 1000, np.array([5, 7])).to_pylist()
    assert [int(v) for v in found] == [(2**40 * 1000 - 5) ** 2 + (2**40 * 1000 + 7) ** 2, 995**2 + 1993**2]


def test_tables_without_variance(spark):
    none = whitening.whole_vectors(spark.createDataFrame([], VECTORS), "embedding")
    assert whitening.fit_whitening(none) is None
    same = whitening.whole_vectors(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], VECTORS), "embedding")
    model = whitening.fit_whitening(same)
    found = whitening.apply_whitening(same, model, "vec_id").collect()
    assert model.n == 1 and [(r["vec_id"], int(r["deviation"]), r["whitened"]) for r in found] == [(1, 0, []), (2, 0, [])]
