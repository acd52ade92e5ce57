import numpy as np

from rosterhouse.llm.whitening import bidiagonalised, whitened_vectors
from tests.llm.rows import with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def whole(vectors, width):
    return [[int(np.floor(64 * c)) + 1_000_000 for c in list(v) + [0.0] * (width - len(v))] for v in vectors]


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    good = (rng.normal(size=(300, 9)) * np.linspace(5, 0.5, 9) + 7).tolist()
    good += [good[0], good[1][:8], [-1e4] * 9, []]
    odd = [None, [None] + good[0][1:], [float("nan")] * 9, [float("inf")] * 9, [1e300] + good[0][1:]]
    rows = list(enumerate(good + odd)) + [(5, good[5]), (None, good[6])]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "n", "whitened", "i")
    got = whitened_vectors(df, 4).toPandas()
    used = [(i, v) for i, v in rows if v is not None and not any(v is w for w in odd)]
    x = whole([v for _, v in used], 9)
    n, sums = len(x), np.array(x, object).sum(axis=0)
    centred = (n * np.array(x, object) - sums).astype(float) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert len(got) == 4 * n and set(got.n) == {n} and got.identity_error.max() < 1e-10
    by_id = got[got.vec_id == 7].sort_values("component")
    assert np.allclose(np.abs(by_id.whitened), np.abs(want[7]), atol=1e-9)
    assert np.allclose(by_id.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    assert set(by_id.deviation) == {int(sum((n * a - s) ** 2 for a, s in zip(x[7], sums)))}
    signs = np.sign(by_id.whitened.to_numpy() * want[7])  # either sign, but the same for all rows
    for k in (0, 50, 302):
        assert np.allclose(got[got.vec_id == k].sort_values("component").whitened[:4], signs * want[k], atol=1e-9)


def test_singular_values_of_any_rank():
    rng = np.random.default_rng(1)
    for x in (rng.normal(size=(50, 12)), rng.normal(size=(50, 3)) @ rng.normal(size=(3, 12)), np.eye(12), np.ones((5, 12)),
              rng.normal(size=(200, 12)) * 10.0 ** -np.arange(12)):
        values, axes = bidiagonalised(lambda w: (x.T @ (x @ w), float((x @ w) @ (x @ w))), 12, 6)
        want = np.linalg.svd(x)[1]
        assert len(values) == min(6, np.count_nonzero(want > 1e-9 * want[0]))
        assert np.allclose(values, want[:len(values)], rtol=1e-7)
        assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-10)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitened_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
