import numpy as np

from rosterhouse.llm import vectors
from rosterhouse.llm.vectors import matching, near_duplicate_vectors
from tests.llm.rows import expected, tuples, with_clashing_columns


def planted():
    rng = np.random.default_rng(2)
    rows = []
    for center in rng.normal(size=(40, 12)):
        n, spread = int(rng.integers(1, 12)), rng.choice([0.02, 0.1, 0.2])
        rows += [(center + rng.normal(size=12) * spread).astype(np.float32).tolist() for _ in range(n)]
    rows += [rows[0]] * 5 + [[2 * x for x in rows[0]], rows[1][:11], [0.0] * 12, None, [], [float("nan")] * 12, [None] + rows[0][1:],
                             [float("inf")] + rows[0][1:], [1e-30] + [0.0] * 11, [1e30] + [0.0] * 11]
    return [(i, v) for i, v in enumerate(rows)] + [(3, rows[3]), (None, rows[4])]


def brute_force(rows, least=0.95):
    good = [(k, i, np.array(list(v) + [0.0] * (12 - len(v)), float)) for k, (i, v) in enumerate(rows)
            if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v / np.abs(v).max() for *_, v in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hits = x @ x.T >= least
    np.fill_diagonal(hits, False)
    out = {k: (i, 0, i) for k, (i, _) in enumerate(rows)}
    reach = hits | np.eye(len(good), dtype=bool)
    for _ in range(8):
        reach = (reach.astype(int) @ reach) > 0
    for (k, i, _), row, to in zip(good, hits, reach):
        out[k] = (i, int(row.sum()), min(good[j][1] for j in np.flatnonzero(to) if good[j][1] is not None))
    return out.values(), hits.sum()


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    rows = planted()
    df = with_clashing_columns(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "node", "n", "unit", "first_id")
    want, links = brute_force(rows)
    assert links > 100
    assert tuples(near_duplicate_vectors(df), "vec_id", "n_links", "component_id") == expected(want)
    monkeypatch.setattr(vectors, "TILE", 16)  # many tiles give the same links
    assert tuples(near_duplicate_vectors(df), "vec_id", "n_links", "component_id") == expected(want)


def test_stopping_early_loses_no_pair():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 32)) * np.linspace(3, 0.1, 32)
    x = np.vstack([x, x[:50] + 0.05 * rng.normal(size=(50, 32))])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for least in (0.5, 0.95, 0.9999):
        assert (matching(x, x, least) == (x @ x.T >= least)).all()
    assert matching(x[:, ::-1][:5], -x[:, ::-1][:5], 0.99) is None


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    assert tuples(near_duplicate_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))) == [(1, 0, 1, True)]
