import numpy as np

from rosterhouse.llm import neighbours
from rosterhouse.llm.neighbours import BITS, _within, nearest_vectors, reaches
from tests.llm.rows import with_clashing_columns

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, query_step, nearest):
    x = [(i, np.array(list(v) + [0.0] * (8 - len(v)), np.float32).astype(float)) for i, v in rows
         if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for i, q in x:
        if i % query_step == 0:
            found = sorted((float(np.sqrt(((v - q) ** 2).sum())), j) for j, v in x if j != i)
            out[i] = [(j, s) for s, j in found[:nearest]]
    return out


def test_nearest_of_clusters(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate((rng.normal(size=(60, 8)).repeat(20, axis=0) + 0.1 * rng.normal(size=(1200, 8))).astype(np.float32))]
    rows += [(i, rows[40][1]) for i in range(2000, 2040)]  # equal distances
    rows += [(3000, None), (3010, [0.0] * 8), (3020, [float("nan")] * 8), (3030, [None] * 8), (3040, []), (3050, [50.0] * 7), (7, rows[7][1]), (None, rows[8][1])]
    df = with_clashing_columns(spark.createDataFrame(rows, SCHEMA), "code", "rank", "part")
    want = brute_force(rows, 10, 5)
    for slices in (neighbours.SLICE, 50):
        monkeypatch.setattr(neighbours, "SLICE", slices)
        got = {}
        for r in nearest_vectors(df, 10, 5).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
            assert r.rank == len(got[r.query_id])
        assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
        right = sum(len({j for j, _ in got[q]} & {j for j, _ in want[q]}) for q in want)
        assert right >= 0.95 * 5 * len(want)
        assert [j for j, _ in got[40]] == [j for j, _ in want[40]] == list(range(2000, 2005))


def test_parts_find_every_code_within_the_radius_once():
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = codes[:50] ^ (np.uint64(1) << rng.integers(0, 64, 50, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 50, dtype=np.uint64))
    for radius in (0, 1, 2, 7, 26, 27, 40, BITS):
        found = sum(_within(near, codes, part, radius).astype(int) for part in range(len(reaches(radius))))
        assert (found == (np.bitwise_count(near[:, None] ^ codes) <= radius)).all()


def test_few_vectors(spark):
    assert nearest_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert nearest_vectors(spark.createDataFrame([(0, [1.0])], SCHEMA)).count() == 0
    got = nearest_vectors(spark.createDataFrame([(0, [1.0]), (3, [1.5]), (2, [0.5])], SCHEMA)).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 0.5), (0, 2, 3, 0.5)]
