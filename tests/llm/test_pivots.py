"""Links between vectors against all cosines."""

import numpy as np

from ledgerloom.llm.pivots import choose_pivots, embedding_duplicates, linked_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def brute_force(ids, vectors, limit=0.9):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= limit
    np.fill_diagonal(linked, False)
    component = np.array(ids)
    while True:
        least = np.minimum(component, np.where(linked, component, np.iinfo(np.int64).max).min(axis=1))
        if (least == component).all():
            return linked.sum(axis=1), component
        component = least


def sample(rng, n=1500, dims=32):
    """Scattered vectors, chains and pairs near the limit, and one crowd of a third of all rows."""
    vectors = rng.standard_normal((n, dims))
    crowd = rng.standard_normal(dims)
    vectors[: n // 3] = crowd + 0.08 * rng.standard_normal((n // 3, dims)) * rng.random((n // 3, 1))
    vectors[n // 3 : n // 3 + 50] = crowd + 0.3 * rng.standard_normal((50, dims))
    for i in range(n // 2, n - 200, 3):
        vectors[i + 1] = vectors[i] + 0.3 * rng.standard_normal(dims)
        vectors[i + 2] = vectors[i + 1] + 0.3 * rng.standard_normal(dims)
    vectors[-100:] = vectors[-100]
    return np.float32(vectors)[rng.permutation(n)]


def test_matches_all_cosines(spark):
    vectors = sample(np.random.default_rng(5))
    ids = [7 * i for i in range(len(vectors))]
    odd = [(2, None), (3, []), (4, [0.0] * 32), (5, [float("nan")] * 32), (6, [1.0] * 31 + [None]), (8, [float("inf")] + [1.0] * 31), (None, [1.0] * 32)]
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:40]], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(frame).collect()}
    assert len(got) == len(ids) + 6
    assert all(got[i] == (0, i) for i, _ in odd if i)
    links, component = brute_force(ids, vectors.astype(float))
    found = np.array([got[i][0] for i in ids])
    assert (found <= links).all() and found.sum() >= 0.995 * links.sum()
    assert np.minimum(found, 1).sum() >= 0.97 * np.minimum(links, 1).sum()
    assert np.mean([got[i][1] == c for i, c in zip(ids, component)]) > 0.97


def test_short_and_few(spark, scratch):
    rows = [(9, [1.0, 0.0]), (4, [2.0]), (5, [2.0, 0.1, 0.0]), (6, [0.0, 3.0]), (7, [1e30, 1e30]), (8, [1e-30, 1e-30])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = {tuple(r) for r in embedding_duplicates(spark, scratch).collect()}
    assert got == {(9, 2, 4, False), (4, 2, 4, True), (5, 2, 4, False), (6, 0, 6, True), (7, 1, 7, True), (8, 1, 7, False)}
    empty = spark.createDataFrame([], SCHEMA)
    assert linked_vectors(empty).count() == 0


def test_one_pivot_for_a_crowd():
    rng = np.random.default_rng(1)
    near = np.eye(8)[0] + 0.02 * rng.standard_normal((500, 8))
    pivots = choose_pivots(np.concatenate([near / np.linalg.norm(near, axis=1)[:, None], np.eye(8)]), 20)
    assert len(pivots) == 8 and pivots[0] @ np.eye(8)[0] > 0.999
