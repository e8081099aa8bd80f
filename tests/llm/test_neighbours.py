"""Nearest neighbours against exact distances to all vectors."""

import numpy as np

from ledgerloom.llm.neighbours import distance_bounds, embedding_neighbours, encode, nearest, rerank, rotation


def test_bounds_hold():
    rng = np.random.default_rng(1)
    vectors, turn = rng.standard_normal((3000, 64)).astype(np.float32), rotation(64, 1024)
    low, high = distance_bounds(vectors[:50], *encode(vectors, turn), turn)
    exact = ((vectors[:50, None] - vectors) ** 2).sum(axis=2)
    assert ((low <= exact) & (exact <= high)).mean() > 0.94


def test_few_vectors_are_reranked():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 64))
    vectors = centres[rng.integers(0, 20, 6000)] + rng.standard_normal((6000, 64)) * 0.5
    ids, turn = np.arange(6000), rotation(64, 1024)
    low, high = distance_bounds(vectors[:200].astype(np.float32), *encode(vectors.astype(np.float32), turn), turn)
    query, at, score = rerank(vectors[:200], ids[:200], vectors, ids, low, high, 10)
    exact = np.sqrt(((vectors[:200, None] - vectors) ** 2).sum(axis=2))
    exact[ids[:200], ids[:200]] = np.inf
    tenth = np.sort(exact, axis=1)[:, 9]
    assert (np.bincount(query) == 10).all() and np.allclose(score, exact[query, at])
    assert (score <= tenth[query] + 1e-9).mean() > 0.95
    assert (low <= tenth[:, None] ** 2).sum(axis=1).mean() < 300


def test_registered_search_reaches_its_recall(spark, tmp_path):
    rng = np.random.default_rng(4)
    table = np.float32(rng.standard_normal((1200, 64)) + 2 * rng.standard_normal((12, 64))[np.arange(1200) % 12]).astype(float)
    spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(table)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = {(r.query_id, r.vec_id) for r in embedding_neighbours(spark, str(tmp_path)).collect()}
    exact = ((table[::100, None] - table) ** 2).sum(axis=2)
    best = {(100 * q, int(j)) for q, row in enumerate(exact) for j in np.argsort(row)[1:11]}
    assert len(got) == 120 and len(got & best) >= 114


def test_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((9, 16))
    vectors = [(i, [float(x) for x in np.float32(centres[i % 9] + rng.standard_normal(16) * 0.4)]) for i in range(600)]
    vectors += [(1000 + i, vectors[3][1]) for i in range(100)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] * 16), (2004, [1.0] * 15 + [None]), (2005, [1.0]), (None, [1.0] * 16),
           (2006, [float("inf")] * 16), vectors[5]]
    frame = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest(frame, frame.filter("vec_id % 20 = 0 OR vec_id = 3")).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    table, ids = np.array([v for _, v in vectors]), np.array([i for i, _ in vectors])
    hits = total = 0
    for i, v in vectors:
        if i % 20 and i != 3:
            continue
        exact = np.sqrt(((table - v) ** 2).sum(axis=1))
        best = [j for j in np.lexsort((ids, exact)) if ids[j] != i][:10]
        assert sorted(got[i]) == list(range(1, 11))
        hits += sum((int(ids[j]), round(exact[j], 9)) == (got[i][n][0], round(got[i][n][1], 9)) for n, j in enumerate(best, 1))
        total += 10
    assert set(got) == {i for i, _ in vectors if i % 20 == 0 or i == 3} and hits >= 0.99 * total
    assert nearest(frame.limit(0), frame).count() == 0
    assert nearest(frame.filter("vec_id < 4"), frame.filter("vec_id = 1")).count() == 3


def test_queries_are_not_copied_through_the_driver(spark):
    frame = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(60)], "vec_id long, embedding array<float>")
    found = nearest(frame, frame.filter("vec_id % 20 = 0"))
    assert found.count() == 30 and len(found.collect()) == 30
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
