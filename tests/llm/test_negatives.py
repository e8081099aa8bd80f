"""Hard negatives against all scores."""

import numpy as np
from pyspark.sql import functions as F

from ledgerloom.llm import negatives
from ledgerloom.llm.negatives import bounded_scores, hard_negatives, mined_negatives, spanning_tree

SCHEMA = "vec_id long, label int, embedding array<float>"


def expected(rows, anchors, positives=5, negatives=3):
    """``rows``: id -> (label, vector of whole numbers)."""
    out = set()
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-int(vector @ v), i, other == label) for i, (other, v) in rows.items() if i != a)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score][:negatives]
            out |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)}
    return out


def sample(rng, n=900):
    vectors = rng.standard_normal((n, 12)) * 0.3
    vectors[::3] = vectors[0] + 0.02 * rng.standard_normal((len(vectors[::3]), 12))
    vectors[1::30] = vectors[1]
    return np.float32(vectors), rng.integers(0, 10, n)


def test_whole_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 200)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 7)
    vectors, labels = sample(np.random.default_rng(3))
    rows = [(i, int(label), v.tolist()) for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, [1.0] * 12), (1050, 1, None), (1100, 1, [float("nan")] * 12), (1150, 2, [None] * 12), (None, 3, [1.0] * 12), (1200, 4, []), (1250, 5, [0.9] * 5)]
    spark.createDataFrame(rows + odd + rows[:60], SCHEMA).write.parquet(f"{scratch}/embeddings.parquet")
    exact = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows}
    exact |= {1200: (4, np.zeros(12, int)), 1250: (5, np.array([230] * 5 + [0] * 7))}
    exact = {i: ((label + 1) % 10 if i % 7 == 0 else label, v) for i, (label, v) in exact.items()}
    want = expected(exact, [i for i in exact if i % 50 == 0])
    got = [tuple(r) for r in mined_negatives(spark, scratch).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100


def test_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, [1.0, 2.0]), (2, 1, [1.0, 2.0]), (3, 2, [1.0, 1.5])], SCHEMA)
    assert hard_negatives(rows.limit(0), rows).count() == 0
    assert hard_negatives(rows, rows.limit(0)).count() == 0
    assert [tuple(r) for r in hard_negatives(rows, rows.filter(F.col("vec_id") == 2)).collect()] == [(2, 1, 1, 3, 5.0, 4.0)]


def test_anchors_are_not_copied_through_the_driver(spark):
    rows = spark.createDataFrame([(1, 1, [1.0, 2.0]), (2, 1, [1.0, 2.0]), (3, 2, [1.0, 1.5])], SCHEMA)
    found = hard_negatives(rows, rows)
    assert {r.anchor_id for r in found.collect()} == {1, 2}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_bounds_hold_and_save_work():
    vectors, _ = sample(np.random.default_rng(4))
    anchors, scores = vectors[:300:3].astype(float), vectors[:300:3].astype(float) @ vectors.T.astype(float)
    assert [parent for _, parent, _ in spanning_tree(anchors)].count(-1) == 1
    scored = 0

    def wanted(anchor, low, high):
        assert (low <= scores[anchor] + 1e-9).all() and (scores[anchor] <= high + 1e-9).all()
        return high >= np.sort(low)[-20]

    for anchor, picked, exact in bounded_scores(anchors, vectors.astype(float), wanted):
        assert np.allclose(exact, scores[anchor][picked]) and scores[anchor][picked].max() == scores[anchor].max()
        scored += len(picked)
    assert scored < 0.7 * scores.size
