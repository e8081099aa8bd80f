"""Near duplicates against all pairs of small texts; signatures against exact similarity."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerloom.llm import neardup
from ledgerloom.llm.neardup import bag_minhash, joined_classes, near_duplicates, without_near_duplicates

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter([text or ""])


def expected(docs):
    """Smallest id of each document's class, from all pairs."""
    bags, parent = [shingles(t) for _, t in docs], list(range(len(docs)))

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i, x in enumerate(bags):
        for j, y in enumerate(bags[:i]):
            both = sum((x & y).values())
            if both >= 0.8 * sum((x | y).values()):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    least = {}
    for i, (d, _) in enumerate(docs):
        least[top(i)] = min(least.get(top(i), d), d)
    return sorted((d, least[top(i)]) for i, (d, _) in enumerate(docs))


def test_signature_estimates_weighted_jaccard():
    rng = np.random.default_rng(4)
    item = rng.integers(0, 2**63, 60, dtype=np.uint64)
    x, y = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    x[:5], y[5:9] = 300, 170
    row, items, count = np.repeat([0, 1], 60), np.tile(item, 2), np.concatenate([x, y])
    some = count > 0
    signature = bag_minhash(row[some], items[some], count[some], 3, 20_000)
    exact = np.minimum(x, y).sum() / np.maximum(x, y).sum()
    assert abs((signature[0] == signature[1]).mean() - exact) < 0.015
    assert np.isinf(signature[2]).all()


def test_matches_all_pairs(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = []
    for base in range(12):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([60, 150, 400]))]
        for copy in range(12):
            changed = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 9])):
                changed[rng.randrange(len(text))] = rng.choice(vocabulary)
            docs.append(" ".join(changed))
    docs += ["a b c d", "A, b c d", "a b c e", None, "", "...", "...", "?!", "la " * 5000, "la " * 5001, "la " * 400]
    rng.shuffle(docs)
    docs = [*enumerate(docs, 100), (7, docs[3]), (100, docs[0])]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, extra int").repartition(5)
    assert sorted((r.doc_id, r.class_id) for r in near_duplicates(frame).collect()) == expected(docs)
    kept = without_near_duplicates(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in expected(docs)})


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_large_group_near_the_limit(spark, monkeypatch):
    """Copies that are often too different from each other, compared in many small parts."""
    monkeypatch.setattr(neardup, "GATHERED", 20_000)
    monkeypatch.setattr(neardup, "PIVOTS", 25)
    rng = random.Random(6)
    text = [f"w{i}" for i in range(150)]
    docs = []
    for i in range(260):
        changed = list(text)
        for _ in range(rng.choice([1, 2, 2, 3, 3, 4])):
            changed[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
        docs.append((i, " ".join(changed)))
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    want = expected(docs)
    assert 10 < len({c for _, c in want}) < 250
    assert sorted((r.doc_id, r.class_id) for r in near_duplicates(frame).collect()) == want


def test_blocks_join_classes_of_similar_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**32, 200, dtype=np.uint32)
    sets = [np.sort(np.concatenate([base[k:], rng.integers(0, 2**32, k, dtype=np.uint32)])) for k in rng.integers(0, 40, 60)]
    classes = rng.permutation(60) // 2

    def side(rows):
        return pa.array([{"component": int(classes[i]), "shingles": sets[i].tobytes()} for i in rows],
                        pa.struct([("component", pa.int64()), ("shingles", pa.binary())]))

    rows = list(range(20))
    nodes = {int(classes[i]): int(classes[i]) for i in rows}
    pairs = [(i, j) for i in rows for j in rows[:7] if classes[i] != classes[j]]
    near = [(i, j) for i, j in pairs if len(np.intersect1d(sets[i], sets[j])) >= 0.8 * len(np.union1d(sets[i], sets[j]))]
    assert near and len(near) < len(pairs)
    for _ in nodes:
        for i, j in near:
            nodes[int(classes[i])] = nodes[int(classes[j])] = min(nodes[int(classes[i])], nodes[int(classes[j])])
    a, b = joined_classes(side(rows), side(rows[:7]), 0.8)
    assert dict(zip(a.tolist(), b.tolist())) == {x: y for x, y in nodes.items() if x != y}
