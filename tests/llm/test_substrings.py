"""Repeated substrings against a direct count of every string."""

import random
from collections import Counter

import pytest

from ledgerloom.llm.substrings import remove_repeats


def expected(docs, span):
    texts = [(t or "").encode() for _, t in docs]
    seen = Counter(t[i : i + span] for t in texts for i in range(len(t) - span + 1))
    out = []
    for (doc, _), t in zip(docs, texts):
        gone = [False] * len(t)
        for i in range(len(t) - span + 1):
            if seen[t[i : i + span]] > 1:
                gone[i : i + span] = [True] * span
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("span, grams", [(40, (8, 32)), (400, (64, 368))])
def test_matches_direct_count(spark, span, grams):
    rng = random.Random(span)
    make = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [make(span * 3), make(span + 3), make(span - 20)]
    docs = [(i, make(rng.randrange(9)) + "".join(rng.choice([make(rng.randrange(2 * span)), *shared]) for _ in range(4))) for i in range(40)]
    docs += [(50, "la" * 4 * span), (51, shared[0]), (52, shared[0]), (53, None), (54, ""), (55, "x" * (span - 1)), (56, "y" * (span + 1)), (57, make(span))]
    line = make(span // 3)
    docs += [(58, line * 5), (59, make(9) + shared[0][: span + 5] + shared[1]), docs[2], (2, docs[3][1]), (None, shared[1])]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, key int").repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(frame, span, grams).collect()]
    assert sorted(got, key=str) == expected(docs, span)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
