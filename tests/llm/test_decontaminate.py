"""Benchmark overlap against a direct search of every window in every document."""

import random
import re

from ledgerloom.llm.decontaminate import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc, hit, found = split(text), set(), set()
    for item, passage in items:
        w = split(passage)
        size = min(13, len(w))
        for i in range(len(w) - size + 1) if size else []:
            for j in range(len(doc) - size + 1):
                if doc[j : j + size] == w[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def test_matches_direct_search(spark):
    rng = random.Random(5)
    # Invented words from a small vocabulary, so that short runs repeat by chance.
    make = lambda n: " ".join(rng.choice(["one", "two", "Été", "four4", "x"]) for _ in range(n))
    items = [(i, make(n)) for i, n in enumerate([40, 13, 12, 7, 3, 60, 0])] + [(90, None), (91, "one-two.")]
    texts = [make(rng.randrange(0, 60)) for _ in range(30)]
    texts += [make(9) + " " + items[0][1].upper() + ", " + make(5), make(30) + " " + items[5][1][20:200], items[3][1]]
    texts += [None, "", " ...!\n", texts[0], "Été" * 3, make(30_000)]
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[5], "same id, other text"), (None, items[1][1], "no id")]
    found = contamination(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    )
    rows = sorted(((r.id, r.n_words, r.n_hit, r["items"]) for r in found.collect()), key=str)
    assert rows == sorted(((i, *expected(t, items)) for i, t, _ in docs), key=str)


def test_empty_tables_and_filter(spark):
    docs = spark.createDataFrame([(1, "some words that stand here", 5), (2, None, 6)], "doc_id long, text string, n_words long")
    none = spark.createDataFrame([], "item_id long, text string")
    assert {(r.id, r.n_hit) for r in contamination(docs, none).collect()} == {(1, 0), (2, 0)}
    assert contamination(docs.limit(0), none).count() == 0
    item = spark.createDataFrame([(1, "words that stand")], "item_id long, text string")
    kept = without_contaminated(docs, item)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
