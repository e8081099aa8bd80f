"""Line dedup against a direct rebuild of small documents."""

import random
import re

import pytest

from ledgerloom.llm.lines import drop_shared_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def expected(docs, least):
    homes = {}
    for i, text, _ in docs:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10 and i is not None:
                homes.setdefault(key(line), set()).add(i)
    out = []
    for i, text, _ in docs:
        lines = (text or "").split("\n")
        stay = [x for x in lines if i is None or len(homes.get(key(x), ())) < least or i == min(homes[key(x)])]
        out.append((i, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [2, 3])
def test_matches_direct_rebuild(spark, least):
    rng = random.Random(3)
    pool = ["A shared line here", " a SHARED line here\t", "short", "ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé", "", "ten chars!", "nine char", "\x0bten chars!\r", " ten chars!"]
    docs = [(i, "\n".join(rng.choice([*pool, f"own line of {i}"]) for _ in range(rng.randrange(1, 9))), "h") for i in range(40)]
    docs += [(50, None, None), (51, "", "h"), (52, "\n\n", "h"), (3, docs[4][1], "same id"), docs[5], (None, "A shared line here", "h")]
    docs += [(60, "\n".join(["a shared line here"] * 5000 + ["own own own"]), "long")]
    got = drop_shared_lines(spark.createDataFrame(docs, "doc_id long, text string, hash string"), min_documents=least)
    assert "hash" in got.columns
    assert sorted(((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()), key=str) == expected(docs, least)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_very_many_shared_lines(spark):
    """Looking each line up among all dropped ones would take minutes here."""
    text = "\n".join(f"shared line {i}" for i in range(150_000))
    got = drop_shared_lines(spark.createDataFrame([(1, text), (2, f"own words\n{text}\nlast words")], "doc_id long, text string"))
    assert sorted((r.doc_id, len(r.text), r.n_lines, r.n_dropped) for r in got.collect()) == [(1, len(text), 150_000, 0), (2, 20, 150_002, 150_000)]
