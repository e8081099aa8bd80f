"""Source mixing: targets by repeated resharing, exact budgets, whole texts."""

import random
import re

import pytest

from ledgerloom.llm.mixture import mix_sources, mixed_documents


def targets(sizes):
    """Share by weight, hold each source at three times its size, reshare the excess until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, held = {}, set()
    while True:
        free = [s for s in names if s not in held]
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in held)
        target = {s: 3 * sizes[s] if s in held else rest * weight[s] / sum(weight[x] for x in free) for s in names}
        above = {s for s in free if target[s] > 3 * sizes[s]}
        if not above:
            return target
        held |= above


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["a", "a", "a", "B", "c", "é", None]), " ".join(["w"] * rng.randrange(0, 40)), "x") for i in range(300)]
    rows += [(400, "tiny", " one word\ttwo ", "x"), (401, "empty", None, "x"), rows[0], rows[0], (402, "", "in the source without a name", None)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target string")


def test_budgets_are_met_exactly(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.taken <= 3 * r["size"]
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
    for source, target in targets(sizes).items():
        assert [*{r.target for r in rows if r.source == source}] == [pytest.approx(target)]
        assert abs(taken[source] - target) <= 0.5 + 1e-6
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted((str(r.doc_id), r.taken) for r in again) == sorted((str(r.doc_id), r.taken) for r in rows)


def test_mix_writes_whole_documents_in_each_epoch(docs):
    want, parts = {}, {}
    for r in mix_sources(docs).collect():
        want[r.source] = want.get(r.source, 0) + r.taken
        if r["size"] and r.taken % r["size"]:
            assert r.source not in parts
            parts[r.source] = r.taken % r["size"], r["size"]
    assert parts
    for source, (part, size) in parts.items():
        want[source] += size - part if 2 * part >= size else -part
    whole = {(str(r.doc_id), r.text) for r in docs.collect()}
    got, taken = {}, {}
    for r in mixed_documents(docs).collect():
        assert (str(r.doc_id), r.text) in whole and 1 <= r.epoch <= 3
        got[r.source] = got.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
        taken[r.source] = taken.get(r.source, 0) + (r.taken if r.epoch == 1 else 0)
    assert got == taken == {s: n for s, n in want.items() if n}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
