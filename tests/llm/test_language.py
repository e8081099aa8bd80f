"""Language identification: gradients, held-out accuracy, odd texts."""

import random

import numpy as np

from ledgerloom.llm import language
from ledgerloom.llm.language import fit_language_model, identify, train

#: Invented syllables of three made-up languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "to"], "bb": ["sch", "ung", "ein", "zu"], "cc": ["é", "eau", "que", "ço"]}


def speak(rng, lang, n):
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    codes = rng.integers(0, 257, (7, 5))
    weights = [rng.standard_normal(s).astype(np.float32) * 0.5 for s in ((257, 9), (3, 6), (3, 3))]
    goal = rng.standard_normal((7, 5, 3)).astype(np.float32)
    trace = []
    language._recur(codes, *weights, trace)
    grads = language._backward(codes, *weights, trace, goal)
    for w, g in zip(weights, grads):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        values = []
        for step in (0.01, -0.01):
            w[at] += step
            values.append(float((language._recur(codes, *weights) * goal).sum()))
            w[at] -= step
        assert abs((values[0] - values[1]) / 0.02 - g[at]) < 0.02 * abs(g[at]) + 1e-3


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(6)
    rows = [(i, speak(rng, lang, rng.randrange(5, 90)), lang) for i, lang in enumerate(rng.choices(list(SOUNDS), k=400))]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 ... 3", None), (903, speak(rng, "aa", 30_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(docs.filter("doc_id < 300"), sample_rows=80)
    found = {r.doc_id: r for r in identify(docs, model).collect()}
    tested = [r for r in rows if 300 <= r[0] < 900]
    assert sum(found[i].lang_pred == lang for i, _, lang in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert {r.lang_pred for r in identify(docs, fit_language_model(docs.limit(0))).collect()} == {"und"}
    assert identify(docs.limit(0), model).count() == 0


def test_copies_do_not_crowd_out_a_language(spark):
    rng = random.Random(7)
    rows = [(speak(rng, lang, 40), lang) for lang in ("aa", "bb") for _ in range(60)]
    copies = spark.range(200_000).selectExpr("'ka lo mi to' AS text", "'aa' AS lang")
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string").union(copies), sample_rows=30)
    assert model.languages == ["aa", "bb"]
    new = spark.createDataFrame([(speak(rng, "aa", 40),) for _ in range(20)], "text string")
    assert [r.lang_pred for r in identify(new, model).collect()] == ["aa"] * 20


def test_one_language_only():
    assert train(["abc"], ["xx"]).languages == ["xx"]
