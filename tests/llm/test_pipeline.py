"""The corpus pipeline over small tables made here."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rng = random.Random(1)
    say = lambda n: " ".join(rng.choice("the of and to in that is was for on as with".split()) + str(rng.randrange(99)) for _ in range(n))
    passage = say(40)
    docs = [(i, say(60), "en", f"s{i % 3}", 0) for i in range(40)]
    docs += [(100, docs[3][1], "en", "s0", 0), (101, passage + " " + say(50), "en", "s1", 0), (102, " 12 ", None, None, None), (103, None, None, "s1", 0)]
    docs += [(104, "a common line of text\n" + say(30), "en", "s2", 0), (105, "A common line of text\n" + say(30), "en", "s2", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    frame = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, frame, scratch).columns == frame.columns, name
    rows = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in rows}
    assert ids and not ids & {100, 101, 102, 103}
    assert not any("A common line" in r.text for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows)


def test_other_columns_long_texts_and_empty_tables(spark, scratch):
    clashing = ["score", "first", "class_id", "size", "epoch", "n_lines", "id", "a.b", "other"]
    docs = [(i, f"the {i} of and to " * 5 + f"word{i} " * (200_000 if i == 7 else 9), "en", "s", 0, *(f"{c} {i}" for c in clashing)) for i in range(12)]
    docs.append((None, None, None, None, None, *(None for _ in clashing)))
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in clashing)
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "no such passage")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch)
    rows = found.collect()
    assert found.columns[: 5 + len(clashing)] == ["doc_id", "text", "lang", "source", "n_chars", *clashing] and "taken" in found.columns
    assert {r.doc_id for r in rows} == set(range(12))
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in clashing)
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
