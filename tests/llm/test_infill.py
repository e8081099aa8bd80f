"""Fill-in-the-middle texts against a plain version, one text at a time."""

import hashlib
import re

from pyspark.sql import functions as F

from ledgerloom.llm.infill import fill_in_middle, infill_documents, restored


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    first, second = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = [
    "Hello, world!\n\nSecond line\t42", "", None, "<P>", "a <M> b", "<", "<P", "S>", "中文 und Straße\r\n", "é́\U0001f600\x00x", " ", "word", "\\1 $1 \\\\",
    "<S<P<M" * 9, "x" * 100_000, "ab 12. " * 30_000,
]


def test_every_text(spark):
    rows = [(i, text, "kept out") for i, text in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows + rows[:20], "doc_id long, text string, form string")
    got = fill_in_middle(docs).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) + 20
    texts = dict((i, text) for i, text, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[1:6] == expected(r.doc_id, texts[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")


def test_table(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in infill_documents(spark, scratch).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i].output_sha256 == hashlib.sha256(expected(i, text)[4].encode()).hexdigest()
        assert got[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert fill_in_middle(docs.limit(0)).count() == 0
