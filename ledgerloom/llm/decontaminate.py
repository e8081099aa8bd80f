"""Benchmark decontamination: find words of documents that repeat benchmark passages.

Fingerprints are winnowed: of the hashes of all ``GRAM`` consecutive words in a
window of ``WINDOW`` words, the smallest stands for the window.  Equal windows
have equal minima, so every shared span of at least ``WINDOW`` words shares a
fingerprint.  Documents are scanned where they lie; only windows whose
fingerprint the benchmark may have leave the scan.  They are joined with the
benchmark's fingerprints and extended over the whole window by its 128-bit hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm import bitmap
from ledgerloom.llm.bytescan import gram_hashes, lists, text_slices, words

WINDOW, GRAM = 13, 6

_WINDOW_TYPE = pa.struct([("start", pa.int32()), ("size", pa.int32()), ("mark", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64())])
_WINDOW_SQL = "array<struct<start:int,size:int,mark:bigint,h1:bigint,h2:bigint>>"


def _windows(h: np.ndarray, row: np.ndarray, size: int, mark_by: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window of ``size`` words within one row, and the window's fingerprint."""
    grams = gram_hashes(h, mark_by)
    least = grams[: max(0, len(h) - size + 1)]
    for k in range(1, size - mark_by + 1):
        least = np.minimum(least, grams[k : k + len(least)])
    start = np.flatnonzero(row[: len(least)] == row[size - 1 :][: len(least)])
    return start, least[start]


def _scan(sizes: list[int], known: np.ndarray | None, short: bool):
    """Per text: its number of words, and its windows that pass the filter (all, if there is none).

    ``sizes`` lists the window sizes to look for.  With ``short``, a text of fewer
    than ``WINDOW`` words has one window, the whole text.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                rows = len(offsets) - 1
                found = words(data, offsets)
                count = np.bincount(found.row, minlength=rows)
                begin = np.cumsum(count) - count
                parts = []
                for size in range(1, WINDOW + 1) if short else sizes:
                    start, mark = _windows(found.hash, found.row, size, min(GRAM, size))
                    if short and size < WINDOW:
                        whole = count[found.row[start]] == size
                        start, mark = start[whole], mark[whole]
                    if known is not None:
                        keep = bitmap.passes(known, mark)
                        start, mark = start[keep], mark[keep]
                    if len(start):
                        h1, h2 = (gram_hashes(found.hash, size, seed)[start] for seed in (17, 91))
                        parts.append((start, np.full(len(start), size), mark, h1, h2))
                start, size, mark, h1, h2 = map(np.concatenate, zip(*parts)) if parts else [np.empty(0, np.int64)] * 5
                row = found.row[start]
                order = np.argsort(row, kind="stable")
                values = [start - begin[row], size, *(x.view(np.int64) for x in (mark, h1, h2))]
                arrays = [pa.array(x[order], f.type) for x, f in zip(values, _WINDOW_TYPE)]
                spans = lists(pa.StructArray.from_arrays(arrays, fields=list(_WINDOW_TYPE)), np.bincount(row, minlength=rows))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), batch.column(2).slice(first, rows), pa.array(count, pa.int64()), spans],
                    ["id", "text_key", "n_words", "windows"],
                )

    return scan


def _scanned(texts: DataFrame, id_col: str, text_col: str, sizes: list[int], known: np.ndarray | None, short: bool) -> DataFrame:
    narrow = texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(_scan(sizes, known, short), f"id {kind}, text_key bigint, n_words bigint, windows {_WINDOW_SQL}")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Every window of every benchmark item: ``item_id``, ``size``, ``mark`` (fingerprint), ``h1``, ``h2``."""
    return (
        _scanned(benchmark, id_col, text_col, [], None, short=True)
        .select(F.col("id").alias("item_id"), F.explode("windows").alias("w"))
        .select("item_id", "w.size", "w.mark", "w.h1", "w.h2")
        .distinct()
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Overlap of each document with the benchmark.

    A window is ``WINDOW`` consecutive words of an item, or a whole item of fewer
    words.  Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lower-cased.  One row per row of ``docs``: ``id``, ``text_key`` (hash of the
    text), ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (ids of the items with such windows, sorted as strings).  Null and
    wordless texts have no words and no hits; rows that repeat an id are judged
    each by its own text; other columns are ignored.
    """
    windows = benchmark_windows(benchmark, item_id, item_text).checkpoint()
    sizes = sorted(r[0] for r in windows.select("size").distinct().collect())
    scanned = _scanned(docs, doc_id, doc_text, sizes, bitmap.build(windows, "mark"), short=False).checkpoint()
    key = ["size", "mark", "h1", "h2"]
    hits = (
        scanned.select("id", "text_key", F.explode("windows").alias("w"))
        .select("id", "text_key", "w.*")
        .distinct()
        .join(windows.select(key).distinct(), key)
    )
    by_text = Window.partitionBy("id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    covered = (
        hits.withColumn("end", end)
        .withColumn("before", F.coalesce(F.max("end").over(by_text), F.lit(0)))
        .groupBy("id", "text_key")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))).alias("n_hit"))
    )
    items = (
        hits.select("id", "text_key", *key).join(windows, key)
        .groupBy("id", "text_key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    found = covered.alias("c").join(items.alias("i"), F.expr("c.id <=> i.id AND c.text_key = i.text_key")).select("c.*", "i.items")
    return (
        scanned.alias("d")
        .join(found.alias("f"), F.expr("d.id <=> f.id AND d.text_key = f.text_key"), "left")
        .select("d.id", "d.text_key", "d.n_words", F.coalesce("f.n_hit", F.lit(0)).cast("long").alias("n_hit"),
                F.coalesce("f.items", F.array().cast("array<string>")).alias("items"))
    )


def _contaminated():
    """At least a twentieth of the document's words are the benchmark's."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents of which less than a twentieth of the words repeat benchmark passages; all columns stay."""
    bad = contamination(docs, benchmark).filter(_contaminated()).select("id", "text_key").distinct()
    same = F.expr("d.doc_id <=> b.id AND xxhash64(d.text) = b.text_key")
    return docs.alias("d").join(bad.alias("b"), same, "left_anti")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For each document: how much of it the benchmark holds, and from which items."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), _contaminated().alias("contaminated"),
    )
