"""Removal of long strings that repeat anywhere in the corpus, byte by byte.

Every run of neighbouring ``SPAN``-byte strings with the same minimizer (the smallest
hash of the shorter strings in it) is a segment.  Equal strings have equal
minimizers, so only segments whose minimizer occurs again can hold repeated strings.
Whole segments that occur twice are settled at once; the others are cut again by longer
minimizers, and of those still open, single strings are counted.  Nothing is grouped beyond hashes with counts, so frequent passages cost no
more than rare ones of the same length.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import bitmap
from ledgerloom.llm.bytescan import mix, span_hashes, text_slices
from ledgerloom.session import discard_folder, fresh_folder

SPAN = 400
#: Lengths of the strings that name segments, from coarse segments to fine ones.
GRAMS = (64, 368)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values, by doubling."""
    n, reach = len(values) - width + 1, 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:n], values[width - reach :][:n])


def segments(data: np.ndarray, offsets: np.ndarray, span: int, gram: int, area: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Segments of each text: text number, first string, number of strings, minimizer, and whether the minimizer may occur again near by.

    Only strings that start in ``area`` count, if it is given.
    """
    long = np.flatnonzero(np.diff(offsets) >= span)
    if not len(long):
        return *(np.empty(0, np.int64) for _ in range(3)), np.empty(0, np.uint64), np.empty(0, bool)
    starts, n, width = np.arange(len(data) - gram + 1), len(data) - span + 1, span - gram + 1
    grams = span_hashes(data, starts, starts + gram, fold=False)
    least = _sliding(grams, width, np.minimum)
    edge = np.zeros(n + 1, np.int8)
    edge[offsets[long]] += 1
    edge[offsets[long + 1] - span + 1] -= 1
    inside = np.cumsum(edge[:n], dtype=np.int8) > 0
    if area is not None:
        inside &= area[:n]
    new = inside.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    new[offsets[long]] = inside[offsets[long]]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new[1:]
    first = np.flatnonzero(new)
    count = np.flatnonzero(last) - first + 1
    row = np.searchsorted(offsets, first, "right") - 1
    # A gram is a minimizer if it is as small as the least hash of some string around it.
    around = _sliding(np.pad(np.where(inside, least, np.uint64(0)), width - 1), width, np.maximum)
    places = np.sort(grams[grams == around])
    mark = least[first]
    return row, first, count, mark, np.searchsorted(places, mark, "right") - np.searchsorted(places, mark, "left") > 1


def _segment_ids(keys: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(keys[row].view(np.uint64) + start.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


#: Segments to look into: the length of the strings that name them, and a filter of their ids.
Level = tuple[int, np.ndarray]


def _area(data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, span: int, levels: list[Level]) -> np.ndarray | None:
    """Which strings lie in segments that every level wants."""
    area = None
    for gram, wanted in levels:
        row, first, count, *_ = segments(data, offsets, span, gram, area)
        some = bitmap.passes(wanted, _segment_ids(keys, row, first - offsets[row]))
        edges = np.zeros(len(data) + 1, np.int8)
        edges[first[some]] += 1
        edges[first[some] + count[some]] -= 1
        area = np.cumsum(edges, dtype=np.int8) > 0
    return area


def _survey(span: int, gram: int, levels: list[Level]):
    """All segments within the wanted ones of earlier levels, each with a hash of its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, data, offsets in text_slices(batch.column(1)):
                keys = batch.column(0).to_numpy()[top : top + len(offsets) - 1]
                row, first, count, mark, near = segments(data, offsets, span, gram, _area(data, offsets, keys, span, levels))
                start = first - offsets[row]
                content = span_hashes(data, first, first + count + span - 1, fold=False)
                values = [keys[row], _segment_ids(keys, row, start), start, count, mark, content]
                yield pa.RecordBatch.from_arrays([*(pa.array(v.view(np.int64)) for v in values), pa.array(near)], ["key", "id", "start", "n", "mark", "content", "near"])

    return run


def _strings(span: int, levels: list[Level]):
    """Every single string of the segments wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, data, offsets in text_slices(batch.column(1)):
                keys = batch.column(0).to_numpy()[top : top + len(offsets) - 1]
                at = np.flatnonzero(_area(data, offsets, keys, span, levels))
                row = np.searchsorted(offsets, at, "right") - 1
                once = span_hashes(data, at, at + span, fold=False)
                values = [keys[row], at - offsets[row], once, span_hashes(data[::-1], len(data) - at - span, len(data) - at, fold=False)]
                yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in values], ["key", "start", "h1", "h2"])

    return run


def _cut(text: str | None, spans: list | None) -> tuple[int, int, int, bytes]:
    """Bytes, bytes removed, runs removed, and the bytes left."""
    data = (text or "").encode()
    kept, at, removed, runs = [], 0, 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
        if start > at or not runs:
            kept.append(data[at:start])
            runs, at = runs + 1, start
        removed, at = removed + max(0, end - at), max(at, end)
    return len(data), removed, runs, b"".join([*kept, data[at:]])


def remove_repeats(docs: DataFrame, span: int = SPAN, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    A byte of the UTF-8 text goes if some string of ``span`` bytes over it also starts anywhere
    else, in the same text or another.  Strings are judged on the input; those that overlap count,
    and none crosses texts.  ``kept`` holds the bytes left, which may break a character.  Null
    is an empty text; rows that repeat an id are texts of their own.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    texts = keyed.filter(F.octet_length("text") >= span).select("key", "text")
    schema = "key bigint, id bigint, start bigint, n bigint, mark bigint, content bigint, near boolean"
    levels, spans = [], None

    def stored(table: DataFrame, name: str) -> tuple[DataFrame, str]:
        folder = fresh_folder(docs.sparkSession, name)
        table.write.parquet(folder)
        return docs.sparkSession.read.parquet(folder), folder

    for gram in grams:
        found, folder = stored(texts.mapInArrow(_survey(span, gram, levels), schema), "segments")
        contents = found.groupBy("mark", "content").agg(F.count("*").alias("copies"), F.max("near").alias("near"), F.min("id").alias("id")).checkpoint()
        settled = contents.filter("copies > 1").select("mark", "content")
        whole = found.join(settled, ["mark", "content"]).select("key", "start", (F.col("start") + F.col("n") + (span - 1)).alias("end"))
        whole, _ = stored(whole, "spans")
        spans = whole if spans is None else spans.union(whole)
        # Of the segments, only the spans that repeat and the counted contents are needed from here on.
        discard_folder(docs.sparkSession, folder)
        shared = contents.groupBy("mark").agg(F.count("*").alias("contents"), F.min("copies").alias("least"), F.max("near").alias("near"))
        # One copy of each segment whose minimizer other segments share is looked into.
        open_ = contents.join(shared.filter("least = 1 AND (contents > 1 OR near)").select("mark"), "mark")
        levels = [*levels, (gram, bitmap.build(open_.select("id"), "id"))]
    strings = texts.mapInArrow(_strings(span, levels), "key bigint, start bigint, h1 bigint, h2 bigint")
    strings, folder = stored(strings, "strings")
    again = strings.groupBy("h1", "h2").count().filter("count > 1").select("h1", "h2")
    singles, _ = stored(strings.join(again, ["h1", "h2"]).select("key", "start", (F.col("start") + span).alias("end")), "spans")
    discard_folder(docs.sparkSession, folder)
    spans = spans.union(singles).groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, found in batches:
            yield pd.DataFrame([_cut(t, s) for t, s in zip(text, found)], columns=["n_bytes", "n_removed", "n_spans", "kept"])

    result = F.pandas_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")("text", "spans")
    return keyed.join(spans, "key", "left").select("doc_id", result.alias("r")).select("doc_id", "r.*")


def repeated_substrings(spark: SparkSession, root: str) -> DataFrame:
    """For each document: the bytes that repeat elsewhere, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
