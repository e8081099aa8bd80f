"""Text quality from random-indexing word vectors and a small neural network.

Every word owns a fixed sparse random vector.  A word's meaning is the sum of the
random vectors of its neighbours over the whole corpus, so words used alike get
vectors alike.  Vectors are pooled per document and scored by a two-layer network,
whose probabilities are calibrated with a temperature on documents it did not see.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bytescan import WORD, find_runs, span_hashes, text_slices
from ledgerloom.llm.language import held_out

#: Words share this many slots by hash; vectors have this many dimensions, of which an index vector sets some.
SLOTS, DIMS, SET = 1 << 15, 32, 4
#: Features of a document: mean and mean square of its vectors, and three more.
FEATURES = 2 * DIMS + 3
#: Neighbours that count, to either side.
REACH = 2
#: Most labelled documents to learn from.
SAMPLE_ROWS = 20_000
THRESHOLD = 0.3

_MARK = ~WORD & (np.arange(256) > 32)


def index_vectors(seed: int = 11) -> np.ndarray:
    """The sparse random vector of every slot: ``SET`` entries of 1 or -1."""
    rng = np.random.default_rng(seed)
    out = np.zeros((SLOTS, DIMS), np.float32)
    at = np.argsort(rng.random((SLOTS, DIMS)), axis=1)[:, :SET]
    np.put_along_axis(out, at, rng.choice(np.float32([-1, 1]), at.shape), axis=1)
    return out


def slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every word and every run of other visible characters, in reading order."""
    runs = [find_runs(data, offsets, member) for member in (WORD, _MARK)]
    row, start, end = (np.concatenate(x) for x in zip(*runs))
    order = np.argsort(start, kind="stable")
    row, start, end = row[order], start[order], end[order]
    return row, (span_hashes(data, start, end, fold=False) >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of neighbours' index vectors by slot over a whole partition, with the slot's count."""
    index, total, count = index_vectors(), np.zeros((DIMS, SLOTS)), np.zeros(SLOTS)
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            row, slot = slots(data, offsets)
            own = index[slot]
            around = np.zeros_like(own)
            for k in range(1, REACH + 1):
                near = (row[k:] == row[:-k])[:, None]
                around[k:] += own[:-k] * near
                around[:-k] += own[k:] * near
            for d, sums in enumerate(np.ascontiguousarray(around.T)):
                total[d] += np.bincount(slot, sums, SLOTS)
            count += np.bincount(slot, minlength=SLOTS)
    used = np.flatnonzero(count)
    columns = [pa.array(used), pa.array(count[used]), *(pa.array(x[used], pa.float32()) for x in total)]
    yield pa.RecordBatch.from_arrays(columns, ["slot", "n", *(f"d{i}" for i in range(DIMS))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """One unit vector per slot from all texts of ``docs``, scaled down for very common words.

    Sums are added up in Spark; the driver receives ``SLOTS`` rows, whatever the corpus.
    """
    names = [f"d{i}" for i in range(DIMS)]
    schema = ", ".join(["slot bigint", "n double", *(f"{c} float" for c in names)])
    sums = docs.select("text").mapInArrow(_contexts, schema).groupBy("slot").agg(F.sum("n"), *(F.sum(c) for c in names))
    out, count = np.zeros((SLOTS, DIMS)), np.zeros(SLOTS)
    for slot, n, *values in sums.collect():
        out[slot], count[slot] = values, n
    out -= count[:, None] * (out.sum(axis=0) / max(count.sum(), 1))
    out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    share = count / max(count.sum(), 1)
    return (out * (1e-3 / (1e-3 + share))[:, None]).astype(np.float32)


def pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Of each text: mean and mean square of its words' vectors, the length of the mean,
    the share of words equal to the one before, and the log of their number."""
    rows = len(offsets) - 1
    row, slot = slots(data, offsets)
    n = np.bincount(row, minlength=rows)
    table = np.concatenate([vectors, vectors**2], axis=1)[slot]
    out = np.zeros((rows, FEATURES), np.float32)
    full = np.flatnonzero(n)
    if len(full):
        first = (np.cumsum(n) - n)[full]
        out[full, : 2 * DIMS] = np.add.reduceat(table, first, axis=0) / n[full, None]
    again = row[1:][(row[1:] == row[:-1]) & (slot[1:] == slot[:-1])]
    out[:, -3] = np.linalg.norm(out[:, :DIMS], axis=1)
    out[:, -2] = np.bincount(again, minlength=rows) / np.maximum(n, 1)
    out[:, -1] = np.log1p(n)
    return out


class QualityModel(NamedTuple):
    """Word vectors, the scale of the pooled features, two layers, and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward((features - self.centre) / self.spread, self.layers)[1] / self.temperature, -30, 30)))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3][0]


def train(vectors: np.ndarray, features: np.ndarray, labels: np.ndarray, units: int = 24, steps: int = 1500, seed: int = 3) -> QualityModel:
    """Fit the network on four fifths of the rows and its temperature on the rest."""
    rng = np.random.default_rng(seed)
    features = features.reshape(-1, FEATURES)
    centre, spread = (features.mean(axis=0), features.std(axis=0) + 1e-4) if len(features) else (np.zeros(FEATURES), np.ones(FEATURES))
    x, y = (features - centre) / spread, labels.astype(np.float64)
    calibrate = rng.random(len(x)) < 0.2
    layers = [rng.standard_normal((x.shape[1], units)) * 0.1, np.zeros(units), np.zeros(units), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    rows = np.flatnonzero(~calibrate)
    for step in range(1, steps + 1 if len(rows) else 0):
        pick = rng.choice(rows, 256)
        hidden, odds = _forward(x[pick], layers)
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - y[pick]) / len(pick)
        back = error[:, None] * layers[2] * (1 - hidden**2)
        grads = [x[pick].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
        for w, g, (m, v) in zip(layers, grads, moments):
            g = g + 1e-4 * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    temperature = 1.0
    if calibrate.any():
        odds = _forward(x[calibrate], layers)[1]
        losses = {t: np.logaddexp(0, np.where(y[calibrate] > 0, -odds, odds) / t).mean() for t in np.geomspace(0.25, 8, 61)}
        temperature = float(min(losses, key=losses.get))
    return QualityModel(vectors, centre, spread, layers, temperature)


def _pool(vectors: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(0)):
                found = [x.tobytes() for x in pooled(data, offsets, vectors)]
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, len(found)), pa.array(found, pa.binary())], ["label", "features"])

    return run


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn word vectors from all ``docs`` (``doc_id``, ``text``), and quality from ``labels`` (``doc_id``, ``label`` of 0 or 1).

    At most ``sample_rows`` labels are used, chosen by a hash of their document's id.  Null labels
    and ids teach nothing; without any label, every score is one half.
    """
    vectors = word_vectors(docs)
    known = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    share = min(1.0, 0.9 * sample_rows / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).limit(sample_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label").mapInArrow(_pool(vectors), "label int, features binary")
    rows = sorted(tuple(r) for r in sample.limit(2 * sample_rows).collect())
    features = np.frombuffer(b"".join(f for _, f in rows), np.float32)
    return train(vectors, features, np.array([y for y, _ in rows]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that the text is good.  Null and empty texts count as no words."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [model.score(pooled(data, offsets, model.vectors)) for _, data, offsets in text_slices(pa.array(texts, pa.string(), from_pandas=True))]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn("score", F.pandas_udf(score, "double")("text"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its quality score, and whether it was kept out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_model(docs, labels.filter(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
