"""Language identification by a bidirectional gated recurrent network over bytes.

One recurrence reads each window of bytes forwards, another backwards; both states
at a byte give its language probabilities, and a document's are the mean over all
its bytes.  The network is trained here, by backpropagation through time.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bytescan import text_slices

#: Bytes read at a time, units of each recurrence, and the code that fills a text's last window.
WINDOW, HIDDEN, PAD = 64, 8, 256
UNKNOWN = "und"
#: Labelled documents to learn from, for each language, and characters taken from each.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 2000
_BLOCK = 1024


def _recur(codes: np.ndarray, inputs: np.ndarray, gates: np.ndarray, candidate: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (time x windows x units) of one recurrence over ``codes`` (time x windows)."""
    units, half = len(candidate), np.float32(0.5)
    # Separate contiguous arrays keep every step free of short inner loops.
    x_keep, x_reset, x_new = (np.ascontiguousarray(x) for x in np.split(inputs, 3, axis=1))
    u_keep, u_reset = (np.ascontiguousarray(u) * half for u in np.split(gates, 2, axis=1))
    x_keep, x_reset = x_keep * half, x_reset * half
    states = np.zeros((len(codes) + 1, codes.shape[1], units), np.float32)
    for t, code in enumerate(codes):
        h, out = states[t], states[t + 1]
        z, r, n = (np.take(x, code, axis=0) for x in (x_keep, x_reset, x_new))
        for gate, u in ((z, u_keep), (r, u_reset)):
            gate += h @ u
            np.tanh(gate, out=gate)  # a sigmoid of twice the argument
            gate *= half
            gate += half
        m = h @ candidate
        n += r * m
        np.tanh(n, out=n)
        if trace is not None:
            trace.append((h, z, r, m, n))
        np.subtract(h, n, out=out)
        out *= z
        out += n
    return states[1:]


def _backward(codes: np.ndarray, inputs: np.ndarray, gates: np.ndarray, candidate: np.ndarray, trace: list, d_states: np.ndarray) -> list[np.ndarray]:
    """Gradients of a recurrence's parameters, given those of its states."""
    units = len(candidate)
    d_gates, d_candidate, carried = np.zeros_like(gates), np.zeros_like(candidate), np.zeros_like(d_states[0])
    d_x = np.empty((*codes.shape, 3 * units), np.float32)
    for t in range(len(codes) - 1, -1, -1):
        h, z, r, m, n = trace[t]
        d = d_states[t] + carried
        d_n = d * (1 - z) * (1 - n * n)
        d_zr = np.concatenate([d * (h - n) * z * (1 - z), d_n * m * r * (1 - r)], axis=1)
        d_m = d_n * r
        carried = d * z + d_zr @ gates.T + d_m @ candidate.T
        d_gates += h.T @ d_zr
        d_candidate += h.T @ d_m
        d_x[t, :, : 2 * units], d_x[t, :, 2 * units :] = d_zr, d_n
    d_inputs = np.zeros_like(inputs)
    np.add.at(d_inputs, codes.ravel(), d_x.reshape(-1, 3 * units))
    return [d_inputs, d_gates, d_candidate]


def _softmax(ahead: np.ndarray, back: np.ndarray, out: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The output layer over the states of both recurrences: languages x time x windows."""
    units = ahead.shape[-1]
    odds = out[:units].T @ ahead.reshape(-1, units).T
    odds += out[units:].T @ back.reshape(-1, units).T
    odds += offset[:, None]
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=0)
    return odds.reshape(-1, *ahead.shape[:2])


class LanguageModel(NamedTuple):
    """Languages, and weights: three arrays of each recurrence, then the output layer and its offsets."""

    languages: list[str]
    weights: list[np.ndarray]

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities (languages x time x windows) at every byte of ``codes`` (time x windows)."""
        w = self.weights
        return _softmax(_recur(codes, *w[:3]), _recur(codes[::-1], *w[3:6])[::-1], w[6], w[7])

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (texts x languages) over all bytes of each text; zeros for an empty text."""
        length = np.diff(offsets)
        row, codes, inside = cut_windows(data, offsets)
        total = np.zeros((len(length), len(self.languages)))
        for i in range(0, len(row), _BLOCK):
            part = slice(i, i + _BLOCK)
            found = self.positions(codes[:, part])
            found *= inside[:, part]
            np.add.at(total, row[part], found.sum(axis=1).T)
        return total / np.maximum(length, 1)[:, None]


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text into windows: text number, codes and whether there is a byte (both time x windows)."""
    count = -(-np.diff(offsets) // WINDOW)
    row = np.repeat(np.arange(len(count)), count)
    start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start[None, :] + np.arange(WINDOW)[:, None]
    inside = at < offsets[row + 1][None, :]
    return row, np.where(inside, data[np.minimum(at, max(0, len(data) - 1))], PAD) if len(data) else at, inside


def train(texts: list[str], labels: list[str], steps: int = 200, batch: int = 256, rate: float = 0.02, seed: int = 1) -> LanguageModel:
    """Fit the network: every byte of a window is to tell its text's language.  Windows are drawn evenly by language."""
    languages = sorted(set(labels))
    _, data, offsets = next(text_slices(pa.array(texts, pa.string()), limit=1 << 60), (0, np.empty(0, np.uint8), np.zeros(1, np.int64)))
    row, codes, inside = cut_windows(data, offsets)
    target = np.searchsorted(languages, labels)[row] if len(row) else row
    rng = np.random.default_rng(seed)
    shapes = [(PAD + 1, 3 * HIDDEN), (HIDDEN, 2 * HIDDEN), (HIDDEN, HIDDEN)] * 2 + [(2 * HIDDEN, len(languages)), (len(languages),)]
    weights = [(rng.standard_normal(s) * 0.3 * (len(s) > 1)).astype(np.float32) for s in shapes]
    model, moments = LanguageModel(languages, weights), [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    groups = [np.flatnonzero(target == k) for k in range(len(languages))]
    groups = [g for g in groups if len(g)]
    for step in range(1, steps + 1 if len(groups) > 1 else 0):
        pick = np.concatenate([rng.choice(g, -(-batch // len(groups))) for g in groups])
        x, real, want = codes[:, pick], inside[:, pick], target[pick]
        traces: tuple[list, list] = ([], [])
        ahead, back = _recur(x, *weights[:3], traces[0]), _recur(x[::-1], *weights[3:6], traces[1])[::-1]
        error = _softmax(ahead, back, *weights[6:])
        error[want, :, np.arange(len(want))] -= 1
        error *= real / np.float32(real.sum())
        error = np.ascontiguousarray(error.transpose(1, 2, 0))
        d_states = error @ weights[6].T
        states = np.concatenate([ahead, back], axis=2)
        grads = [
            *_backward(x, *weights[:3], traces[0], d_states[:, :, :HIDDEN]),
            *_backward(x[::-1], *weights[3:6], traces[1], d_states[::-1, :, HIDDEN:]),
            np.tensordot(states, error, ((0, 1), (0, 1))), error.sum(axis=(0, 1)),
        ]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, (m, v) in zip(weights, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            np.clip(w, -5, 5, out=w)  # keeps the output layer's exponentials finite
    return model


def fit_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> LanguageModel:
    """Train on about ``sample_rows`` documents of each language of ``labelled`` (``text``, ``lang``).

    Documents are chosen by a hash of their text, and copies count once; of each, ``sample_chars`` characters
    from a place that the hash names are read.  Rows with a null ``text`` or ``lang`` teach nothing.
    """
    known = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("key"))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()}
    if not counts:
        return LanguageModel([], [])
    share = known.sparkSession.createDataFrame([(k, min(1.0, sample_rows / n)) for k, n in counts.items()], "lang string, share double")
    place = F.pmod("key", F.greatest(F.lit(1), F.char_length("text") - sample_chars)).cast("int") + 1
    chosen = known.join(F.broadcast(share), "lang").filter(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
    sample = chosen.select("key", "lang", F.substring("text", place, F.lit(sample_chars)).alias("text")).dropDuplicates(["key", "lang"])
    rows = sorted(sample.collect())
    return train([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language.

    Texts that are null or hold no letter get ``und`` and 0, as all do if the model knows
    no language.  Every byte of every text is read.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(model.languages, object)
        for texts in batches:
            found = [model.documents(data, offsets) for _, data, offsets in text_slices(pa.array(texts, pa.string(), from_pandas=True))]
            found = np.concatenate(found) if found else np.zeros((0, len(names)))
            yield pd.DataFrame({"lang": names[found.argmax(axis=1)], "score": np.clip(found.max(axis=1), 0, 1)})

    known = F.pandas_udf(predict, "lang string, score double")(F.col("text"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    named = docs.withColumn("__found", known)
    return named.withColumns({
        "lang_pred": F.when(letters, F.col("__found.lang")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("__found.score")).otherwise(0.0),
    }).drop("__found")


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, by their id, is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its predicted language, and whether it was kept out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_language_model(docs.filter(~held_out()).select("text", "lang"))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
