"""Vectorised scans over the UTF-8 bytes of Arrow text columns.

Spark hands its Python workers whole Arrow batches.  These helpers look at a
batch as one byte array, so finding, folding and hashing its words costs a few
array operations instead of a Python loop per word.  All hashes are pure
functions of the bytes: the same words get the same hash in every task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Rows are scanned in slices of about this many bytes (a longer text is one slice).
SLICE_BYTES = 1 << 21

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
FOLD = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
#: Bytes of words: ASCII letters and digits, and everything beyond ASCII.
WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | _UPPER | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)

_BASE, _GRAM_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _CODES[FOLD]
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Words(NamedTuple):
    """Words of a slice: hash, row within the slice, first byte and byte after the last."""

    hash: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, at least ``n`` of each."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = 1 << max(n, 2).bit_length()

        def table(factor: int) -> np.ndarray:
            out = np.full(size, factor, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)

        known = _POWERS[base] = table(base), table(pow(base, -1, 1 << 64))
    return known


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string or binary column into runs of rows: first row, bytes, row offsets into them.

    Null texts read as empty; ask ``column.is_null()`` to tell them apart.
    """
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, ends, data = column.buffers()
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(ends, kind)[column.offset : column.offset + rows + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and end of every maximal run of bytes in ``member``; runs end with their row."""
    inside = member[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    before[cuts], after[cuts - 1] = False, False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """64-bit hash of each span of bytes, with A-Z read as a-z if ``fold``."""
    up, down = _powers(_BASE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold else _CODES)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray = WORD, fold: bool = True) -> Words:
    row, start, end = find_runs(data, offsets, member)
    return Words(span_hashes(data, start, end, fold), row, start, end)


def gram_hashes(h: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of every ``size`` consecutive values; rows are not respected."""
    if len(h) < size:
        return np.empty(0, np.uint64)
    up, down = _powers(_GRAM_BASE, len(h) + 1)
    sums = np.zeros(len(h) + 1, np.uint64)
    np.cumsum((mix(h + np.uint64(seed)) if seed else h) * up[: len(h)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(h) - size + 1] + np.uint64(size))


def row_hashes(h: np.ndarray, row_starts: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the whole sequence of values of each row; ``row_starts`` has one more entry than rows."""
    up, down = _powers(_GRAM_BASE, len(h) + 1)
    sums = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(mix(h + np.uint64(seed)) * up[: len(h)], out=sums[1:])
    first, last = row_starts[:-1], row_starts[1:]
    return mix((sums[last] - sums[first]) * down[first] + (last - first).astype(np.uint64) + np.uint64(seed))


def lists(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    """A list column with ``lengths[i]`` of the values in row i."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)
