"""A filter of fixed size for 64-bit keys, built in Spark and held by every task.

It never misses a key that it was built from.  Other keys pass by chance, the more
the fuller it is, so an exact join follows; its 8 MB do not grow with the data.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26
_MASK = (1 << BITS) - 1


def build(keys: DataFrame, key: str) -> np.ndarray:
    """The filter over the column ``key`` of ``keys``; nulls are left out."""
    bit: Column = _bit(F.col(key))
    cells = keys.filter(F.col(key).isNotNull()).select(
        F.shiftright(bit, 6).alias("cell"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int")).alias("bits")
    )
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    for cell, bits in cells.groupBy("cell").agg(F.bit_or("bits")).toLocalIterator():
        bitmap[cell] = bits
    return bitmap.view(np.uint64)


def _bit(key):
    """High and low bits both count, so that row numbers spread as well as hashes do."""
    high = F.shiftright(key, 33) if isinstance(key, Column) else key >> np.int64(33)
    low = key.bitwiseAND(_MASK) if isinstance(key, Column) else key & np.int64(_MASK)
    mixed = low + high * 1000003
    return mixed.bitwiseAND(_MASK) if isinstance(key, Column) else mixed & np.int64(_MASK)


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be one that the filter was built from."""
    bit = _bit(keys.view(np.int64)).view(np.uint64)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
