"""Tables of vectors: which rows can be compared, and Arrow columns as matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """True for vectors that are not null and hold no null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def one_per_id(rows: DataFrame) -> DataFrame:
    """``rows`` with one row for each ``vec_id``: the least, if rows repeat an id with different values; null ids go."""
    others = [c for c in rows.columns if c != "vec_id"]
    least = rows.filter("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct(*others)).alias("row"))
    return least.select("vec_id", *(F.col("row")[c].alias(c) for c in others))


def width(rows: DataFrame, vector: str) -> int:
    """Length of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(column: pa.Array, columns: int) -> np.ndarray:
    """The vectors of a list column as rows of doubles, shorter ones followed by zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == columns).all():
        return values.reshape(len(column), columns)
    out = np.zeros((len(column), columns))
    out[np.arange(columns) < lengths[:, None]] = values
    return out


def by_blocks(rows: DataFrame, size: int, name: str) -> DataFrame:
    """All columns of ``rows`` gathered to lists of about ``size`` rows, ``name``, with their number ``name``_no from 0."""
    blocks = max(1, -(-rows.count() // size))
    number = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias(f"{name}_no")
    return rows.groupBy(number).agg(F.collect_list(F.struct(*rows.columns)).alias(name))


def meetings(asked: DataFrame, blocks: DataFrame, number: str) -> DataFrame:
    """Each row of ``asked`` beside each of ``blocks``, two tables of :func:`by_blocks`; ``number`` counts the ``blocks``.

    Both sides are shuffled.  A broadcast would send the driver a copy of ``asked`` for every
    block, though ``asked`` itself looks small enough for one.
    """
    last = blocks.agg(F.coalesce(F.max(number), F.lit(0))).first()[0]
    return asked.withColumn(number, F.explode(F.sequence(F.lit(0), F.lit(last)))).hint("merge").join(blocks, number)
