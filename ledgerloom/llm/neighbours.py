"""Approximate nearest neighbours with randomly rotated one-bit codes.

Each vector, relative to the mean, is turned by a random rotation into ``CODE_BITS``
dimensions, of which only the signs are kept, with its length and the share of it
that the signs explain.  From these, a task estimates the distances of many queries
to a block of vectors with one matrix product, and bounds the error.  The exact
distances of the best estimates limit how far a query's k-th nearest can be; the
vectors whose least possible distance is within that limit are reranked exactly.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import by_blocks, finite, matrix, meetings, one_per_id, width

CODE_BITS, BLOCK = 1024, 8192
#: Queries compared with a block at once.
CHUNK = 256
#: Best estimates of a query in a block whose exact distances set its limit; at least ``k`` are taken.
PROBES = 50
#: Standard deviations of the estimate that the bounds allow for.
CONFIDENCE = 2.0


def rotation(dims: int, bits: int, seed: int = 7) -> np.ndarray:
    """``dims`` orthonormal directions in ``bits`` dimensions (``bits`` is at least ``dims``)."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dims)))[0].T.astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, length, and inner product of the direction with its own code."""
    length = np.linalg.norm(vectors, axis=1)
    turned = vectors / np.maximum(length, 1e-30)[:, None] @ turn
    explained = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, explained, 1)


def distance_bounds(queries: np.ndarray, codes: np.ndarray, length: np.ndarray, explained: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest likely squared distance of each query (rows) to each coded vector (columns)."""
    bits = turn.shape[1]
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    size = np.linalg.norm(queries, axis=1)[:, None]
    inner = (queries @ turn) @ signs.T / (np.sqrt(bits) * explained)
    error = size * CONFIDENCE * np.sqrt(np.maximum(1 - explained**2, 0) / (bits - 1)) / explained
    middle = size**2 + length**2 - 2 * length * inner
    spread = 2 * length * error + 1e-5 * (size**2 + length**2)
    return middle - spread, middle + spread


def _encoder(turn: np.ndarray, centre: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, length, explained = encode((matrix(batch.column(1), len(centre)) - centre).astype(np.float32), turn)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, packed, pa.array(length, pa.float32()), pa.array(explained, pa.float32())], ["vec_id", "embedding", "code", "length", "explained"]
            )

    return run


def rerank(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors of each query, given bounds of the squared distances.

    Returns query numbers, vector numbers and exact distances.  ``own`` and ``ids`` are the
    ids of queries and vectors; a query does not find its own id.
    """

    def exact(query: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.concatenate([((vectors[at[i : i + BLOCK]] - queries[query[i : i + BLOCK]]) ** 2).sum(axis=1) for i in range(0, len(at), BLOCK)] or [np.empty(0)])

    itself = own[:, None] == ids
    low, estimate = np.where(itself, np.inf, low), np.where(itself, np.inf, low + high)
    limit, probes = np.full(len(queries), np.inf), max(k, PROBES)
    if len(ids) > probes:
        best = np.argpartition(estimate, probes - 1, axis=1)[:, :probes]
        squares = exact(np.repeat(np.arange(len(queries)), probes), best.ravel()).reshape(best.shape)
        squares[np.take_along_axis(itself, best, axis=1)] = np.inf
        limit = np.partition(squares, k - 1, axis=1)[:, k - 1]
    query, at = np.nonzero((low <= limit[:, None]) & ~itself)
    squares = exact(query, at)
    order = np.lexsort((ids[at], squares, query))
    query, at, squares = query[order], at[order], squares[order]
    near = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[near], at[near], np.sqrt(squares[near])


def _search(turn: np.ndarray, centre: np.ndarray, k: int):
    """The ``k`` nearest to each query within each block of vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, coded in zip(batch.column("queries"), batch.column("coded")):
                asked, coded = asked.values, coded.values
                own, queries = asked.field("vec_id").to_numpy(), matrix(asked.field("embedding"), len(centre))
                ids, vectors = coded.field("vec_id").to_numpy(), matrix(coded.field("embedding"), len(centre))
                codes = np.frombuffer(b"".join(coded.field("code").to_pylist()), np.uint8).reshape(len(ids), -1)
                length, explained = coded.field("length").to_numpy(), coded.field("explained").to_numpy()
                for i in range(0, len(own), CHUNK):
                    some = queries[i : i + CHUNK]
                    low, high = distance_bounds((some - centre).astype(np.float32), codes, length, explained, turn)
                    query, at, score = rerank(some, own[i : i + CHUNK], vectors, ids, low, high, k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[i + query]), pa.array(ids[at]), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of rows that can be compared, one for each id.

    Null, empty and zero vectors, and vectors with null or non-finite components, take no
    part; nor do null ids.  If rows repeat an id with different vectors, the least counts.
    """
    good = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return one_per_id(good.filter(finite("embedding") & F.exists("embedding", lambda x: x != 0)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors nearest to each query by Euclidean distance, ties to the smaller ``vec_id``.

    Both tables hold ``vec_id`` and ``embedding``; see :func:`usable` for rows that are left
    out.  Vectors of different lengths are compared as if the shorter ended in zeros.  A query
    is not its own neighbour.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    the exact distance; fewer rows if there are fewer vectors.  Of equal vectors, only the
    ``k`` + 1 with the smallest ids can be among the nearest, so any number of copies costs
    no more.
    """
    same = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = usable(vectors).withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy").checkpoint()
    queries = usable(queries).checkpoint()
    dims = max(width(vectors, "embedding"), width(queries, "embedding"), 1)
    sums = vectors.select(F.posexplode("embedding").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).collect()
    centre = np.zeros(dims)
    centre[[r["at"] for r in sums]] = [r.x for r in sums]
    centre /= max(1, vectors.count())
    turn = rotation(dims, max(CODE_BITS, dims))
    coded = vectors.mapInArrow(_encoder(turn, centre), "vec_id bigint, embedding array<double>, code binary, length float, explained float")
    blocks, asked = by_blocks(coded.checkpoint(), BLOCK, "coded").checkpoint(), by_blocks(queries, BLOCK, "queries")
    found = meetings(asked, blocks, "coded_no").select("queries", "coded").mapInArrow(_search(turn, centre, k), "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
