"""Near-duplicate vectors found through pivot permutations.

Pivots are reference points, drawn from the vectors themselves.  A vector is described
by its nearest pivots in order, and is stored in the list of the first.  It then visits
the lists of all its nearest pivots; those stored there that share enough pivots with it
are compared exactly.

Very many vectors may be close together.  Those within half the linking angle of their
pivot are its core.  Any two of them link, so they are counted and never compared, and
only vectors near a core visit it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.graph import components, least_in_reach
from ledgerloom.llm.vectors import finite, matrix, one_per_id, width

LIMIT = 0.9
#: Pivots that describe a vector, and how many of them two vectors share at least if they are compared.
NEAREST, SHARED = 16, 4
#: Pivots for each root of the number of vectors, so that lists grow with that root too; their highest number.
PIVOTS, MAX_PIVOTS = 4, 16384
#: Vectors drawn for each pivot, from which it takes its place.
DRAWN = 8
#: Stored vectors, and guests, that are gathered to be compared; guests are taken ``STEP`` at a time.
BLOCK, STEP = 4096, 256
_DESCRIBED = "vec_id bigint, vector array<float>, part int, pivots array<int>, visits array<int>"


def choose_pivots(sample: np.ndarray, count: int, limit: float = LIMIT) -> np.ndarray:
    """At most ``count`` unit vectors: means of close vectors of ``sample``, so that a crowd gets one pivot in its middle."""
    pivots, left = [], sample
    while len(left) and len(pivots) < count:
        close = left @ left[0] >= limit
        close[0] = True
        mean = left[close].sum(axis=0)
        pivots.append(mean / np.linalg.norm(mean))
        left = left[~close]
    return np.array(pivots)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, initial=1e-300)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _ragged(values: np.ndarray, chosen: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(chosen.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[chosen], pa.int32()))


def _describe(pivots: np.ndarray, limit: float):
    """The part of a pivot's list where each vector is stored (twice the pivot, 1 more in the core), and the parts it visits."""
    angle, size = np.arccos(limit), min(NEAREST, len(pivots))
    narrow = pivots.astype(np.float32)
    rows = max(1, (1 << 24) // len(pivots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                units = _unit(matrix(batch.column(1), pivots.shape[1]))
                near = units.astype(np.float32) @ narrow.T
                best = np.argpartition(-near, size - 1, axis=1)[:, :size]
                best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1)
                home = best[:, 0]
                core = np.einsum("ij,ij->i", units, pivots[home]) >= np.cos(angle / 2 - 1e-6)
                # Nothing in a core is farther from the pivot than half the angle.
                beside = np.take_along_axis(near, best, 1) >= np.cos(min(np.pi, 1.5 * angle)) - 1e-4
                beside[:, 0] &= ~core
                visits = np.concatenate([2 * best, 2 * best + 1], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), batch.column(1), pa.array(2 * home + core, pa.int32()), _ragged(best, np.ones(best.shape, bool)),
                        _ragged(visits, np.concatenate([np.ones(best.shape, bool), beside], axis=1)),
                    ],
                    ["vec_id", "vector", "part", "pivots", "visits"],
                )

    return run


def _compare(limit: float, dims: int, shared: int):
    """For each vector with links between the guests and the stored vectors of a block: their number, and the smallest id it is joined to.

    A guest counts its links with what is stored here.  A stored vector counts only those
    with guests whose own list it doesn't visit; the others it finds there.
    """

    def compare(guests: pa.StructArray, stored: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        guest, known = guests.field("vec_id").to_numpy(), stored.field("vec_id").to_numpy()
        described = stored.field("pivots").flatten().to_numpy().reshape(len(known), -1)
        listed = np.unique(described)
        # Inverted lists: which stored vectors have a pivot; the last one is that of all other pivots.
        lists = np.zeros((len(listed) + 1, len(known)), np.uint8)
        lists[np.searchsorted(listed, described), np.arange(len(known))[:, None]] = 1

        def list_of(pivot: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(listed, pivot), len(listed) - 1)
            return np.where(listed[at] == pivot, at, len(listed))

        wanted = list_of(guests.field("pivots").flatten().to_numpy().reshape(len(guest), -1))
        common = np.zeros((len(guest), len(known)), np.uint8)
        for column in wanted.T:
            common += lists[column]
        a, b = np.nonzero((common >= shared) & (guest[:, None] != known))
        x, y = (_unit(matrix(side.field("vector"), dims)) for side in (guests, stored))
        if len(a) * 8 > common.size:
            linked = (x @ y.T)[a, b] >= limit
        else:
            linked = np.concatenate([np.einsum("ij,ij->i", x[a[i : i + 65536]], y[b[i : i + 65536]]) for i in range(0, len(a) + 1, 65536)]) >= limit
        a, b = a[linked], b[linked]
        unaware = lists[wanted[a, 0], b] == 0
        links = np.concatenate([np.bincount(a, minlength=len(guest)), np.bincount(b[unaware], minlength=len(known))])
        ids = np.concatenate([guest, known])
        touched = np.unique(np.concatenate([a, b + len(guest)]))
        if len(touched):
            # A vector may be guest and stored; the join of both is made by its id later.
            roots = least_in_reach(np.searchsorted(touched, a), np.searchsorted(touched, b + len(guest)), ids[touched])
            return ids[touched], links[touched], roots
        return ids[:0], links[:0], ids[:0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for guests, stored in zip(batch.column(0), batch.column(1)):
                for first in range(0, len(guests.values), STEP):
                    found = compare(guests.values.slice(first, STEP), stored.values)
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], ["vec_id", "links", "root"])

    return run


def linked_vectors(vectors: DataFrame, limit: float = LIMIT, pivots_per_root: int = PIVOTS) -> DataFrame:
    """For each ``vec_id`` of ``vectors``: ``n_links``, other vectors with a cosine of at least ``limit``, and ``component_id``.

    ``component_id`` is the smallest id that links lead to, its own included.  Null and zero
    vectors, and those with null or non-finite components, link with nothing.  A shorter
    vector counts as if followed by zeros.  Rows with a null id are left out, and of rows that
    repeat an id the least usable vector counts.  Other columns are not read.

    Links at the limit itself are found in about 98 of 100 cases, closer ones more often;
    what is reported is exact.  Pivots come from a random sample of ``DRAWN`` vectors for each.
    """
    ids = vectors.select("vec_id").filter("vec_id IS NOT NULL").distinct()
    usable = vectors.filter(finite("embedding") & F.exists("embedding", lambda x: x != 0))
    usable = one_per_id(usable.select("vec_id", F.col("embedding").alias("vector"))).checkpoint()
    n, dims = usable.count(), width(usable, "vector")
    if not n:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    count = min(MAX_PIVOTS, int(np.ceil(pivots_per_root * np.sqrt(n))))
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(DRAWN * count).select("vector").toArrow().column(0).combine_chunks()
    pivots = choose_pivots(_unit(matrix(drawn, dims)), count, limit)
    element = usable.schema["vector"].dataType.simpleString()
    described = usable.mapInArrow(_describe(pivots, limit), _DESCRIBED.replace("array<float>", element)).checkpoint()

    # One row for each part of a pivot's list: at most twice the number of pivots.
    parts = described.groupBy("part").agg(F.count("*").alias("n"), F.min("vec_id").alias("first"))
    visits = described.select(F.explode("visits").alias("part"), "vec_id", "vector", "pivots")
    guests = visits.groupBy("part").agg(F.count("*").alias("visitors"))
    parts = parts.join(guests, "part", "left").select(
        "part", "n", "first", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"), F.ceil(F.col("visitors") / BLOCK).cast("int").alias("groups")
    ).checkpoint()

    def dealt(count: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    entry = F.collect_list(F.struct("vec_id", "vector", "pivots"))
    open_parts = F.broadcast(parts.filter("groups > 0"))
    stored = described.join(open_parts, "part").groupBy("part", dealt("blocks").alias("block")).agg(entry.alias("stored"))
    # Guests are many: they stay where they were gathered, and what is stored comes to them.
    stored = stored.join(open_parts.select("part", "groups"), "part").withColumn("group", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    guests = visits.join(open_parts, "part").groupBy("part", dealt("groups").alias("group")).agg(entry.alias("guests"))
    met = guests.join(stored, ["part", "group"]).select("guests", "stored")
    found = met.mapInArrow(_compare(limit, dims, min(SHARED, len(pivots))), "vec_id bigint, links bigint, root bigint")
    cores = described.filter("part % 2 = 1").select("vec_id", "part").join(F.broadcast(parts), "part")
    found = found.union(cores.select("vec_id", F.col("n") - 1, "first")).checkpoint()

    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (
        ids.join(links, "vec_id", "left").join(joined.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Each vector's links, component, and whether it is the one to keep of its component."""
    found = linked_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
