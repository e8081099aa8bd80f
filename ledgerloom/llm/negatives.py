"""Hard negatives for contrastive training, found along a spanning tree of anchors.

A hard negative scores a little below a positive, though its label is another.  Anchors
are compared with all rows, block by block.  The anchors of a block form a spanning tree
that starts at the zero vector.  By Cauchy and Schwarz, a row's score at an anchor differs
from that at its parent by at most the length of the edge times the norm of the row.  So
only rows whose bounds overlap the scores looked for are scored again.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.vectors import by_blocks, finite, matrix, meetings, one_per_id, width

POSITIVES, NEGATIVES = 5, 3
#: Percent of a positive's score that a hard negative has.
WINDOW = (50, 95)
ANCHOR_BLOCK, BLOCK = 512, 8192


def spanning_tree(anchors: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Anchor, parent and edge length, parents first; parent -1 is the zero vector."""
    squares = np.einsum("ij,ij->i", anchors, anchors)
    nearest, parent, left = squares.copy(), np.full(len(anchors), -1), np.ones(len(anchors), bool)
    for _ in anchors:
        new = int(np.argmin(np.where(left, nearest, np.inf)))
        left[new] = False
        yield new, int(parent[new]), float(np.sqrt(nearest[new]))
        distance = np.maximum(squares + squares[new] - 2 * (anchors @ anchors[new]), 0)
        closer = left & (distance < nearest)
        nearest[closer], parent[closer] = distance[closer], new


def bounded_scores(
    anchors: np.ndarray, rows: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Anchor, numbers of the rows that ``wanted(anchor, low, high)`` picks by their bounds, and their exact scores."""
    tree = list(spanning_tree(anchors))
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    inner = {parent for _, parent, _ in tree}
    # From the zero vector, bounds are as wide as they can be: those anchors are scored at once.
    first = [anchor for anchor, parent, _ in tree if parent < 0]
    exact = dict(zip(first, anchors[first] @ rows.T))
    bounds = {}
    for anchor, parent, edge in tree:
        if parent < 0:
            scores = exact.pop(anchor)
            low = high = scores
            picked = np.flatnonzero(wanted(anchor, low, high))
            scores = scores[picked]
        else:
            # The margin covers rounding.
            reach = edge * norms * (1 + 1e-9) + 1e-6
            low, high = bounds[parent][0] - reach, bounds[parent][1] + reach
            picked = np.flatnonzero(wanted(anchor, low, high))
            scores = (rows @ anchors[anchor])[picked] if len(picked) * 4 > len(rows) else rows[picked] @ anchors[anchor]
            low[picked] = high[picked] = scores
        if anchor in inner:
            bounds[anchor] = low, high
        yield anchor, picked, scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > 4 * k:
        enough = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return enough[np.lexsort((ids[enough], -scores[enough]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _at_least(low: np.ndarray, k: int) -> float:
    """The ``k``-th highest lower bound: what is certainly below it is not among the ``k`` best."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def _sides(batches: Iterator[pa.RecordBatch], dims: int):
    """Anchors and rows of each pair of blocks: ids, labels and vectors, and the anchors themselves."""
    for batch in batches:
        for sides in zip(batch.column(0), batch.column(1)):
            anchors, rows = (side.values for side in sides)
            yield anchors, *((s.field("vec_id").to_numpy(), s.field("label").to_numpy(), matrix(s.field("vector"), dims)) for s in (anchors, rows))


def _positives(dims: int, k: int):
    """The ``k`` best rows of a block with the anchor's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (anchor_ids, anchor_labels, anchors), (ids, labels, rows) in _sides(batches, dims):

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == anchor_labels[anchor]) & (ids != anchor_ids[anchor])
                return same & (high >= _at_least(low[same], k))

            for anchor, picked, scores in bounded_scores(anchors, rows, wanted):
                best = _best(scores, ids[picked], k)
                found = [np.full(len(best), anchor_ids[anchor]), ids[picked][best], scores[best]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor_id", "positive_id", "positive_score"])

    return run


def _negatives(dims: int, k: int, window: tuple[int, int]):
    """For each positive of an anchor, the ``k`` best rows of a block with another label and a score in its window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sides, (_, anchor_labels, anchors), (ids, labels, rows) in _sides(batches, dims):
            positives = sides.field("positives")
            starts, positive = positives.offsets.to_numpy() - positives.offsets[0].as_py(), positives.flatten()
            score = positive.field("positive_score").to_numpy()
            # Compared as whole products, so that a score at the very edge counts.
            least, most = window[0] * score, window[1] * score

            def wanted(anchor: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                other, needed = labels != anchor_labels[anchor], np.zeros(len(ids), bool)
                for p in range(starts[anchor], starts[anchor + 1]):
                    possible = other & (100 * high >= least[p]) & (100 * low <= most[p])
                    sure = possible & (100 * low >= least[p]) & (100 * high <= most[p])
                    needed |= possible & (high >= _at_least(low[sure], k))
                return needed

            for anchor, picked, scores in bounded_scores(anchors, rows, wanted):
                for p in range(starts[anchor], starts[anchor + 1]):
                    inside = np.flatnonzero((100 * scores >= least[p]) & (100 * scores <= most[p]))
                    best = inside[_best(scores[inside], ids[picked][inside], k)]
                    if len(best):
                        found = [np.full(len(best), p), ids[picked][best], scores[best]]
                        at = pa.array(found[0])
                        yield pa.RecordBatch.from_arrays(
                            [*(positive.field(c).take(at) for c in ("anchor_id", "positive_id", "positive_score")), *(pa.array(x) for x in found[1:])],
                            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                        )

    return run


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` of ``rows`` within ``window``.

    Both tables hold ``vec_id``, ``label`` and ``embedding``; other columns are not read.  Scores are
    inner products, exact for whole numbers while they stay below 2**53.  Positives are the highest
    scores with the anchor's label, itself left out.  Negatives have another label and between
    ``window[0]`` and ``window[1]`` percent of the positive's score.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; no row where nothing fits.  Rows with a null id, label or vector, or with a null
    or non-finite component, take no part.  A shorter vector counts as if followed by zeros, and
    of rows that repeat an id the least counts.
    """

    def usable(table: DataFrame) -> DataFrame:
        table = table.filter(finite("embedding") & F.col("label").isNotNull())
        return one_per_id(table.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))).checkpoint()

    rows, anchors = usable(rows), usable(anchors)
    dims = max(width(rows, "vector"), width(anchors, "vector"))
    blocks = by_blocks(rows, BLOCK, "rows").checkpoint()

    def met(anchors: DataFrame) -> DataFrame:
        """Each block of anchors beside each block of rows."""
        return meetings(by_blocks(anchors, ANCHOR_BLOCK, "anchors"), blocks, "rows_no").select("anchors", "rows")

    near = met(anchors).mapInArrow(_positives(dims, positives), "anchor_id bigint, positive_id bigint, positive_score double")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= positives).drop("rank")
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))
    found = met(anchors.join(near, "vec_id").checkpoint()).mapInArrow(
        _negatives(dims, negatives, window), "anchor_id bigint, positive_id bigint, positive_score double, negative_id bigint, negative_score double"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth vector by id, scored on components in whole 256ths.

    To have some wrong labels to find, every seventh row by id counts under the next label.
    """
    # Filtered first: whole numbers can't tell that a component was not finite.
    rows = spark.read.parquet(f"{root}/embeddings.parquet").filter(finite("embedding"))
    rows = rows.select(
        "vec_id",
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double")).alias("embedding"),
    )
    found = hard_negatives(rows, rows.filter("vec_id % 50 = 0"))
    return found.withColumns({c: F.col(c).cast("long") for c in ("positive_score", "negative_score")})
