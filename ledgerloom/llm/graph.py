"""Connected components: of a large graph by star contraction, and of a small one within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node in reach) of every node of ``edges`` (``a``, ``b``).

    Each pass hangs a node's neighbours below the smallest of them, until all
    components are stars.  Sums are combined before the shuffles and joins are on
    single nodes, so a node with very many edges is split by adaptive execution.
    Each pass is checkpointed; the number of passes grows with the logarithm of the
    longest path.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("a"), F.col("m").alias("b"))
        edges = small.union(least.select("u", "m")).filter("a != b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def least_in_reach(a: np.ndarray, b: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each node, the smallest of ``ids`` in reach over the edges ``a`` - ``b``."""
    order = np.argsort(ids, kind="stable")
    place = np.argsort(order)
    a, b, root = place[a], place[b], np.arange(len(ids))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
    while (root != root[root]).any():
        root = root[root]
    return ids[order][root][place]
