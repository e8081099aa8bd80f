"""Mixing sources to target weights.

Every document gets a random key, a hash of its id and text.  Within a source,
documents are sorted by that key and taken until the source's budget of words is
spent; budgets above the source's size repeat it in epochs.  Positions come from
prefix sums in two levels: the key space of each source is cut into about as many
ranges as the root of the number of documents, sums per range are added up first,
then the documents within each range.  So no task holds a whole source.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Most times a document may be repeated.
MAX_EPOCHS = 3


def word_count(text: str):
    """Number of maximal runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Target words of each source, from one row per ``source`` with its ``source_size``.

    By code point, null last, sources weigh 1, 2, 3 and so on, repeating.  They
    share the sum of all sizes by weight; no target exceeds ``max_epochs`` times its
    source, and what that leaves goes to the others by weight.  One level of words
    per weight therefore serves all sources below their limit: it is found by going
    through the sources in the order in which they reach their limits.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    ranked = sizes.withColumn("weight", ((F.row_number().over(by_name) - 1) % 3 + 1).cast("double"))
    ranked = ranked.withColumn("limit", max_epochs * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = ranked.withColumn("level", (
        (F.sum(F.col("source_size").cast("double")).over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ))
    # The level is the one computed at the first source that stays below its limit.
    free = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select("source", "source_size", "target")


def mix_sources(docs: DataFrame, seed: int = 0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of each document.

    The words taken of a source add up to its target, rounded: the document at the
    cut counts in part.  Null and empty texts have size 0 and are not
    taken; repeated rows count each; a null source is a source of its own.  Other
    columns pass through, but for those of the names added here.  The same rows and seed give the same mix.
    """
    sized = docs.drop("size", "source_size", "target", "taken").withColumns({
        "size": word_count("text"),
        "__key": F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")),
        "__source": F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")),
    })
    narrow = sized.select("__source", "source", "size", "__key")
    totals = narrow.groupBy("__source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"), F.count("*").alias("n")).checkpoint()
    rows = totals.agg(F.sum("n")).first()[0] or 0
    ranges = max(1, math.isqrt(rows))
    cell = F.floor((F.col("__key").cast("double") / 2.0**64 + 0.5) * ranges)
    targets = source_targets(totals.select("source", "source_size"), max_epochs)
    targets = targets.select(F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name")).alias("__source"), "source_size", "target")
    cells = narrow.withColumn("__cell", cell).groupBy("__source", "__cell").agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("__source").orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("__base", F.coalesce(F.sum("sum").over(earlier), F.lit(0))).drop("sum").join(targets, "__source")
    within = Window.partitionBy("__source", "__cell").orderBy("__key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumn("__cell", cell)
        .withColumn("__before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(cells, ["__source", "__cell"])
    )
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("__base") - F.col("__before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.withColumn("taken", taken.cast("long")).drop("__key", "__source", "__cell", "__base", "__before")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: one row per document and ``epoch`` (from 1), each with its whole ``text``.

    The document at a source's cut is taken or left as a whole, whichever brings the source nearer
    to its target, and ``taken`` says so; documents of which nothing is taken are left out.
    """
    mixed = mix_sources(docs, seed).filter("taken > 0")
    copies = mixed.withColumn("epoch", F.expr("(2 * taken + size) div (2 * size)")).filter("epoch > 0")
    return copies.withColumn("taken", F.col("epoch") * F.col("size")).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), "epoch")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its size, its source's size and target, and the words the mix takes of it."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
