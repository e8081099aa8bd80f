"""Near-duplicate documents by weighted MinHash over word shingles.

A text counts as the multiset of its runs of five words.  Its signature follows
BagMinHash: every shingle runs Poisson processes over its count, cut into ranges
that double in width, and each arrival falls on a random component of the
signature, which keeps the earliest.  Two signatures agree in a component with a
probability equal to the weighted Jaccard similarity.  Components are joined into
bands; texts that share a band are candidates, and the exact overlap of their
multisets decides.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm import bitmap
from ledgerloom.llm.bytescan import gram_hashes, lists, mix, row_hashes, span_hashes, text_slices, words
from ledgerloom.llm.graph import components, least_in_reach
from ledgerloom.session import fresh_folder

SHINGLE, SIMILARITY = 5, 0.8
#: A pair at the similarity limit shares no band with a probability of (1 - 0.8**7)**32, about 0.0005.
BANDS, ROWS = 32, 7
#: Bytes of shingles that are gathered to be compared.
GATHERED = 1 << 23
#: Texts of each group that are compared with all others of it in one round.
PIVOTS = 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def bag_minhash(row: np.ndarray, item: np.ndarray, count: np.ndarray, rows: int, size: int) -> np.ndarray:
    """Signatures (``rows`` x ``size``) of weighted sets given as (row, item hash, whole weight).

    The weight range (0, 1] and then each (2**j, 2**(j+1)] has a process of its own,
    with a rate of its width.  Arrivals above the weight are thinned out, so an item
    costs the logarithm of its weight.  A process stops once it is later than all of
    its row's components.  Rows without items stay infinite.
    """
    parts, low = [(row, mix(item), np.zeros(len(row)), count)], 1
    while len(more := np.flatnonzero(count > low)):
        parts.append((row[more], mix(item[more] + np.uint64(low * int(_STEP) % 2**64)), np.full(len(more), float(low)), count[more]))
        low *= 2
    row, seed, base, weight = map(np.concatenate, zip(*parts))
    time, drawn = np.zeros(len(row)), np.uint64(0)
    first = np.full(rows * size, np.inf)
    while len(row):
        draws = int(np.clip(16384 // len(row), 1, 64))
        steps = (drawn + np.arange(1, draws + 1, dtype=np.uint64)) * _STEP
        drawn += np.uint64(draws)
        random = mix(seed[:, None] + steps)
        gaps = -np.log(((random >> np.uint64(24)).astype(np.float64) + 0.5) * 2.0**-40) / np.maximum(base, 1)[:, None]
        arrival = time[:, None] + np.cumsum(gaps, axis=1)
        component = ((random & np.uint64(0xFFFFFF)) * np.uint64(size) >> np.uint64(24)).astype(np.int64) + (row * size)[:, None]
        if base.any():
            level = base[:, None] * (1 + (mix(random) >> np.uint64(11)).astype(np.float64) * 2.0**-53)
            inside = (base == 0)[:, None] | (np.floor(level) + 1 <= weight[:, None])
            np.minimum.at(first, component[inside], arrival[inside])
        else:
            np.minimum.at(first, component.ravel(), arrival.ravel())
        time = arrival[:, -1]
        going = time < first.reshape(rows, size).max(axis=1)[row]
        row, seed, base, weight, time = row[going], seed[going], base[going], weight[going], time[going]
    return first.reshape(rows, size).astype(np.float32)


def _shingles(h: np.ndarray, row: np.ndarray, count: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``size`` words; a text of fewer words is one run."""
    grams = gram_hashes(h, size)
    start = np.flatnonzero(row[: len(grams)] == row[size - 1 :][: len(grams)])
    short = np.flatnonzero((count > 0) & (count < size))
    whole = row_hashes(h, np.concatenate([[0], np.cumsum(count)]))[short]
    return np.concatenate([row[start], short]), np.concatenate([grams[start], whole])


_SIGNED = "k1 bigint, k2 bigint, bands array<bigint>, shingles binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """To the columns after the text: a key equal for equal word sequences, band hashes, and the text's multiset as sorted 32-bit hashes."""
    salt = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(0)):
            rows = len(offsets) - 1
            found = words(data, offsets)
            n_words = np.bincount(found.row, minlength=rows)
            bounds = np.concatenate([[0], np.cumsum(n_words)])
            # Texts without words are equal only byte by byte.
            raw = span_hashes(data, offsets[:-1], offsets[1:], fold=False)
            keys = np.where(n_words > 0, [row_hashes(found.hash, bounds, s) for s in (3, 7)], [raw, mix(raw)])
            row, item = _shingles(found.hash, found.row, n_words, SHINGLE)
            order = np.lexsort((item, row))
            row, item = row[order], item[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(row)))
            signature = bag_minhash(row[at], item[at], count, rows, BANDS * ROWS)
            values = signature.view(np.uint32).astype(np.uint64).reshape(rows, BANDS, ROWS)
            bands = mix((mix(values) * salt).sum(axis=2, dtype=np.uint64) + salt[:, 0])[n_words > 0]
            # The n-th copy of a shingle is an element of its own: multisets become sets.
            copy = np.arange(len(row)) - np.repeat(at, count)
            element = (mix(item + copy.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32)
            element = element[np.lexsort((element, row))]
            sizes = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.slice(first, rows) for c in batch.columns[1:]),
                    *(pa.array(k.view(np.int64)) for k in keys),
                    lists(pa.array(bands.ravel().view(np.int64)), np.where(n_words > 0, BANDS, 0)),
                    pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(sizes), pa.py_buffer(element)]),
                ],
                [*batch.schema.names[1:], "k1", "k2", "bands", "shingles"],
            )


def _similar(limit: float):
    """Pairs whose multisets overlap by ``limit`` or more (weighted Jaccard)."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                if min(len(x), len(y)) >= limit * max(len(x), len(y)):
                    both = np.sort(np.concatenate([x, y]), kind="stable")
                    shared = int((both[1:] == both[:-1]).sum())
                    keep[i] = shared >= limit * (len(both) - shared) - 1e-9
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))

    return check


def _among(known: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bitmap.passes(known, batch.column(0).to_numpy())))

    return run


def _elements(multisets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a column of multisets, and how many each row has."""
    ((_, data, offsets),) = text_slices(multisets, 1 << 62)
    return data.view(np.uint32), np.diff(offsets) // 4


def joined_classes(members: pa.StructArray, pivots: pa.StructArray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges between classes that a similar pair of a member and a pivot joins: at most one for each class.

    The members' elements are sorted once, so that a pivot's overlap with all of them takes
    one look-up.
    """
    element, sizes = _elements(members.field("shingles"))
    order = np.argsort(element, kind="stable")
    owner = np.repeat(np.arange(len(sizes)), sizes)[order]
    known, start, count = np.unique(element[order], return_index=True, return_counts=True)
    of_member, of_pivot = (side.field("component").to_numpy() for side in (members, pivots))
    element, pivot_sizes = _elements(pivots.field("shingles"))
    links = [], []
    for i, (end, size) in enumerate(zip(np.cumsum(pivot_sizes), pivot_sizes)):
        wanted = element[end - size : end]
        at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        at = at[known[at] == wanted]
        found = count[at]
        place = np.arange(found.sum()) + np.repeat(start[at] - np.cumsum(found) + found, found)
        shared = np.bincount(owner[place], minlength=len(sizes))
        near = np.flatnonzero((shared >= limit * (sizes + size - shared) - 1e-9) & (of_member != of_pivot[i]))
        links[0].append(of_member[near])
        links[1].append(np.full(len(near), of_pivot[i]))
    a, b = map(np.concatenate, links)
    classes = np.unique(np.concatenate([a, b]))
    roots = least_in_reach(np.searchsorted(classes, a), np.searchsorted(classes, b), classes)
    return classes[classes != roots], roots[classes != roots]


def _meet(limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, pivots in zip(*batch.columns):
                edges = joined_classes(members.values, pivots.values, limit)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in edges], ["a", "b"])

    return run


def _links(signed: DataFrame, nodes: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Classes (``node``, ``component``) of the texts ``nodes``, linked where candidates are similar enough.

    First every text is compared with the hub of each of its bands: the text that shares
    the most bands with others.  Edited copies of one original are more like the least
    edited of them than like each other, so hubs join most of a large group with few
    comparisons.  Where a group still holds several classes, its least central members
    are compared with those of other classes and then leave it, round by round, until every pair of a group is compared or in one class.  No link that could
    join two classes is missed.  For that, a group's texts are gathered in blocks of bounded
    size; no text is copied for each pair.
    """
    spark = signed.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = signed.join(nodes, F.col("row") == F.col("node"), "left_semi").select(F.explode("bands").alias("band"), F.col("row").alias("node"))
    groups = members.groupBy("band").agg(F.count("*").alias("others")).filter("others > 1")
    members = stored(members.join(groups, "band"), "members")
    central = members.groupBy("node").agg(F.sum("others").alias("central"))
    members = stored(members.select("band", "node").join(central, "node"), "central")
    hubs = members.groupBy("band").agg(F.max(F.struct("central", "node")).getField("node").alias("hub"))
    members = members.join(hubs, "band").filter("node != hub")
    pairs = stored(members.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct(), "pairs")
    # Only texts with a candidate are moved to be compared.
    known = bitmap.build(pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "row")
    texts = signed.select("row", "shingles").mapInArrow(_among(known), "node bigint, shingles binary")
    texts = stored(texts.withColumn("size", F.octet_length("shingles")), "compared")
    one = texts.select("node", "shingles")
    sides = pairs.join(one.toDF("a", "x"), "a").join(one.toDF("b", "y"), "b").select("a", "b", "x", "y")
    found = components(sides.mapInArrow(_similar(similarity), "a bigint, b bigint")).checkpoint()

    def gathered(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """The texts of each band in parts of about ``GATHERED`` bytes, and the number of parts."""
        parts = rows.groupBy("band").agg(F.ceil(F.sum("size") / GATHERED).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")
        rows = rows.join(parts, "band").select("band", part, "node", "component").join(one, "node")
        return rows.groupBy("band", "part").agg(F.collect_list(F.struct("component", "shingles")).alias(name)), parts

    members = members.select("band", "node", "central")
    while True:
        classed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        open_groups = classed.groupBy("band").agg((F.min("component") != F.max("component")).alias("open")).filter("open").select("band")
        classed = classed.join(open_groups, "band").join(texts.select("node", "size"), "node").checkpoint()
        if classed.isEmpty():
            return found
        rank = F.row_number().over(Window.partitionBy("band").orderBy("central", "node"))
        pivots = classed.withColumn("rank", rank).filter(F.col("rank") <= PIVOTS).drop("rank").checkpoint()
        others, parts = gathered(classed, "members")
        asked = gathered(pivots, "pivots")[0].drop("part").join(parts, "band").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        links = others.join(asked, ["band", "part"]).select("members", "pivots").mapInArrow(_meet(similarity), "a bigint, b bigint")
        found = components(found.toDF("a", "b").union(links)).checkpoint()
        members = classed.drop("component", "size").join(pivots.select("band", "node"), ["band", "node"], "left_anti")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all, unless given) with ``class_id`` and ``first``.

    ``class_id`` is the smallest ``doc_id`` of the document's class, and ``first`` marks one
    document of each class, which has that id (null ids come last).  Documents are in one
    class if a chain of pairs with a weighted Jaccard similarity of at least ``similarity``
    joins them.  Equal word sequences (A-Z lower-cased) are one text, so copies are
    compared once.  Texts of fewer than five words equal only themselves; texts without
    words must be equal byte by byte, null counting as empty.
    """
    spark, keep = docs.sparkSession, docs.columns if keep is None else keep
    folder = fresh_folder(spark, "near-duplicates")
    # Prefixed, so that no column of the documents clashes; written once, so that row numbers hold.
    passed = docs.select(F.col("text").alias("t"), F.monotonically_increasing_id().alias("row"), F.col("doc_id").alias("id"), *(F.col(c).alias(f"c_{c}") for c in keep))
    schema = StructType([*passed.schema.fields[1:], *StructType.fromDDL(_SIGNED).fields])
    passed.mapInArrow(_sign, schema).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    nodes = signed.groupBy("k1", "k2").agg(F.min("row").alias("node")).checkpoint()
    classes = _links(signed, nodes.select("node"), similarity, folder)
    nodes = nodes.join(classes, "node", "left").select("k1", "k2", F.coalesce("component", "node").alias("component"))
    labelled = signed.select("row", "id", "k1", "k2").join(nodes, ["k1", "k2"]).select("row", "id", "component").checkpoint()
    best = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("best")
    classed = labelled.join(labelled.groupBy("component").agg(best), "component").select("row", F.col("best.id").alias("class_id"), (F.col("row") == F.col("best.row")).alias("first"))
    return signed.select("row", *(f"c_{c}" for c in keep)).join(classed, "row").select(*(F.col(f"c_{c}").alias(c) for c in keep), "class_id", "first")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest ``doc_id``."""
    return near_duplicates(docs).filter("first").drop("class_id", "first")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """For each document: the smallest ``doc_id`` among its near duplicates, itself included."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicates(docs, keep=["doc_id"]).select("doc_id", "class_id")
