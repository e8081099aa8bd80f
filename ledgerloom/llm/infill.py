"""Fill-in-the-middle texts: a document cut in three and put in another order.

A model trained on them learns to write what belongs between two given pieces.
Texts are cut between units, a unit being a run of ASCII letters or one other
character.  The work is a chain of Arrow array operations: each batch of texts
becomes lists of units, the units one flat array with the text they belong to and
their position there, and the pieces are joined from the units of each role.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, those left as they are; of 100 others, those that start with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20
#: Texts are cut in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 22
#: Ends a unit; this byte occurs in no UTF-8 text.
_END = b"\xff"
_CUT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def _runs(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < batch.num_rows:
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + RUN_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def split_units(texts: pa.Array) -> pa.Array:
    """The units of each text as a list of byte strings, followed by an empty one."""
    marked = pc.replace_substring_regex(texts, pattern="[A-Za-z]+|[^A-Za-z]", replacement=b"\\0" + _END)
    return pc.split_pattern(marked.cast(pa.large_binary()), pattern=_END)


def _pieces(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of units of each text, and its prefix, middle and suffix."""
    units = split_units(texts)
    parents, values = pc.list_parent_indices(units), pc.list_flatten(units)
    lengths = pc.list_value_length(units).to_numpy()
    n = lengths.astype(np.int64) - 1
    cuts = np.sort(np.stack([draw % (n + 1) for draw in draws]), axis=0)
    starts = pa.array(np.cumsum(lengths, dtype=np.int64) - lengths)
    ordinal = pc.subtract(pa.array(np.arange(len(values))), pc.take(starts, parents))
    role = pc.add(*(pc.greater_equal(ordinal, pc.take(pa.array(cut), parents)).cast(pa.int8()) for cut in cuts))
    pieces = []
    for number, size in enumerate((cuts[0], cuts[1] - cuts[0], lengths - cuts[1])):
        offsets = pa.array(np.concatenate([[0], np.cumsum(size)]), pa.int32())
        chosen = pa.ListArray.from_arrays(offsets, values.filter(pc.equal(role, number)))
        pieces.append(pc.binary_join(chosen, pa.scalar(b"", pa.large_binary())).cast(pa.large_string()))
    return n, pieces


def _rearrange(plain: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _runs(batch, "text"):
                texts = pc.fill_null(part["text"], "").cast(pa.large_string())
                draws = [part[f"h{i}"].to_numpy() for i in range(1, 5)]
                n, (prefix, middle, suffix) = _pieces(texts, draws[:2])
                marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
                whole = pc.or_(pc.or_(marked, pa.array(n == 0)), pa.array(draws[2] % 100 >= 100 - plain))
                spm = pa.array(draws[3] % 100 < suffix_first)
                p, s, m, nothing = (pa.scalar(x, pa.large_string()) for x in (PREFIX, SUFFIX, MIDDLE, ""))
                moved = pc.if_else(
                    spm,
                    pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, nothing),
                    pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, nothing),
                )
                lengths = (pc.if_else(whole, None, pc.utf8_length(piece)).cast(pa.int64()) for piece in (prefix, middle))
                form = pc.if_else(whole, "plain", pc.if_else(spm, "spm", "psm"))
                output = pc.if_else(whole, texts, moved).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(n), form, *lengths, output], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
                )

    return run


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: ``doc_id``, ``n`` units, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``,
    the text as it is.  Null texts count as empty; empty texts, and those that already
    hold a marker, are plain.  Both cuts come from a hash of ``seed`` and ``doc_id``, so
    reruns agree and rows that repeat an id are cut by the same draws.  Other columns are
    not read.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    return docs.select("doc_id", "text", *draws).mapInArrow(_rearrange(plain, suffix_first), _CUT)


def restored(output: Column, form: Column) -> Column:
    """The original text, put together from an ``output`` and its ``form``."""

    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, right, 1), left, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """For each document: units, form and piece lengths, and digests of the output and of the text restored from it."""
    moved = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    original = restored(F.col("output"), F.col("form"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(original, 256).alias("restored_sha256"),
    )
