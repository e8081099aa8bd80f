"""Line dedup: drop lines that several documents share, keeping each line's first home.

Lines are exploded to narrow hash rows, counted by distinct documents, and the
texts are put together again from the lines that stay, by position.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_LENGTH, MIN_DOCUMENTS = 10, 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"


def _key(line: Column) -> Column:
    """The line without white space at its ends, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _LOWER)


def _hash(key: Column) -> Column:
    """128 bits: two hashes with different seeds."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Hashes of line keys found in at least ``min_documents`` documents, with the smallest ``doc_id`` that has them.

    Ties by repeated ids count once: two rows of one ``doc_id`` are one document.
    """
    lines = docs.select("doc_id", F.explode(F.split("text", "\n", -1)).alias("line")).select("doc_id", _key(F.col("line")).alias("key"))
    found = lines.filter(F.char_length("key") >= min_length).select("doc_id", _hash(F.col("key")).alias("hash"))
    if min_documents == 2:
        repeated = F.min("doc_id") < F.max("doc_id")
        return found.groupBy("hash").agg(F.min("doc_id").alias("home"), repeated.alias("shared")).filter("shared").drop("shared")
    per_document = found.distinct().groupBy("hash").agg(F.min("doc_id").alias("home"), F.count("doc_id").alias("n"))
    return per_document.filter(F.col("n") >= min_documents).drop("n")


def drop_shared_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A shared line stays in the document of smallest id that holds it, in every
    place it has there.  A null or empty text is one empty line and becomes an
    empty text.  Rows with a null id keep all their lines.  Other columns pass through.
    """
    shared = shared_lines(docs, min_length, min_documents)
    # Hashed and split once for each document, below what works on single lines; the hash tells rows apart that repeat an id.
    split = docs.withColumns({"__lines": F.split(F.coalesce("text", F.lit("")), "\n", -1), "__key": F.xxhash64("text"), "text": F.lit(None)})
    lines = split.select("doc_id", F.col("__key").alias("text"), F.posexplode("__lines").alias("at", "line"))
    keys = lines.select("doc_id", "text", "at", _key(F.col("line")).alias("key")).filter(F.char_length("key") >= min_length)
    drops = (
        keys.select("doc_id", "text", "at", _hash(F.col("key")).alias("hash")).join(shared, "hash").filter(F.col("doc_id") > F.col("home"))
        .groupBy(F.col("doc_id").alias("__id"), F.col("text").alias("__text")).agg(F.collect_set("at").alias("__drops"))
    )
    joined = split.join(drops, (F.col("doc_id") == F.col("__id")) & (F.col("__key") == F.col("__text")), "left")
    # By position, in one pass: documents may have millions of lines.
    stay = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__drops")
    kept = F.when(F.col("__drops").isNull(), F.col("__lines")).otherwise(F.transform(stay, lambda at: F.get("__lines", at)))
    return (
        joined.withColumn("__kept", kept)
        .withColumns({"text": F.array_join("__kept", "\n"), "n_lines": F.size("__lines").cast("long"),
                      "n_dropped": (F.size("__lines") - F.size("__kept")).cast("long")})
        .drop("__key", "__id", "__text", "__drops", "__lines", "__kept")
    )


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """For each document: its lines, those dropped as shared, and a digest of what is left."""
    kept = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
