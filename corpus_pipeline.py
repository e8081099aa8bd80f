"""Corpus pipeline: from raw documents to a weighted training mix.

Each stage works on what the one before it kept, which is written as Parquet and
read again, so a lost executor costs a task and not the whole run.

Stages work on the columns of documents.  Any others, whatever their names, stay with
their rows unchanged.  Rows that repeat a document are judged each.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.decontaminate import without_contaminated
from ledgerloom.llm.language import fit_language_model, held_out, identify
from ledgerloom.llm.lines import drop_shared_lines
from ledgerloom.llm.mixture import mixed_documents
from ledgerloom.llm.neardup import without_near_duplicates
from ledgerloom.session import fresh_folder


DOCUMENT = ["doc_id", "text", "lang", "source", "n_chars"]

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_other_columns(stage: Stage) -> Stage:
    """``stage`` with all columns but those of documents packed into one, so that none clashes with what it computes.

    Of a column that the stage adds and one that came with the documents under the same name, the latter stays.
    """

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, sf_dir)
        known = [c for c in docs.columns if c in DOCUMENT]
        done = stage(spark, docs.select(*known, F.struct(*(F.col(f"`{c}`") for c in others)).alias("other_columns")), sf_dir)
        taken = {c.lower() for c in [*docs.columns, "other_columns"]}
        own = [F.col(c) if c in DOCUMENT else F.col("other_columns")[c].alias(c) for c in docs.columns]
        return done.select(*own, *(c for c in done.columns if c.lower() not in taken))

    return run


@beside_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; ``und`` (null, or no letter in the text) goes."""
    model = fit_language_model(docs.filter(~held_out()))
    return identify(docs, model).filter("lang_pred != 'und'").select(docs.columns)


@beside_other_columns
def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that another document already has, and documents of which nothing is left, null and blank texts among them."""
    return drop_shared_lines(docs).filter(r"text RLIKE '[^\\s]'").withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


@beside_other_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that of the smallest id; null texts count as empty."""
    return without_near_duplicates(docs)


@beside_other_columns
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark passages; null texts repeat none."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


@beside_other_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents of each source up to its target, in epochs where the source is short.

    Adds ``size``, ``source_size``, ``target``, ``taken`` and ``epoch``.  Texts without words are not taken; a null source is a source of its own.
    """
    return mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


STAGES = [
    ("language", identify_language),
    ("lines", dedup_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the training mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
