"""Writers of the job tables: whole-table replacement and per-period replacement.

Tables are Parquet folders.  A table replaced whole has two folders that take turns, so
readers keep the old rows until all new ones are written.  Closed-tier tables are partitioned by ``period``
so a month can be replaced without touching the others, and a re-run of a
job replaces the same partitions instead of appending twice.
"""

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException
from pyspark.util import inheritable_thread_target

from ledgerloom.functions.dates import as_date


# Independent table writes submitted at once; Spark's scheduler runs their
# jobs side by side, so one table's last tasks overlap the next table's work.
CONCURRENT_WRITES = 4


def run_all(spark: SparkSession, steps) -> list:
    """Run independent write steps concurrently; results in the order given.

    The first failure is raised after the other steps have finished, and each
    step replaces whole tables or periods, so a rerun repairs a partial run.
    """
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [f.result() for f in futures]


def overwrite_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` over the plain Parquet folder at ``path``, for readers outside the jobs.

    Spark empties the folder first, so ``df`` should be a settled result that only needs copying.
    """
    df.write.mode("overwrite").parquet(path)


def publish_folder(df: DataFrame, path: str) -> None:
    """Replace the plain Parquet folder at ``path``, for readers outside the jobs, by ``df``.

    All rows are first written to a new folder beside it, so readers keep the old ones until the
    new files only need moving.  The mark of a folder written in full moves last.
    """
    spark, (parent, _, name) = df.sparkSession, path.rstrip("/").rpartition("/")
    staged = f"{parent}/_{name}-{uuid.uuid4().hex[:12]}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = hadoop_path(staged)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    try:
        df.write.parquet(staged)
        # Spark empties the old folder; until the files have moved it is not marked as complete.
        empty = spark.read.parquet(staged).limit(0)
        empty.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
        files = [status.getPath() for status in store.listStatus(folder)]
        for file in sorted(files, key=lambda f: f.getName() == "_SUCCESS"):
            if not store.rename(file, hadoop_path(f"{path}/{file.getName()}")):
                raise OSError(f"cannot move {file} to {path}")
    finally:
        store.delete(folder, True)


SLOTS = ("a", "b")


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder below ``path`` that holds the table as last written in full; None if there is none.

    Spark marks a folder with ``_SUCCESS`` once all of its files are in place, and removes
    the mark before it writes there again.
    """
    written = {}
    for slot in SLOTS:
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{slot}/_SUCCESS")
        store = mark.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(mark):
            written[f"{path}/{slot}"] = store.getFileStatus(mark).getModificationTime()
    return max(written, key=written.get, default=None)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``; until that has ended well, readers get the old rows."""
    current = current_folder(df.sparkSession, path)
    free = next(f"{path}/{slot}" for slot in SLOTS if f"{path}/{slot}" != current)
    df.write.mode("overwrite").parquet(free)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as :func:`replace_table` last left it."""
    return spark.read.parquet(current_folder(spark, path) or path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job table back; a table never written reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _stored_periods(spark: SparkSession, path: str, periods, schema: StructType) -> set:
    """Which of ``periods`` hold rows in the table (partition pruning reads only those)."""
    if not periods:
        return set()
    stored = read_table(spark, path, schema).filter(F.col("period").isin(list(periods)))
    return {r[0] for r in stored.select("period").distinct().collect()}


def replace_periods(df: DataFrame, path: str, periods) -> None:
    """Replace the listed periods of the partitioned table at ``path`` with ``df``.

    Periods with new rows are replaced by one dynamic partition overwrite;
    listed periods without new rows are emptied, so a month that lost its
    workbooks does not keep stale rows.  Rows of unlisted periods in ``df``
    are not written.
    """
    spark = df.sparkSession
    wanted = sorted({as_date(p) for p in periods})
    if not wanted:
        return
    # Each month's rows are brought together in as many tasks as their size needs, so
    # months get few files; the write itself gathers which months have rows.  One set of
    # months costs a row the same however many there are, unlike a counter for each.
    df = df.filter(F.col("period").isin(wanted)).hint("rebalance", "period")
    rows = Observation()
    (
        df.observe(rows, F.collect_set(F.col("period").cast("date")).alias("periods"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(path)
    )
    present = set(rows.get.get("periods") or ())
    stale = _stored_periods(spark, path, sorted(set(wanted) - present), df.schema)
    for p in sorted(stale):
        empty = df.limit(0).drop("period")
        empty.write.mode("overwrite").parquet(f"{path}/period={p.isoformat()}")


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append one micro-batch to the table at ``path``, exactly once.

    The batch lands in its own ``batch_id=<n>`` folder, written in overwrite
    mode, so a batch replayed after a restart replaces itself instead of
    being appended twice.
    """
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
