"""Continuous ledger ingestion: decoded ledger sheet rows in, cleaned ledger rows out.

Each micro-batch is cleaned with the same operators as the batch job (a row's
result depends only on the row and its workbook), then written to a folder
named after the batch id.  A batch replayed after a restart overwrites its
own folder, so the table neither loses nor repeats rows; progress lives in
the stream's checkpoint.  Rows whose workbook is not listed yet are tried again
in every later batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.operators.ledger import LEDGER_COLUMNS, ledger_errors_from_typed, ledger_from_typed, typed_ledger_rows
from ledgerloom.session import fresh_folder
from ledgerloom.sources.sinks import append_batch
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks
from ledgerloom.streaming.pending import keep_waiting, waiting_rows


def start_ledger_ingest(
    rows: DataFrame, workbooks: DataFrame | Callable[[], DataFrame], table: str, errors: str, checkpoint: str, available_now: bool = True,
    pending: str | None = None,
) -> StreamingQuery:
    """Start the ingestion of a streaming DataFrame of ledger sheet rows.

    ``workbooks`` is the workbook listing, or a function that reads it; the function is
    called for every micro-batch, so workbooks listed after the start are loaded too.
    Cleaned rows go to ``table``, rejected rows to ``errors`` and rows that wait for their
    workbook to ``pending`` (next to ``table``, unless given), one sub-folder per micro-batch.
    """
    pending = pending or f"{table}_pending"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        listed = workbooks() if callable(workbooks) else workbooks
        batch = batch.unionByName(waiting_rows(batch, batch_id, pending))
        keep_waiting(batch, listed, batch_id, pending)
        typed = typed_ledger_rows(batch, listed).persist()
        append_batch(ledger_from_typed(typed), table, batch_id)
        append_batch(ledger_errors_from_typed(typed), errors, batch_id)
        typed.unpersist()

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ledger_rows_stream(spark: SparkSession, root: str, files_per_batch: int = 1000) -> DataFrame:
    """The ledger sheet rows under ``root``, one file or a folder of files, read as a file stream."""
    schema = spark.read.parquet(f"{root}/ledger_rows.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{root}/ledger_rows.parque[t]")  # as a pattern, it may name a single file
    )


def stream_ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingestion over all ledger rows under ``root``; the cleaned table read back."""
    out = fresh_folder(spark, "ledger_stream")
    query = start_ledger_ingest(
        ledger_rows_stream(spark, root),
        lambda: discover_workbooks(Inputs(spark, root).workbook_files),
        f"{out}/ledger",
        f"{out}/load_errors",
        f"{out}/_checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/ledger").select(*LEDGER_COLUMNS)
