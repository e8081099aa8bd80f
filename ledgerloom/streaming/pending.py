"""Stream rows that arrive before their workbook is listed.

They wait in a table with one folder per micro-batch: each batch takes what the one
before it left waiting, and leaves what is still not listed.  A batch replayed after a
restart so starts from the same rows again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.sinks import append_batch, read_table
from ledgerloom.sources.tables import bounded_broadcast
from ledgerloom.sources.workbooks import is_workbook


def waiting_rows(batch: DataFrame, batch_id: int, pending: str) -> DataFrame:
    """Rows that the batch before ``batch_id`` left in ``pending``, in the columns of ``batch``."""
    return read_table(batch.sparkSession, f"{pending}/batch_id={batch_id - 1}", batch.schema)


def keep_waiting(rows: DataFrame, workbooks: DataFrame, batch_id: int, pending: str) -> None:
    """Leave the ``rows`` without a workbook in the listing for the next batch.

    Files that are no workbooks will never be listed; their rows are not kept.
    """
    listed = bounded_broadcast(workbooks.select("file_path"), bound_by=workbooks)
    possible = rows.filter(is_workbook(F.substring_index("file_path", "/", -1)))
    append_batch(possible.join(listed, "file_path", "left_anti").select(rows.columns), pending, batch_id)
