"""Zero-profit alerts raised while daily report rows of the current period arrive.

Rows are keyed by workbook.  A small state per workbook keeps the marker rows
seen so far and the profit rows with their cell on the cutoff day; every
batch that touches a workbook re-evaluates its alert and emits the status.
A status that turns false withdraws an earlier alert.  Statuses are written
per batch id, so a replayed batch overwrites itself, and the state store in
the checkpoint carries the workbook states across restarts.  Only changes
are written: each alert once per workbook, and a withdrawal only for an
alert that was raised.  The workbook listing is looked up last, so reports may
arrive before their workbook is listed; their statuses wait until it is.
"""

import datetime as _dt
import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ledgerloom.constants import BAD_DEBT_MARKER, CASH_MARKER, DEFAULT_AS_OF, PROFIT_MARKER
from ledgerloom.functions.dates import as_date, parse_day_header, period_of_folder
from ledgerloom.functions.text import numeric_text
from ledgerloom.operators.report import cut_cells
from ledgerloom.session import fresh_folder, ship_package
from ledgerloom.sources.sinks import append_batch
from ledgerloom.sources.tables import Inputs, bounded_broadcast
from ledgerloom.sources.workbooks import discover_workbooks
from ledgerloom.streaming.pending import keep_waiting, waiting_rows

STATUS_SCHEMA = "file_path string, entity string, period date, day date, alert boolean"
CHANGE_SCHEMA = "file_path string, day date, alert boolean"
STATE_SCHEMA = "cash_row int, bad_row int, profits string, alerted boolean"


def marker_cells(rows: DataFrame, day: _dt.date) -> DataFrame:
    """Report rows in the folders of the cutoff day's month reduced to what an alert needs.

    Only marker items survive; each keeps whether its row has a cell for the
    cutoff day (after the cutoff trim) and that cell's amount.
    """
    folder = F.element_at(F.split("file_path", "/"), -2)
    marked = rows.filter(F.col("item").isin(PROFIT_MARKER, CASH_MARKER, BAD_DEBT_MARKER) & (period_of_folder(folder) == F.lit(day.replace(day=1))))
    cells = F.filter(cut_cells(F.col("cells"), day), lambda c: parse_day_header(c["header"]) == F.lit(day))
    first = F.get(F.array_sort(cells), 0)
    return marked.select(
        "file_path", "row_no", "item",
        first.isNotNull().alias("has_day"),
        numeric_text(first["value"]).cast("double").alias("amount"),
    )


def _alert_of(cash_row, bad_row, profits) -> bool:
    if cash_row is None or bad_row is None:
        return False
    kept = [p for p in profits if not (cash_row < p[0] < bad_row)]
    if not kept:
        return False
    first = min(kept, key=lambda p: (p[0], not p[1]))
    return bool(first[1]) and first[2] is not None and first[2] == 0


def update_status(day: _dt.date):
    """The per-workbook state function for ``applyInPandasWithState``."""

    def step(key, batches, state):
        if state.exists:
            cash_row, bad_row, profits, alerted = state.get
            profits = [tuple(p) for p in json.loads(profits)]
        else:
            cash_row = bad_row = None
            profits, alerted = [], False
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                r = int(row.row_no)
                if row.item == CASH_MARKER:
                    cash_row = r if cash_row is None else min(cash_row, r)
                elif row.item == BAD_DEBT_MARKER:
                    bad_row = r if bad_row is None else min(bad_row, r)
                else:
                    amount = None if pd.isna(row.amount) else float(row.amount)
                    profits.append((r, bool(row.has_day), amount))
        alert = _alert_of(cash_row, bad_row, profits)
        state.update((cash_row, bad_row, json.dumps(profits), alert))
        # Only changes are written: an alert once, and its withdrawal if disproved.
        if alert != bool(alerted):
            yield pd.DataFrame({"file_path": [key[0]], "day": [day], "alert": [alert]})

    return step


def start_profit_alerts(
    rows: DataFrame, workbooks: DataFrame | Callable[[], DataFrame], as_of, events: str, checkpoint: str, available_now=True,
    pending: str | None = None,
):
    """Start the alert stream over a streaming DataFrame of report rows.

    ``workbooks`` is the workbook listing, or a function that reads it for every micro-batch.
    Changes go to ``events``, and those of workbooks not listed yet to ``pending`` (next to it, unless given).
    """
    ship_package(rows.sparkSession)
    day, pending = as_date(as_of) - _dt.timedelta(days=2), pending or f"{events}_pending"
    statuses = marker_cells(rows, day).groupBy("file_path").applyInPandasWithState(
        update_status(day), CHANGE_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        listed = workbooks() if callable(workbooks) else workbooks
        batch = batch.persist()  # the states are updated once
        older = waiting_rows(batch, batch_id, pending).join(batch.select("file_path"), "file_path", "left_anti")
        changes = batch.unionByName(older)
        keep_waiting(changes, listed, batch_id, pending)
        current = listed.filter(F.col("period") == F.lit(day.replace(day=1))).select("file_path", "entity", "period")
        known = changes.join(bounded_broadcast(current, bound_by=listed), "file_path")
        append_batch(known.select("file_path", "entity", "period", "day", "alert"), events, batch_id)
        batch.unpersist()

    writer = statuses.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_alerts(spark: SparkSession, events: str) -> DataFrame:
    """The alerts in force: the latest status of each workbook, where it is an alert."""
    from ledgerloom.sources.sinks import read_table

    statuses = read_table(spark, events, f"{STATUS_SCHEMA}, batch_id bigint")
    latest = statuses.groupBy("file_path").agg(
        F.max_by(F.struct("entity", "period", "day", "alert"), "batch_id").alias("s")
    )
    return latest.filter(F.col("s.alert")).select("file_path", "s.entity", "s.period", "s.day")


def report_rows_stream(spark: SparkSession, root: str) -> DataFrame:
    schema = spark.read.parquet(f"{root}/report_rows.parquet").schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", 1000)
        .parquet(f"{root}/report_rows.parque[t]")  # as a pattern, it may name a single file
    )


def stream_profit_alerts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the alert stream over all report rows under ``root``; the alerts in force."""
    out = fresh_folder(spark, "alert_stream")
    query = start_profit_alerts(
        report_rows_stream(spark, root), lambda: discover_workbooks(Inputs(spark, root).workbook_files), as_of,
        f"{out}/events", f"{out}/_checkpoint",
    )
    query.awaitTermination()
    return current_alerts(spark, f"{out}/events")
