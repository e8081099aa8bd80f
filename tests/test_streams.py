"""Streams: same rows as the batch jobs, in any batch split, across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from oracle import data_dir, rows_of_spark
from ledgerloom.operators.ledger import LEDGER_COLUMNS, clean_ledger
from ledgerloom.operators.report import zero_profit_alerts
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks
from ledgerloom.streaming import ledger_ingest, profit_alerts


def split_table(spark, df, folder, name, parts):
    """Write ``df`` as several files so the stream sees several batches, in shuffled order."""
    salted = df.withColumn("_part", (F.abs(F.hash("file_path", "row_no")) % parts))
    for i in range(parts):
        salted.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/{name}-{i}")
    return [f"{folder}/{name}-{i}" for i in range(parts)]


def test_ledger_stream_matches_batch_across_restart(spark, scratch):
    inputs = Inputs(spark, data_dir("sf0.001"))
    wb = discover_workbooks(inputs.workbook_files)
    src = f"{scratch}/src"
    split_table(spark, inputs.ledger_rows, f"{scratch}/parts", "ledger_rows", 4)
    schema = inputs.ledger_rows.schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/parts/*")
    table, errors, ckpt = f"{scratch}/ledger", f"{scratch}/errors", f"{scratch}/ckpt"
    # First run, then a restart over the same checkpoint: nothing is lost or repeated.
    ledger_ingest.start_ledger_ingest(stream, wb, table, errors, ckpt).awaitTermination()
    ledger_ingest.start_ledger_ingest(stream, wb, table, errors, ckpt).awaitTermination()
    got = sorted(rows_of_spark(spark.read.parquet(table).select(*LEDGER_COLUMNS)), key=repr)
    want = sorted(rows_of_spark(clean_ledger(inputs.ledger_rows, wb)), key=repr)
    assert got == want
    assert spark.read.parquet(errors).count() > 0
    assert src


def test_profit_alert_stream_matches_batch(spark, scratch):
    inputs = Inputs(spark, data_dir("sf0.001"))
    wb = discover_workbooks(inputs.workbook_files)
    split_table(spark, inputs.report_rows, f"{scratch}/parts", "report_rows", 3)
    stream = spark.readStream.schema(inputs.report_rows.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{scratch}/parts/*")
    as_of = dt.date(2023, 6, 15)
    profit_alerts.start_profit_alerts(stream, wb, as_of, f"{scratch}/events", f"{scratch}/ckpt").awaitTermination()
    got = sorted(rows_of_spark(profit_alerts.current_alerts(spark, f"{scratch}/events")), key=repr)
    want = sorted(rows_of_spark(zero_profit_alerts(inputs.report_rows, wb, as_of)), key=repr)
    assert got == want


def test_profit_alert_is_withdrawn_when_disproved(spark, scratch):
    import builders as b

    path = "/s/2023-6/e.xlsx"
    wb = discover_workbooks(b.files(spark, [path]))
    headers = ["2023/6/12", "2023/6/13"]
    late = b.report(spark, path, headers, [(4, "三、利润", ["0", "0"]), (6, "九、可分配现金", ["1", "1"]),
                                          (7, "坏帐", ["1", "1"])])
    early = b.report(spark, path, headers, [(3, "三、利润", ["5", "5"])])
    late.coalesce(1).write.parquet(f"{scratch}/in/a")
    early.coalesce(1).write.parquet(f"{scratch}/in/b")
    stream = spark.readStream.schema(late.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    q = profit_alerts.start_profit_alerts(stream, wb, dt.date(2023, 6, 15), f"{scratch}/ev", f"{scratch}/ck")
    q.awaitTermination()
    statuses = spark.read.parquet(f"{scratch}/ev").orderBy("batch_id").select("alert").collect()
    assert [r[0] for r in statuses] == [True, False]
    assert profit_alerts.current_alerts(spark, f"{scratch}/ev").count() == 0


def test_profit_alert_state_survives_restart(spark, scratch):
    import builders as b

    path = "/s/2023-6/e.xlsx"
    wb = discover_workbooks(b.files(spark, [path]))
    headers = ["2023/6/12", "2023/6/13"]
    markers = b.report(spark, path, headers, [(6, "九、可分配现金", ["1", "1"]), (7, "坏帐", ["1", "1"])])
    profit = b.report(spark, path, headers, [(4, "三、利润", ["3", "0.00"])])
    schema = markers.schema
    markers.coalesce(1).write.parquet(f"{scratch}/in/a")

    def run():
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in/*")
        profit_alerts.start_profit_alerts(stream, wb, dt.date(2023, 6, 15), f"{scratch}/ev", f"{scratch}/ck") \
            .awaitTermination()

    run()
    assert profit_alerts.current_alerts(spark, f"{scratch}/ev").count() == 0
    # The profit line arrives after a restart; the markers seen before are kept in state.
    profit.coalesce(1).write.parquet(f"{scratch}/in/b")
    run()
    got = [(r["file_path"], r["day"]) for r in profit_alerts.current_alerts(spark, f"{scratch}/ev").collect()]
    assert got == [(path, dt.date(2023, 6, 13))]


def test_rows_wait_for_their_workbook(spark, scratch):
    import builders as b

    early, late, note = "/s/2023-6/early.xlsx", "/s/2023-6/late.xlsx", "/s/2023-6/note.csv"
    b.files(spark, [early]).write.parquet(f"{scratch}/files")

    def listing():
        return discover_workbooks(spark.read.parquet(f"{scratch}/files"))

    def ledger(path, row_no):
        return {"file_path": path, "sheet": "充值提现", "row_no": row_no, "amount": "5"}

    def report(path):
        return b.report(spark, path, ["2023/6/13"], [(4, "三、利润", ["0"]), (6, "九、可分配现金", ["1"]), (7, "坏帐", ["1"])])

    def run():
        rows = spark.readStream.schema(sheet.schema).parquet(f"{scratch}/ledger_in/*")
        ledger_ingest.start_ledger_ingest(rows, listing, f"{scratch}/ledger", f"{scratch}/errors", f"{scratch}/ck1").awaitTermination()
        rows = spark.readStream.schema(report(early).schema).parquet(f"{scratch}/report_in/*")
        profit_alerts.start_profit_alerts(rows, listing, dt.date(2023, 6, 15), f"{scratch}/ev", f"{scratch}/ck2").awaitTermination()
        loaded = spark.read.parquet(f"{scratch}/ledger").select("entity", "row_no").collect()
        return sorted(map(tuple, loaded)), sorted(r.entity for r in profit_alerts.current_alerts(spark, f"{scratch}/ev").collect())

    sheet = b.table(spark, b.LEDGER_FIELDS, [ledger(early, 3), ledger(late, 3), ledger(late, 4), ledger(note, 3)])
    sheet.coalesce(1).write.parquet(f"{scratch}/ledger_in/1")
    report(early).union(report(late)).coalesce(1).write.parquet(f"{scratch}/report_in/1")
    assert run() == ([("early", 3)], ["early"])
    assert spark.read.parquet(f"{scratch}/ledger_pending").select("file_path").distinct().count() == 1

    # Still not listed when the next rows arrive; listed before those after them.
    for number, new in enumerate((early, late, early), 2):
        b.table(spark, b.LEDGER_FIELDS, [ledger(new, 10 * number)]).coalesce(1).write.parquet(f"{scratch}/ledger_in/{number}")
        report(f"/s/2023-6/other{number}.xlsx").coalesce(1).write.parquet(f"{scratch}/report_in/{number}")
        if number == 3:
            b.files(spark, [late]).write.mode("append").parquet(f"{scratch}/files")
        got = run()
        assert got[0] == sorted([("early", 3), ("early", 20)] + [("late", n) for n in (3, 4, 30) if number > 2] + [("early", 40)] * (number > 3))
        assert got[1] == ["early"] + ["late"] * (number > 2)
