"""Inputs stored as folders, months without workbooks, and cells at the edge of a format."""

import datetime as dt
from decimal import Decimal

import builders as b
from ledgerloom.functions.text import is_numeric_text
from ledgerloom.operators import report
from ledgerloom.plans import cleaning, jobs, reports
from ledgerloom.session import fresh_folder
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks
from ledgerloom.streaming.ledger_ingest import stream_ledger_ingest
from ledgerloom.streaming.profit_alerts import stream_profit_alerts
from oracle import data_dir

BOOK = "/share/accounts/2022-4/North.xlsx"


def test_streams_read_tables_stored_as_folders(spark, scratch):
    source = data_dir("sf0.001")
    for name in ("workbook_files", "ledger_rows", "report_rows"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(5).write.parquet(f"{scratch}/{name}.parquet")
    for stream, batch in ((stream_ledger_ingest, cleaning.clean_ledger), (stream_profit_alerts, jobs.zero_profit_alerts)):
        want, got = batch(spark, source), stream(spark, scratch)
        columns = [c for c in want.columns if c in got.columns]
        assert sorted(map(str, got.select(columns).collect())) == sorted(map(str, want.select(columns).collect()))


def test_months_without_workbooks_load_nothing(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    assert jobs.reload_tables(spark, inputs, fresh_folder(spark, "test"), ["2019-01"]).count() == 0
    assert jobs.close_period_tables(spark, inputs, fresh_folder(spark, "test"), "2019-03-05").count() == 0


def test_fresh_folders_lie_side_by_side(spark):
    assert len({len(fresh_folder(spark, "x")) for _ in range(30)}) == 1


def test_line_break_is_no_part_of_a_number(spark):
    cells = spark.createDataFrame([("12\n",), (" 12 ",), ("-1.5",)], "v string").select(is_numeric_text("v")).collect()
    assert [c[0] for c in cells] == [False, True, True]


def test_impossible_day_is_reported(spark):
    rows = b.report(spark, BOOK, ["2022/4/31", "2022/4/30"], [(3, "九、可分配现金", ["1", "1"]), (4, "坏帐", ["1", "1"])])
    listed = discover_workbooks(b.files(spark, [BOOK]))
    assert [r["detail"] for r in report.report_errors(rows, listed).collect()] == ["2022/4/31"]


def test_large_memo_rate_and_spaced_cards(spark, scratch):
    day = dt.datetime(2022, 4, 2)
    rows = [
        {"file_path": BOOK, "sheet": "费用", "row_no": 3, "txn_date": day, "amount": "5", "subject_l3": "办公", "memo": "a/1/2/3/shop/fee*100usd*622202134"},
        {"file_path": BOOK, "sheet": "充值提现", "row_no": 3, "txn_date": day, "amount": "5", "other_card": "6222 0212"},
        {"file_path": BOOK, "sheet": "充值提现", "row_no": 4, "txn_date": day, "amount": "5", "other_card": "62220212\t"},
    ]
    b.table(spark, b.LEDGER_FIELDS, rows).write.parquet(f"{scratch}/ledger_rows.parquet")
    b.files(spark, [BOOK]).write.parquet(f"{scratch}/workbook_files.parquet")
    assert [r.implied_amount for r in reports.foreign_expense_check(spark, scratch).collect()] == [Decimal(62220213400)]
    assert [r.distinct_cards for r in reports.approx_distinct_cards(spark, scratch).collect()] == [1.0]
