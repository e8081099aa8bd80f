"""The per-workbook month status against the component queries it summarizes."""

import collections
import datetime as dt

from oracle import data_dir
from ledgerloom.plans import checks, cleaning, jobs


def test_month_status_agrees_with_components(spark):
    root = data_dir("sf0.01")
    status = {r["file_path"]: r for r in checks.workbook_month_status(spark, root).collect()}
    workbooks = {r["file_path"]: r for r in cleaning.discover_workbooks(spark, root).collect()}
    assert status.keys() == workbooks.keys()

    def counts(df):
        return collections.Counter(r[0] for r in df.select("file_path").collect())

    ledger = counts(cleaning.clean_ledger(spark, root))
    balance = counts(cleaning.clean_balances(spark, root))
    report = counts(cleaning.reshape_daily_report(spark, root))
    errors = counts(jobs.load_errors(spark, root))
    alerts = {r[0] for r in jobs.zero_profit_alerts(spark, root).select("file_path").collect()}
    late = {r[0] for r in checks.edited_after_close(spark, root).select("file_path").collect()}
    for path, row in status.items():
        assert row["ledger_lines"] == ledger[path]
        assert row["balance_lines"] == balance[path]
        assert row["report_cells"] == report[path]
        assert row["load_errors"] == errors[path]
        assert row["zero_profit_alert"] == (path in alerts)
        assert row["edited_after_close"] == (path in late)
        period = workbooks[path]["period"]
        expected = "hot" if period >= dt.date(2023, 5, 1) else "closed"
        assert row["tier"] == (expected if period <= dt.date(2023, 6, 1) else "future")
