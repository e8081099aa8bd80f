"""Each query compared with an independent DuckDB statement of the same rules."""

import pytest

from oracle import assert_same, data_dir, duck
from ledgerloom.plans import checks, checks_sql, cleaning, cleaning_sql, conversion, conversion_sql, jobs, jobs_sql
from ledgerloom.plans import marts, reconciliation, reconciliation_sql, reports, reports_sql, settlement, settlement_sql

CASES = {
    "discover_workbooks": (cleaning.discover_workbooks, cleaning_sql.DISCOVER_WORKBOOKS_SQL),
    "ignored_files": (checks.ignored_files, cleaning_sql.IGNORED_FILES_SQL),
    "latest_account_files": (cleaning.latest_account_files, cleaning_sql.LATEST_ACCOUNT_FILES_SQL),
    "clean_ledger": (cleaning.clean_ledger, cleaning_sql.CLEAN_LEDGER_SQL),
    "parse_expenses": (cleaning.parse_expenses, cleaning_sql.PARSE_EXPENSES_SQL),
    "clean_balances": (cleaning.clean_balances, cleaning_sql.CLEAN_BALANCES_SQL),
    "clean_operations": (cleaning.clean_operations, cleaning_sql.CLEAN_OPERATIONS_SQL),
    "clean_accounts": (cleaning.clean_accounts, cleaning_sql.CLEAN_ACCOUNTS_SQL),
    "refresh_accounts": (jobs.refresh_accounts, cleaning_sql.REFRESH_ACCOUNTS_SQL),
    "reshape_daily_report": (cleaning.reshape_daily_report, cleaning_sql.RESHAPE_DAILY_REPORT_SQL),
    "cutoff_days": (cleaning.cutoff_days, cleaning_sql.CUTOFF_DAYS_SQL),
    "drop_between_markers": (cleaning.drop_between_markers, cleaning_sql.DROP_BETWEEN_MARKERS_SQL),
    "drop_from_marker": (cleaning.drop_from_marker, cleaning_sql.DROP_FROM_MARKER_SQL),
    "unpivot_days": (cleaning.unpivot_days, cleaning_sql.UNPIVOT_DAYS_SQL),
    "marker_position": (checks.marker_position, cleaning_sql.MARKER_POSITION_SQL),
    "us_week_numbers": (cleaning.us_week_numbers, cleaning_sql.US_WEEK_NUMBERS_SQL),
    "week_bounds": (cleaning.week_bounds, cleaning_sql.WEEK_BOUNDS_SQL),
    "week_bounds_by_year": (cleaning.week_bounds_by_year, cleaning_sql.WEEK_BOUNDS_BY_YEAR_SQL),
    "previous_month_rate": (cleaning.previous_month_rate, cleaning_sql.PREVIOUS_MONTH_RATE_SQL),
    "load_errors": (jobs.load_errors, cleaning_sql.LOAD_ERRORS_SQL),
    "convert_hot_report": (conversion.convert_hot_report, conversion_sql.CONVERT_HOT_REPORT_SQL),
    "convert_hot_ledger": (conversion.convert_hot_ledger, conversion_sql.CONVERT_HOT_LEDGER_SQL),
    "convert_hot_operations": (conversion.convert_hot_operations, conversion_sql.CONVERT_HOT_OPERATIONS_SQL),
    "convert_hot_balances": (conversion.convert_hot_balances, conversion_sql.CONVERT_HOT_BALANCES_SQL),
    "convert_closed_report": (conversion.convert_closed_report, conversion_sql.CONVERT_CLOSED_REPORT_SQL),
    "convert_closed_ledger": (conversion.convert_closed_ledger, conversion_sql.CONVERT_CLOSED_LEDGER_SQL),
    "convert_closed_operations": (conversion.convert_closed_operations, conversion_sql.CONVERT_CLOSED_OPERATIONS_SQL),
    "convert_closed_balances": (conversion.convert_closed_balances, conversion_sql.CONVERT_CLOSED_BALANCES_SQL),
    "restate_report": (jobs.restate_report, conversion_sql.RESTATE_REPORT_SQL),
    "restate_ledger": (jobs.restate_ledger, conversion_sql.RESTATE_LEDGER_SQL),
    "restate_operations": (jobs.restate_operations, conversion_sql.RESTATE_OPERATIONS_SQL),
    "restate_balances": (jobs.restate_balances, conversion_sql.RESTATE_BALANCES_SQL),
    "daily_report_mart": (marts.daily_report_mart, reports_sql.DAILY_REPORT_MART_SQL),
    "balance_mart": (marts.balance_mart, reports_sql.BALANCE_MART_SQL),
    "ledger_mart": (marts.ledger_mart, reports_sql.LEDGER_MART_SQL),
    "operations_mart": (marts.operations_mart, reports_sql.OPERATIONS_MART_SQL),
    "ledger_subject_totals": (reports.ledger_subject_totals, reports_sql.LEDGER_SUBJECT_TOTALS_SQL),
    "report_item_month_totals": (reports.report_item_month_totals, reports_sql.REPORT_ITEM_MONTH_TOTALS_SQL),
    "weekly_report_totals": (reports.weekly_report_totals, reports_sql.WEEKLY_REPORT_TOTALS_SQL),
    "month_over_month_items": (reports.month_over_month_items, reports_sql.MONTH_OVER_MONTH_ITEMS_SQL),
    "subject_period_totals": (reports.subject_period_totals, reports_sql.SUBJECT_PERIOD_TOTALS_SQL),
    "daily_cash_position": (reports.daily_cash_position, reports_sql.DAILY_CASH_POSITION_SQL),
    "provider_volume": (reports.provider_volume, reports_sql.PROVIDER_VOLUME_SQL),
    "expense_by_counterparty": (reports.expense_by_counterparty, reports_sql.EXPENSE_BY_COUNTERPARTY_SQL),
    "prepaid_package_expenses": (reports.prepaid_package_expenses, reports_sql.PREPAID_PACKAGE_EXPENSES_SQL),
    "foreign_expense_check": (reports.foreign_expense_check, reports_sql.FOREIGN_EXPENSE_CHECK_SQL),
    "operations_daily_kpis": (reports.operations_daily_kpis, reports_sql.OPERATIONS_DAILY_KPIS_SQL),
    "account_activity": (reports.account_activity, reports_sql.ACCOUNT_ACTIVITY_SQL),
    "account_changes": (reports.account_changes, reports_sql.ACCOUNT_CHANGES_SQL),
    "edited_after_close": (checks.edited_after_close, checks_sql.EDITED_AFTER_CLOSE_SQL),
    "duplicate_ledger_lines": (checks.duplicate_ledger_lines, checks_sql.DUPLICATE_LEDGER_LINES_SQL),
    "late_ledger_rows": (checks.late_ledger_rows, checks_sql.LATE_LEDGER_ROWS_SQL),
    "unmatched_dimension_keys": (checks.unmatched_dimension_keys, checks_sql.UNMATCHED_DIMENSION_KEYS_SQL),
    "duplicate_dimension_keys": (checks.duplicate_dimension_keys, checks_sql.DUPLICATE_DIMENSION_KEYS_SQL),
    "rate_coverage": (checks.rate_coverage, checks_sql.RATE_COVERAGE_SQL),
    "workbook_sheet_coverage": (checks.workbook_sheet_coverage, checks_sql.WORKBOOK_SHEET_COVERAGE_SQL),
    "balance_reconciliation": (checks.balance_reconciliation, checks_sql.BALANCE_RECONCILIATION_SQL),
    "balance_continuity": (checks.balance_continuity, checks_sql.BALANCE_CONTINUITY_SQL),
    "fx_exposure": (reports.fx_exposure, reports_sql.FX_EXPOSURE_SQL),
    "ledger_balance_tieout": (reports.ledger_balance_tieout, reports_sql.LEDGER_BALANCE_TIEOUT_SQL),
    "zero_profit_alerts": (jobs.zero_profit_alerts, jobs_sql.ZERO_PROFIT_ALERTS_SQL),
    "refresh_hot": (jobs.refresh_hot, jobs_sql.REFRESH_HOT_SQL),
    "close_period": (jobs.close_period, jobs_sql.CLOSE_PERIOD_SQL),
    "reload_periods": (jobs.reload_periods, jobs_sql.RELOAD_PERIODS_SQL),
    "backfill_periods": (jobs.backfill_periods, jobs_sql.BACKFILL_PERIODS_SQL),
    "publish_marts": (jobs.publish_marts, jobs_sql.PUBLISH_MARTS_SQL),
    "ledger_account_conflicts": (reconciliation.ledger_account_conflicts, reconciliation_sql.LEDGER_ACCOUNT_CONFLICTS_SQL),
    "report_ledger_tieout": (reconciliation.report_ledger_tieout, reconciliation_sql.REPORT_LEDGER_TIEOUT_SQL),
    "settlement_statements": (settlement.settlement_statements, settlement_sql.SETTLEMENT_STATEMENTS_SQL),
    "workbook_month_status": (checks.workbook_month_status, checks_sql.WORKBOOK_MONTH_STATUS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    root = data_dir(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    root, con = tables
    query, sql = CASES[name]
    assert_same(query(spark, root), con, sql)
