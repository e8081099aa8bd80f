"""Cleaned tables and reshaping steps over one input folder.

Each function reads the tables it needs from ``root`` and returns the cleaned
or reshaped DataFrame of all discovered workbooks.
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF
from ledgerloom.functions.dates import us_week_no
from ledgerloom.operators import report as report_ops
from ledgerloom.operators.accounts import clean_accounts as clean_accounts_of
from ledgerloom.operators.balances import clean_balances as clean_balances_of
from ledgerloom.operators.currency import previous_month_rate as previous_month_rate_of
from ledgerloom.operators.dimensions import week_bounds as week_bounds_of
from ledgerloom.operators.ledger import clean_ledger as clean_ledger_of
from ledgerloom.operators.ledger import parse_expenses as parse_expenses_of
from ledgerloom.operators.operations import clean_operations as clean_operations_of
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import (
    discover_workbooks as discover_workbooks_of,
    latest_account_files as latest_account_files_of,
)


def _clean(spark, root):
    inputs = Inputs(spark, root)
    return inputs, discover_workbooks_of(inputs.workbook_files)


def discover_workbooks(spark: SparkSession, root: str, periods=None) -> DataFrame:
    """The monthly workbooks of the share with entity and period."""
    return discover_workbooks_of(Inputs(spark, root).workbook_files, periods)


def latest_account_files(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Workbooks that supply the account dimension at ``as_of``."""
    inputs, wb = _clean(spark, root)
    return latest_account_files_of(wb, as_of)


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The typed ledger of all workbooks, expense memos parsed."""
    inputs, wb = _clean(spark, root)
    return clean_ledger_of(inputs.ledger_rows, wb)


def parse_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Expense rows with their memo fields parsed."""
    inputs, wb = _clean(spark, root)
    return parse_expenses_of(inputs.ledger_rows, wb)


def clean_balances(spark: SparkSession, root: str) -> DataFrame:
    """The typed daily balance table of all workbooks."""
    inputs, wb = _clean(spark, root)
    return clean_balances_of(inputs.balance_rows, wb)


def clean_operations(spark: SparkSession, root: str) -> DataFrame:
    """The typed operations table of all workbooks."""
    inputs, wb = _clean(spark, root)
    return clean_operations_of(inputs.operation_rows, wb)


def clean_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned account rows of all workbooks."""
    inputs, wb = _clean(spark, root)
    return clean_accounts_of(inputs.account_rows, wb)


def reshape_daily_report(spark: SparkSession, root: str, trim="between", cutoff=None) -> DataFrame:
    """Long daily report rows after the marker trim and optional cutoff."""
    inputs, wb = _clean(spark, root)
    return report_ops.reshape_daily_report(inputs.report_rows, wb, trim=trim, cutoff=cutoff)


def cutoff_days(spark: SparkSession, root: str, cutoff=_dt.date(2023, 6, 13)) -> DataFrame:
    """Report cells kept when the columns right of the cutoff day are dropped."""
    inputs, wb = _clean(spark, root)
    return report_ops.cutoff_days(inputs.report_rows, wb, cutoff)


def drop_between_markers(spark: SparkSession, root: str) -> DataFrame:
    """Report rows left after dropping those between the cash and bad-debt markers."""
    inputs, wb = _clean(spark, root)
    return report_ops.drop_between_markers(inputs.report_rows, wb)


def drop_from_marker(spark: SparkSession, root: str) -> DataFrame:
    """Report rows above the balance-sheet marker."""
    inputs, wb = _clean(spark, root)
    return report_ops.drop_from_marker(inputs.report_rows, wb)


def unpivot_days(spark: SparkSession, root: str) -> DataFrame:
    """One row per report cell, untrimmed."""
    inputs, wb = _clean(spark, root)
    return report_ops.unpivot_days(inputs.report_rows, wb)


def _report_days(spark, root) -> DataFrame:
    inputs, wb = _clean(spark, root)
    return report_ops.reshape_daily_report(inputs.report_rows, wb, "between").select("day")


def us_week_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct report day with its US week number."""
    return _report_days(spark, root).distinct().select("day", us_week_no("day").alias("week_no"))


def week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last report day per US week number, pooled over years."""
    return week_bounds_of(_report_days(spark, root), keys=())


def week_bounds_by_year(spark: SparkSession, root: str) -> DataFrame:
    """First and last report day per calendar year and US week number."""
    return week_bounds_of(_report_days(spark, root), keys=(), by_year=True).select(
        F.col("year").cast("int").alias("year"), "week_no", "week_start", "week_end"
    )


def previous_month_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded period, the ringgit rate of the month before (job fails on duplicates)."""
    inputs, wb = _clean(spark, root)
    return previous_month_rate_of(wb, inputs.fx_rates)
