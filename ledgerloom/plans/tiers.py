"""Reporting tiers as of a run date.

The hot tier holds months M and M-1 as the daily refresh builds them; the
closed tier holds every earlier month as the month-end close loads it.  Both
convert ringgit rows at the rate of the month before their period and copy
other rows, so one projection serves both tiers; they differ only in the
daily report's cutoff, which applies to hot months alone.

Each builder returns one DataFrame with a ``tier`` column ('hot' or 'closed').
"""

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import as_date, shift_month
from ledgerloom.operators.accounts import current_accounts
from ledgerloom.operators.balances import BALANCE_MONEY, clean_balances
from ledgerloom.operators.currency import convert
from ledgerloom.operators.dimensions import week_bounds
from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.operators.operations import clean_operations
from ledgerloom.operators.report import reshape_daily_report
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks


def hot_months(as_of):
    return [shift_month(as_of, 0), shift_month(as_of, -1)]


def cutoff_day(as_of) -> _dt.date:
    """Last complete report day of a daily run: the run date minus 2 days."""
    return as_date(as_of) - _dt.timedelta(days=2)


def _tiered(df: DataFrame, as_of) -> DataFrame:
    m, prev = hot_months(as_of)
    return df.filter(F.col("period") <= F.lit(m)).withColumn(
        "tier", F.when(F.col("period") >= F.lit(prev), F.lit("hot")).otherwise(F.lit("closed"))
    )


class Tiers:
    """Builders of the converted tier tables over one input folder."""

    def __init__(self, inputs: Inputs, as_of):
        self.inputs = inputs
        self.as_of = as_date(as_of)
        self.workbooks = discover_workbooks(inputs.workbook_files)

    def _convert(self, df, columns):
        return convert(df, self.inputs.entity_map, self.inputs.fx_rates, columns, others="copy")

    def ledger(self) -> DataFrame:
        df = clean_ledger(self.inputs.ledger_rows, self.workbooks)
        return self._convert(_tiered(df, self.as_of), ["amount"])

    def balances(self) -> DataFrame:
        df = clean_balances(self.inputs.balance_rows, self.workbooks)
        return self._convert(_tiered(df, self.as_of), BALANCE_MONEY)

    def operations(self) -> DataFrame:
        df = clean_operations(self.inputs.operation_rows, self.workbooks)
        return self._convert(_tiered(df, self.as_of), ["stake", "amount"])

    def daily_report(self) -> DataFrame:
        df = reshape_daily_report(
            self.inputs.report_rows,
            self.workbooks,
            trim="between",
            cutoff=cutoff_day(self.as_of),
            cutoff_periods=hot_months(self.as_of),
        )
        return self._convert(_tiered(df, self.as_of), ["amount"])

    def week_bounds(self) -> DataFrame:
        """First and last report day per tier and week number."""
        return week_bounds(self.daily_report().select("tier", "day"))

    def accounts(self) -> DataFrame:
        return current_accounts(self.inputs.account_rows, self.workbooks, self.as_of)


def tiers(spark: SparkSession, root: str, as_of) -> Tiers:
    return Tiers(Inputs(spark, root), as_of)
