"""Currency conversion steps of each fact table, as the daily and monthly jobs run them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF
from ledgerloom.functions.dates import shift_month
from ledgerloom.operators.balances import BALANCE_MONEY, clean_balances
from ledgerloom.operators.currency import convert_hot, convert_period
from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.operators.operations import clean_operations
from ledgerloom.operators.report import reshape_daily_report
from ledgerloom.plans.tiers import cutoff_day, hot_months
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks, rows_of

# Measures converted per table and the key and measure columns each
# conversion result shows.
MEASURES = {
    "ledger": ["amount"],
    "balance": list(BALANCE_MONEY),
    "daily_report": ["amount"],
    "operations": ["stake", "amount"],
}
KEYS = {
    "ledger": ["file_path", "sheet", "row_no"],
    "balance": ["file_path", "sheet", "row_no"],
    "daily_report": ["file_path", "row_no", "col_no"],
    "operations": ["file_path", "row_no"],
}


def result_columns(table: str) -> list:
    measures = MEASURES[table]
    if table == "balance":
        pairs = [x for c in measures for x in (c, f"{c}_converted")]
    elif table == "operations":
        pairs = measures + [f"{c}_converted" for c in measures]
    else:
        pairs = [x for c in measures for x in (c, f"{c}_converted")]
    return KEYS[table] + ["entity", "period"] + pairs


def loaded(inputs: Inputs, table: str, periods, trim="between", cutoff=None) -> DataFrame:
    """A fact table freshly loaded from the workbooks of ``periods``, whose rows alone are read."""
    wb = discover_workbooks(inputs.workbook_files, periods)
    if table == "ledger":
        return clean_ledger(rows_of(inputs.ledger_rows, wb), wb)
    if table == "balance":
        return clean_balances(rows_of(inputs.balance_rows, wb), wb)
    if table == "operations":
        return clean_operations(rows_of(inputs.operation_rows, wb), wb)
    if table == "daily_report":
        return reshape_daily_report(rows_of(inputs.report_rows, wb), wb, trim=trim, cutoff=cutoff)
    raise ValueError(f"unknown table {table!r}")


def hot_table(inputs: Inputs, table: str, as_of) -> DataFrame:
    """Months M and M-1 of a table, converted: ringgit rows at the previous month's rate, others copied."""
    cutoff = cutoff_day(as_of) if table == "daily_report" else None
    df = loaded(inputs, table, hot_months(as_of), cutoff=cutoff)
    return convert_hot(df, inputs.entity_map, inputs.fx_rates, MEASURES[table], as_of)


def closed_table(inputs: Inputs, table: str, period, others="copy", trim="between") -> DataFrame:
    """One closed month of a table converted at the rate of the month before it."""
    df = loaded(inputs, table, [period], trim=trim)
    return convert_period(df, inputs.entity_map, inputs.fx_rates, MEASURES[table], period, others=others)


def _hot(spark, root, table, as_of):
    return hot_table(Inputs(spark, root), table, as_of).select(*result_columns(table))


def _closed(spark, root, table, as_of):
    # A month closed by the monthly job: balances are converted in place (other
    # entities keep their originals); the other tables leave non-ringgit rows
    # to the refresh that filled them, so a fresh load shows NULL there.
    others = "copy" if table == "balance" else "keep"
    df = closed_table(Inputs(spark, root), table, shift_month(as_of, -2), others=others)
    return df.select(*result_columns(table))


def convert_hot_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hot-tier daily report converted into CNY."""
    return _hot(spark, root, "daily_report", as_of)


def convert_hot_ledger(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hot-tier ledger converted into CNY."""
    return _hot(spark, root, "ledger", as_of)


def convert_hot_operations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hot-tier operations converted into CNY."""
    return _hot(spark, root, "operations", as_of)


def convert_hot_balances(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Hot-tier balances converted into CNY."""
    return _hot(spark, root, "balance", as_of)


def convert_closed_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newly closed month of the daily report converted into CNY."""
    return _closed(spark, root, "daily_report", as_of)


def convert_closed_ledger(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newly closed month of the ledger converted into CNY."""
    return _closed(spark, root, "ledger", as_of)


def convert_closed_operations(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newly closed month of the operations converted into CNY."""
    return _closed(spark, root, "operations", as_of)


def convert_closed_balances(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newly closed month of the balances converted into CNY."""
    return _closed(spark, root, "balance", as_of)
