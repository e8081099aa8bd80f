"""Balance cleaning: bank and payment-provider balance sheets into one daily table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import BALANCE_SHEETS
from ledgerloom.functions.text import integer_text, null_sentinel, numeric_text
from ledgerloom.sources.workbooks import attach_workbooks

# The nine money measures of a balance line; all are converted to CNY.
BALANCE_MONEY = (
    "opening", "closing", "income", "income_fee", "outgo", "outgo_fee",
    "balance_diff", "backoffice_income", "order_adjustment",
)
BALANCE_COUNTS = ("income_count", "outgo_count")

BALANCE_COLUMNS = [
    "file_path", "sheet", "row_no", "entity", "period", "balance_date",
    "account_alias", "provider_name", "purpose", *BALANCE_MONEY, *BALANCE_COUNTS, "memo",
]


def clean_balances(balance_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Dated balance lines, money and counts typed per cell, sentinel texts NULL.

    Subtotal lines have no date and are dropped; the scratch column right of
    the memo is not kept.
    """
    rows = balance_rows.filter(F.col("sheet").isin(*BALANCE_SHEETS) & F.col("balance_date").isNotNull())
    rows = attach_workbooks(rows, workbooks)
    return rows.select(
        "file_path",
        "sheet",
        "row_no",
        "entity",
        "period",
        F.to_date("balance_date").alias("balance_date"),
        null_sentinel("account_alias").alias("account_alias"),
        null_sentinel("provider_name").alias("provider_name"),
        null_sentinel("purpose").alias("purpose"),
        *[numeric_text(c).alias(c) for c in BALANCE_MONEY],
        *[integer_text(c).alias(c) for c in BALANCE_COUNTS],
        null_sentinel("memo").alias("memo"),
    )
