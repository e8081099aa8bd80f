"""Operations cleaning: daily order count, stake and amount per channel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_text_date
from ledgerloom.functions.text import first_number, is_numeric_text
from ledgerloom.sources.workbooks import attach_workbooks

OPERATION_COLUMNS = [
    "file_path", "row_no", "entity", "period", "op_date", "channel",
    "order_count", "stake", "amount", "note",
]


def clean_operations(operation_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows whose amount is numeric text, with free-text dates and comma numbers parsed.

    The numeric test runs on the raw amount, so an amount typed ``1,234.50``
    loses its row, while order count and stake accept commas.
    """
    rows = attach_workbooks(operation_rows.filter(is_numeric_text("amount")), workbooks)
    return rows.select(
        "file_path",
        "row_no",
        "entity",
        "period",
        parse_text_date("op_date").alias("op_date"),
        "channel",
        first_number("order_count").alias("order_count"),
        first_number("stake").alias("stake"),
        first_number("amount").alias("amount"),
        "note",
    )
