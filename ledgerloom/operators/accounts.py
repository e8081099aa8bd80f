"""Account dimension: the bank and provider accounts each entity lists in its workbook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cache import per_application
from ledgerloom.functions.dates import parse_text_date
from ledgerloom.functions.text import is_numeric_text, null_sentinel, numeric_text, strip_number
from ledgerloom.sources.tables import derived_from
from ledgerloom.sources.workbooks import attach_workbooks, latest_account_files

ACCOUNT_TEXT = (
    "account_type", "account_alias", "provider_name", "holder", "account_no",
    "login", "phone", "province", "city", "credit_grade", "status", "card_bank",
    "handler", "memo",
)

ACCOUNT_COLUMNS = [
    "entity", "file_path", "row_no", "serial_no", "account_type", "account_alias",
    "provider_name", "holder", "account_no", "login", "phone", "province", "city",
    "credit_grade", "price", "purchase_date", "status", "card_bank", "handler", "memo",
]


@per_application
def _account_columns():
    stripped = {"account_no": strip_number("account_no"), "phone": strip_number("phone")}
    text = {c: null_sentinel(stripped.get(c, F.col(c))).alias(c) for c in ACCOUNT_TEXT}
    return [
        F.col("entity"),
        F.col("file_path"),
        F.col("row_no"),
        F.when(is_numeric_text("serial_no"), F.col("serial_no")).alias("serial_no"),
        text["account_type"], text["account_alias"], text["provider_name"], text["holder"],
        text["account_no"], text["login"], text["phone"], text["province"], text["city"],
        text["credit_grade"],
        numeric_text("price").alias("price"),
        parse_text_date(null_sentinel("purchase_date")).alias("purchase_date"),
        text["status"], text["card_bank"], text["handler"], text["memo"],
    ]


def clean_accounts(account_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Rows with an alias; numbers stripped, sentinel texts NULL, price and date parsed.

    ``serial_no`` is kept only when it is numeric text; ``price`` is parsed the
    same way, and ``purchase_date`` only from complete dates.
    """
    rows = attach_workbooks(account_rows.filter(F.col("account_alias").isNotNull()), workbooks)
    out = rows.select(*_account_columns())
    # One output row per account row: the listing has one row per file.
    return derived_from(out, account_rows)


def current_accounts(account_rows: DataFrame, workbooks: DataFrame, as_of) -> DataFrame:
    """The account dimension at ``as_of``: clean accounts of the latest workbook per file name."""
    sources = latest_account_files(workbooks, as_of)
    return clean_accounts(account_rows, derived_from(sources.select("file_path", "entity", "period"), workbooks))
