"""Ledger cleaning: six transaction sheets into one typed ledger, with expense memos parsed.

Expense memos dated from the cutover day on follow a slash layout, upper-cased:

* long layout ``sub4/quantity/unit_price/duration/counterparty/note``, where a note
  of the form ``text*<amount><currency>*<rate>`` also yields foreign-currency fields;
* short layout ``sub4/counterparty/note`` for commission, fraud-loss and deposit
  subjects.

Older memos are free text and stay as typed.  Rows that cannot be parsed are
not dropped silently: they go to the load-error table with a reason, and the
rest of their sheet still loads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.constants import (
    EXPENSE_CUTOVER,
    EXPENSE_SHEET,
    LEDGER_SHEETS,
    PACKAGE_WORD,
    PREPAID_WORD,
    SHORT_MEMO_SUBJECTS,
)
from ledgerloom.functions.text import (
    MEMO_RATE,
    MONEY,
    comma_number,
    first_unsigned_number,
    integer_text,
    is_numeric_text,
    numeric_text,
    without_commas,
)
from ledgerloom.functions.cache import per_application
from ledgerloom.sources.workbooks import attach_workbooks

LEDGER_COLUMNS = [
    "file_path", "sheet", "row_no", "entity", "period", "serial_no", "txn_date",
    "subject_l1", "subject_l2", "subject_l3", "account_alias", "provider_name",
    "amount", "txn_count", "user_count", "own_card", "other_card", "txn_type",
    "handler", "memo", "subject_l4", "quantity", "unit_price", "duration",
    "counterparty", "note", "prepaid", "package", "currency", "foreign_amount",
    "memo_rate",
]

EXPENSE_COLUMNS = [
    "file_path", "row_no", "entity", "period", "txn_date", "subject_l3", "amount",
    "memo", "subject_l4", "quantity", "unit_price", "duration", "counterparty",
    "note", "prepaid", "package", "currency", "foreign_amount", "memo_rate",
]

ERROR_COLUMNS = ["file_path", "sheet", "row_no", "reason", "detail"]

_SHORT_PATTERN = "|".join(SHORT_MEMO_SUBJECTS)


@per_application
def _typed_columns():
    """The three projections of :func:`_typed`, built once per application."""
    c = F.col
    stage1 = [
        F.to_date("txn_date").alias("_d"),
        F.upper("memo").alias("_mu"),
        F.split(F.upper("memo"), "/").alias("_mp"),
        F.coalesce(F.col("subject_l3").rlike(_SHORT_PATTERN), F.lit(False)).alias("_short"),
    ]
    stage2 = [
        ((c("sheet") == EXPENSE_SHEET) & (c("_d") >= F.lit(EXPENSE_CUTOVER))).alias("_structured"),
        F.get(c("_mp"), 5).alias("_lnote"),
    ]
    stage3 = [
        (c("_structured") & ~c("_short")).alias("_long"),
        (c("_structured") & c("_short")).alias("_shortl"),
        F.split(without_commas(c("_lnote")), r"\*").alias("_sp"),
        F.coalesce(c("_lnote").contains("*"), F.lit(False)).alias("_star"),
    ]
    is_long, is_short, structured = c("_long"), c("_shortl"), c("_structured")
    star_ok = c("_star") & (F.size(c("_sp")) >= 3)
    mp = c("_mp")

    def long_only(x):
        return F.when(is_long, x)

    reject = (
        F.when(structured & c("subject_l3").isNull(), "expense_no_subject")
        .when(is_short & c("memo").isNull(), "expense_no_memo")
        .when(is_long & c("_star") & ~star_ok, "note_one_star")
    )
    foreign = is_long & star_ok
    # Quantity, unit price and duration.  As one array, so that the code Spark generates for a
    # row stays short enough to be compiled; beyond 8,000 bytes Java interprets it.
    numbers = long_only(F.transform(F.slice(mp, 2, 3), lambda part: comma_number(part)))
    final = [
        c("file_path"),
        c("sheet"),
        c("row_no"),
        c("entity"),
        c("period"),
        c("serial_no"),
        c("_d").alias("txn_date"),
        c("subject_l1"),
        c("subject_l2"),
        c("subject_l3"),
        c("account_alias"),
        c("provider_name"),
        numeric_text("amount").alias("amount"),
        integer_text("txn_count").alias("txn_count"),
        integer_text("user_count").alias("user_count"),
        c("own_card"),
        c("other_card"),
        c("txn_type"),
        c("handler"),
        F.when(structured, c("_mu")).otherwise(c("memo")).alias("memo"),
        F.when(is_long | is_short, F.get(mp, 0)).alias("subject_l4"),
        F.get(numbers, 0).alias("quantity"),
        F.get(numbers, 1).alias("unit_price"),
        F.get(numbers, 2).alias("duration"),
        F.when(is_long, F.get(mp, 4)).when(is_short, F.get(mp, 1)).alias("counterparty"),
        F.when(is_long, c("_lnote")).when(is_short, F.get(mp, 2)).alias("note"),
        long_only(F.when(c("_lnote").contains(PREPAID_WORD), F.lit("Y"))).alias("prepaid"),
        long_only(F.when(c("_lnote").contains(PACKAGE_WORD), F.lit("Y"))).alias("package"),
        F.when(foreign, F.regexp_replace(F.get(c("_sp"), 1), r"[\p{Nd}()+?:.]", "")).alias("currency"),
        F.when(foreign, first_unsigned_number(F.get(c("_sp"), 1), MONEY)).alias("foreign_amount"),
        F.when(foreign, first_unsigned_number(F.get(c("_sp"), 2), MEMO_RATE)).alias("memo_rate"),
        reject.alias("_reject"),
        ((c("sheet") == EXPENSE_SHEET) & c("_d").isNull()).alias("_undated_expense"),
    ]
    return stage1, stage2, stage3, final


def _typed(rows: DataFrame) -> DataFrame:
    """Typed ledger columns plus the expense parse of every row.

    The memo is upper-cased and split once in a first projection and the
    parsed fields read that array, so the split is not repeated per field.
    ``_reject`` is the load-error reason of a structured expense row, NULL
    for a good row.
    """
    stage1, stage2, stage3, final = _typed_columns()
    return rows.select("*", *stage1).select("*", *stage2).select("*", *stage3).select(*final)


def typed_ledger_rows(ledger_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Ledger sheet rows of discovered workbooks with a numeric amount, typed and parsed."""
    rows = ledger_rows.filter(F.col("sheet").isin(*LEDGER_SHEETS) & is_numeric_text("amount"))
    return _typed(attach_workbooks(rows, workbooks))


def clean_ledger(ledger_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One typed ledger table from the six transaction sheets of all given workbooks.

    Rows whose amount is not plain numeric text are dropped; undated expense
    rows and expense rows sent to the load errors are left out.
    """
    typed = typed_ledger_rows(ledger_rows, workbooks)
    return typed.filter(F.col("_reject").isNull() & ~F.col("_undated_expense")).select(*LEDGER_COLUMNS)


def ledger_from_typed(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("_reject").isNull() & ~F.col("_undated_expense")).select(*LEDGER_COLUMNS)


def ledger_errors_from_typed(typed: DataFrame) -> DataFrame:
    return typed.filter(F.col("_reject").isNotNull()).select(
        "file_path", "sheet", "row_no", F.col("_reject").alias("reason"),
        F.lit(None).cast("string").alias("detail"), "period",
    )


def ledger_errors(ledger_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Expense rows that cannot be parsed, with the reason (plus their period)."""
    rows = ledger_rows.filter((F.col("sheet") == EXPENSE_SHEET) & is_numeric_text("amount"))
    return ledger_errors_from_typed(_typed(attach_workbooks(rows, workbooks)))


def parse_expenses(ledger_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Dated expense rows with numeric amounts and their parsed memo fields."""
    rows = ledger_rows.filter((F.col("sheet") == EXPENSE_SHEET) & is_numeric_text("amount"))
    typed = _typed(attach_workbooks(rows, workbooks))
    return typed.filter(
        F.col("_reject").isNull() & F.col("txn_date").isNotNull()
    ).select(*EXPENSE_COLUMNS)
