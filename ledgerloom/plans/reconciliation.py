"""Comparisons between the sheets of a workbook: ledger against account lists, daily report against ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import CANCELLED
from ledgerloom.functions.text import norm_key
from ledgerloom.operators.accounts import clean_accounts
from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.operators.report import reshape_daily_report
from ledgerloom.sources.tables import Inputs, bounded_broadcast, derived_from, join_dimension
from ledgerloom.sources.workbooks import discover_workbooks

TOTAL = "decimal(38,4)"


def listed_accounts(account_rows: DataFrame, workbooks: DataFrame) -> DataFrame:
    """One row per entity, month and alias: whether every entry is cancelled, and the providers it is listed under.

    ``providers`` is NULL if an entry names none, as the account may then belong to any.
    """
    periods = bounded_broadcast(workbooks.select("file_path", "period"), bound_by=workbooks)
    rows = clean_accounts(account_rows, workbooks).filter(F.col("account_alias").isNotNull()).join(periods, "file_path")
    out = rows.groupBy(norm_key("entity").alias("_entity"), "period", norm_key("account_alias").alias("_alias")).agg(
        F.every(F.coalesce(F.col("status") == CANCELLED, F.lit(False))).alias("cancelled"),
        F.when(F.every(F.col("provider_name").isNotNull()), F.collect_set(norm_key("provider_name"))).alias("providers"),
    )
    return derived_from(out, account_rows)


def ledger_account_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines that contradict the account list of their own month, one row per line and issue.

    ``not_listed``: no entry for the account; ``cancelled``: all its entries are cancelled;
    ``other_provider``: all its entries name another provider than the line does.
    """
    inputs = Inputs(spark, root)
    workbooks = discover_workbooks(inputs.workbook_files)
    lines = clean_ledger(inputs.ledger_rows, workbooks).filter(F.col("account_alias").isNotNull()).select(
        "file_path", "sheet", "row_no", "entity", "period", "account_alias", "provider_name", "amount",
        norm_key("entity").alias("_entity"), norm_key("account_alias").alias("_alias"),
    )
    accounts = listed_accounts(inputs.account_rows, workbooks)
    held = join_dimension(lines, accounts, ["_entity", "period", "_alias"], bound_by=inputs.account_rows)
    issues = F.array(
        F.when(F.col("cancelled").isNull(), "not_listed"),
        F.when(F.col("cancelled"), "cancelled"),
        F.when(~F.array_contains("providers", norm_key("provider_name")), "other_provider"),
    )
    return held.select(
        "file_path", "sheet", "row_no", F.explode(F.array_compact(issues)).alias("issue"),
        "entity", "period", "account_alias", "provider_name", "amount",
    )


def report_ledger_tieout(spark: SparkSession, root: str) -> DataFrame:
    """Per entity, day and level-3 subject: the ledger's total next to what the daily report shows for it.

    Subjects that only one of the mapping and the ledger knows are left out.  Both sides are
    added up before they meet, so a busy entity costs no more than its days and subjects.
    """
    inputs = Inputs(spark, root)
    workbooks = discover_workbooks(inputs.workbook_files)
    items = inputs.subject_map.select(norm_key("item").alias("_item"), norm_key("subject_l3").alias("subject_l3")).dropna().distinct()
    mapped = bounded_broadcast(items.select("subject_l3").distinct(), bound_by=inputs.subject_map)
    ledger = (
        clean_ledger(inputs.ledger_rows, workbooks)
        .groupBy("entity", F.col("txn_date").alias("day"), norm_key("subject_l3").alias("subject_l3"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast(TOTAL).alias("ledger_amount"))
        .join(mapped, "subject_l3", "left_semi")
    )
    # Lines without a day still show that the ledger uses their subject.
    used = bounded_broadcast(items.join(ledger.select("subject_l3").distinct(), "subject_l3"), bound_by=inputs.subject_map)
    report = (
        reshape_daily_report(inputs.report_rows, workbooks).filter(F.col("amount").isNotNull())
        .withColumn("_item", norm_key("item")).join(used, "_item")
        .groupBy("entity", "day", "subject_l3").agg(F.sum("amount").cast(TOTAL).alias("report_amount"))
    )
    both = ledger.filter(F.col("day").isNotNull()).join(report, ["entity", "day", "subject_l3"], "full")
    return both.filter(F.coalesce("ledger_amount", "report_amount").isNotNull()).select(
        "entity", "day", "subject_l3", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "ledger_amount", "report_amount",
        (F.col("ledger_amount") - F.col("report_amount")).cast(TOTAL).alias("difference"),
    )
