"""Adding workbook files to a stored warehouse, without rebuilding it from the share.

A workbook takes the place of everything stored for its entity and month; all other
rows stay as they are, restated months included.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import DEFAULT_AS_OF
from ledgerloom.functions.dates import as_date, period_of_folder, shift_month
from ledgerloom.operators.currency import convert
from ledgerloom.plans.conversion import MEASURES, hot_table, loaded
from ledgerloom.plans.jobs import (
    FACT_TABLES, SUMMARY_AMOUNT, StoredTiers, Warehouse, dimension_accounts, month_alerts, period_errors,
    publish_mart_datasets, settled, store_closed, store_hot, store_missing_months,
)
from ledgerloom.plans.share import load_share_tables
from ledgerloom.plans.tiers import hot_months
from ledgerloom.session import fresh_folder
from ledgerloom.sources.sinks import current_folder, read_current, replace_periods, replace_table, run_all
from ledgerloom.sources.tables import Inputs, bounded_broadcast
from ledgerloom.sources.workbooks import discover_workbooks

MAPPINGS = ("entity_map", "provider_map", "subject_map", "fx_rates")
ENTITY_MONTH = ["entity", "period"]


def merge_periods(spark: SparkSession, log: str, periods, merge, store) -> None:
    """Replace months of a table by what ``merge()`` makes of their present rows.

    The merged months are first written in full to ``log``.  A run that stops while
    ``store(rows, periods)`` replaces them loses nothing: the next one starts by storing the log.
    """
    if current_folder(spark, log):
        left = read_current(spark, log)
        months = [r[0] for r in left.select("period").distinct().collect()]
        if months:
            store(left, months)
            replace_table(left.limit(0), log)
    if not periods:
        return
    replace_table(merge(), log)
    merged = read_current(spark, log)
    store(merged, periods)
    replace_table(merged.limit(0), log)


def _added_inputs(spark, inputs: Inputs, folder: str, summary: DataFrame) -> Inputs:
    """The sheet tables in ``folder``, limited to workbooks without a damaged sheet, beside the mappings of ``inputs``."""
    readable = summary.groupBy("file_path").agg(F.every(F.col("status") != "unreadable").alias("whole")).filter("whole")
    listing = spark.read.parquet(f"{folder}/workbook_files.parquet").join(readable.select("file_path"), "file_path", "left_semi")
    return Inputs(spark, folder, {name: inputs.table(name) for name in MAPPINGS} | {"workbook_files": listing})


def add_workbooks(inputs: Inputs, files: DataFrame, warehouse: str, dest: str, as_of=DEFAULT_AS_OF, periods=None) -> DataFrame:
    """Add the workbooks of ``files`` to ``warehouse`` and publish the analyst datasets under ``dest``.

    ``files`` are as :func:`~ledgerloom.plans.share.load_share_tables` takes them; only those of
    ``periods`` (default: all up to the month of ``as_of``) are opened.  Several workbooks of an
    entity and month all count.  One with any damage changes no table but ``load_errors``.
    ``inputs`` are the share's own tables, from which accounts are rebuilt together with the
    added ones.  The warehouse must hold the hot months of ``as_of``.  Returns rows, those from
    ``files`` among them, and totals per table, tier and period; running again changes nothing.
    """
    spark, wh, stored = files.sparkSession, Warehouse(files.sparkSession, warehouse), StoredTiers(inputs, warehouse)
    month = period_of_folder("folder")
    wanted = files.filter(month <= F.lit(shift_month(as_of, 0)))
    if periods is not None:
        wanted = wanted.filter(month.isin([as_date(p) for p in periods]))
    folder = fresh_folder(spark, "added")
    summary = load_share_tables(wanted, folder)
    added = _added_inputs(spark, inputs, folder, summary)
    workbooks = discover_workbooks(added.workbook_files)
    replaced = bounded_broadcast(workbooks.select(*ENTITY_MONTH).distinct(), bound_by=added.workbook_files)
    months = sorted(r[0] for r in workbooks.select("period").distinct().collect())
    closed = [p for p in months if p not in hot_months(as_of)]

    def others(df):
        return df.join(replaced, ENTITY_MONTH, "left_anti")

    def fact(table):
        def step():
            store_hot(others(read_current(spark, wh.hot(table))).unionByName(hot_table(added, table, as_of)), wh, table)
            new = convert(loaded(added, table, closed), inputs.entity_map, inputs.fx_rates, MEASURES[table])

            def merge():
                return others(wh.read(wh.closed(table), new.schema).filter(F.col("period").isin(closed))).unionByName(new)

            merge_periods(spark, f"{wh.root}/merging/{table}", closed, merge, lambda rows, p: store_closed(rows, wh, table, p))

        return step

    def error_step():
        opened = summary.select("file_path", "period").distinct()
        loaded_months = sorted(r[0] for r in opened.select("period").distinct().collect())
        of_files = spark.read.parquet(f"{folder}/load_errors.parquet")
        new = period_errors(added, months).unionByName(of_files)
        entity = F.substring_index(F.substring_index("file_path", "/", -1), ".", 1)

        def merge():
            known = wh.read(wh.load_errors, new.schema).filter(F.col("period").isin(loaded_months))
            kept = others(known.withColumn("entity", entity)).drop("entity")
            return kept.join(opened.select("file_path"), "file_path", "left_anti").unionByName(new)

        merge_periods(spark, f"{wh.root}/merging/load_errors", loaded_months, merge, lambda rows, p: replace_periods(rows, wh.load_errors, p))

    def alert_step():
        new, current = month_alerts(added, as_of)

        def merge():
            return others(wh.read(wh.alerts, new.schema).filter(F.col("period") == F.lit(current))).unionByName(new)

        merge_periods(spark, f"{wh.root}/merging/alerts", [current], merge, lambda rows, p: replace_periods(rows, wh.alerts, p))

    def account_step():
        kept = others(discover_workbooks(inputs.workbook_files)).select("file_path")
        listing = inputs.workbook_files.join(kept, "file_path", "left_semi").unionByName(added.workbook_files)
        both = Inputs(spark, inputs.root, {"workbook_files": listing, "account_rows": inputs.account_rows.unionByName(added.account_rows)})
        replace_table(dimension_accounts(both, as_of), wh.accounts)

    run_all(spark, [fact(t) for t in FACT_TABLES] + [error_step, alert_step, account_step])
    publish_mart_datasets(spark, inputs, dest, as_of, warehouse)
    paths = bounded_broadcast(added.workbook_files.select("file_path", F.lit(True).alias("added")), bound_by=added.workbook_files)
    return settled([_totals(stored.table(t).join(paths, "file_path", "left"), t) for t in FACT_TABLES])


def _totals(df: DataFrame, table: str) -> DataFrame:
    amount = SUMMARY_AMOUNT[table]
    return df.groupBy("tier", "period").agg(
        F.count(F.lit(1)).alias("rows"), F.count("added").alias("inbox_rows"),
        F.sum(amount).cast("decimal(38,4)").alias("amount_total"),
        F.sum(f"{amount}_converted").cast("decimal(38,8)").alias("converted_total"),
    ).select(F.lit(table).alias("table_name"), "tier", "period", "rows", "inbox_rows", "amount_total", "converted_total")


def add_inbox_workbooks(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, periods=None) -> DataFrame:
    """A warehouse of the share's workbooks, with those of ``workbook_contents`` added to it."""
    inputs, folder = Inputs(spark, root), fresh_folder(spark, "inbox")
    store_missing_months(spark, inputs, f"{folder}/warehouse", as_of)
    files = spark.read.parquet(f"{inputs.root}/workbook_contents.parquet")
    return add_workbooks(inputs, files, f"{folder}/warehouse", f"{folder}/marts", as_of, periods)
