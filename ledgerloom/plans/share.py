"""Loading a share: from workbook files to the sheet tables that all other jobs read.

Every workbook is opened once.  What was decoded is kept in a staging table, from
which the five sheet tables are written.  They land as ``<dest>/<name>.parquet``
beside the listing ``workbook_files`` and ``load_errors``, so ``dest`` can be used as
the input folder of the table jobs as it is.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.constants import BALANCE_SHEETS, LEDGER_SHEETS, REPORT_SHEET
from ledgerloom.functions.dates import is_day_header
from ledgerloom.functions.text import numeric_text
from ledgerloom.session import discard_folder, fresh_folder
from ledgerloom.sources.decode import ACCOUNTS_SHEET, DAILY_SHEETS, MISSING_SHEET, OPERATIONS_SHEET, SHEET_ROWS_SCHEMA, decode_contents, sheet_tables
from ledgerloom.sources.sinks import overwrite_folder, run_all
from ledgerloom.sources.tables import spread
from ledgerloom.sources.workbooks import discover_workbooks, is_workbook

LISTING = {"file_path": "string", "folder": "string", "file_name": "string", "size_bytes": "bigint", "modified_at": "timestamp_ntz"}
TOTAL = "decimal(38,4)"
DAY_HEADER = "日期"
# The staging table is split by the sheet table that rows belong to.
_TARGETS = {
    "ledger_rows": LEDGER_SHEETS, "balance_rows": BALANCE_SHEETS, "report_rows": (REPORT_SHEET,),
    "operation_rows": (OPERATIONS_SHEET,), "account_rows": (ACCOUNTS_SHEET,),
}


def _target() -> Column:
    target = F.when(F.col("error").isNotNull(), "errors")
    for name, sheets in _TARGETS.items():
        target = target.when(F.col("sheet").isin(*sheets), name)
    return target


def _is_amount(cell: Column) -> Column:
    """Whether a cell counts in its sheet's total: under the amount header, in the daily report under any day."""
    header = F.when(F.col("sheet").isin(*BALANCE_SHEETS), "期末金额").otherwise("金额")
    return F.when(F.col("sheet") == REPORT_SHEET, is_day_header(cell["header"])).otherwise(cell["header"] == header)


def sheet_totals(rows: DataFrame) -> DataFrame:
    """Per workbook and sheet: rows with a value under a header, the total of its amounts, and its first and last day.

    Amounts are numbers and numeric text, each rounded to 4 decimals; days are date cells.
    Without any, total and days are NULL.
    """
    filled = F.exists("cells", lambda c: (F.trim(c["header"]) != "") & (c["value"] != ""))
    amounts = F.filter(F.transform(F.filter("cells", _is_amount), lambda c: numeric_text(c["value"], TOTAL)), lambda x: x.isNotNull())
    total = F.aggregate(amounts, F.lit(0).cast(TOTAL), lambda a, b: (a + b).cast(TOTAL))
    days = F.transform(
        F.filter("cells", lambda c: (c["header"] == DAY_HEADER) & (c["kind"] == "date")), lambda c: F.to_date(F.substring(c["value"], 1, 10))
    )
    return (
        rows.select("file_path", "sheet", filled.alias("filled"), F.when(F.size(amounts) > 0, total).alias("total"), days.alias("days"))
        .groupBy("file_path", "sheet").agg(
            F.count_if("filled").alias("rows"), F.sum("total").cast(TOTAL).alias("amount_total"),
            F.min(F.array_min("days")).alias("first_day"), F.max(F.array_max("days")).alias("last_day"),
        )
    )


def _listing(files: DataFrame) -> DataFrame:
    """The share listing of ``files``; what they don't tell is NULL, sizes come from the contents."""
    size = F.col("size_bytes") if "size_bytes" in files.columns else F.octet_length("content")
    known = {"size_bytes": size, **{c: F.col(c) for c in LISTING if c in files.columns and c != "size_bytes"}}
    return files.select(*(known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in LISTING.items()))


def load_share_tables(files: DataFrame, dest: str) -> DataFrame:
    """Open every workbook of ``files`` and write the sheet tables under ``dest``; one row per workbook and sheet.

    ``files`` hold ``file_path``, ``folder``, ``file_name`` and ``content``, as
    :func:`~ledgerloom.sources.decode.share_files` reads them.  ``status`` is 'loaded',
    'missing' for a sheet that its workbook lacks, and 'unreadable' for a damaged sheet and
    for all sheets of a damaged, cut-off or empty file.  Whatever is damaged leaves everything
    else loaded, and has a row in ``load_errors``.
    """
    spark, dest = files.sparkSession, dest.rstrip("/")
    workbooks = discover_workbooks(files)
    stage = fresh_folder(spark, "decoded")
    contents = spread(files.filter(is_workbook(F.col("file_name"))).select("file_path", "content"))
    decoded = decode_contents(contents, expected=DAILY_SHEETS).withColumn("target", _target())
    decoded.write.partitionBy("target").parquet(stage)
    rows = spark.read.schema(f"{SHEET_ROWS_SCHEMA}, target string").parquet(stage)
    errors = rows.filter("target = 'errors'").select("file_path", "sheet", "error")
    tables = {name: sheet_tables(rows.filter(F.col("target") == name))[name] for name in _TARGETS}

    # A damaged file counts for every sheet.
    per_sheet = workbooks.select("file_path", "entity", "period", F.explode(F.array(*map(F.lit, DAILY_SHEETS))).alias("sheet"))
    failed = errors.select("file_path", F.explode(F.when(F.col("sheet").isNull(), F.array(*map(F.lit, DAILY_SHEETS))).otherwise(F.array("sheet"))).alias("sheet"), "error")
    reason = F.when(F.col("error") == MISSING_SHEET, "missing").otherwise("unreadable")
    summary = (
        per_sheet.join(failed, ["file_path", "sheet"], "left").join(sheet_totals(rows.filter("target != 'errors'")), ["file_path", "sheet"], "left")
        .select(
            "file_path", "entity", "period", "sheet", F.when(F.col("error").isNull(), "loaded").otherwise(reason).alias("status"),
            F.coalesce("rows", F.lit(0)).alias("rows"), "amount_total", "first_day", "last_day",
        )
    )
    rejected = errors.join(workbooks.select("file_path", "period"), "file_path").select(
        "file_path", "sheet", F.lit(None).cast("int").alias("row_no"),
        F.when(F.col("error") == MISSING_SHEET, "missing_sheet").when(F.col("sheet").isNull(), "unreadable_workbook").otherwise("unreadable_sheet").alias("reason"),
        F.when(F.col("error") != MISSING_SHEET, F.col("error")).alias("detail"), "period",
    )
    written = {**tables, "workbook_files": _listing(files), "load_errors": rejected, "load_summary": summary}
    run_all(spark, [lambda name=name, table=table: overwrite_folder(table, f"{dest}/{name}.parquet") for name, table in written.items()])
    discard_folder(spark, stage)
    return spark.read.parquet(f"{dest}/load_summary.parquet")


def load_share(spark: SparkSession, root: str) -> DataFrame:
    """Load the workbook files kept in the table ``workbook_contents``; status and totals per workbook and sheet."""
    return load_share_tables(spark.read.parquet(f"{root.rstrip('/')}/workbook_contents.parquet"), fresh_folder(spark, "share"))
