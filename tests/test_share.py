"""Loading workbook files into the sheet tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.plans.share import load_share, load_share_tables
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks
from workbook_files import workbook

DEPOSITS = [
    ["title"],
    ["序号", "日期", "金额", " ", "摘要"],
    [1, (45078,), 1234.5599999999999, None, "a"],
    [2, (45080.75,), "12.345678", None, None],
    ["x", "2023-06-09", "1,000", "lost", None],
    [None, None, None, "under no header", None],
    [4, None, "=3*7=21", None, "#REF!"],
]
REPORT = [["title"], ["项   目", "2023/6/1", "合计", (45079,)], ["三、利润", 5, 100, "7"], ["九、可分配现金", "-", 1, None]]


def files(spark, contents):
    rows = [(f"/share/{folder}/{name}", folder, name, data) for (folder, name), data in contents.items()]
    return spark.createDataFrame(rows, "file_path string, folder string, file_name string, content binary")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables_feed_the_jobs(spark, scratch, folder):
    """The loaded folder is an input folder: the jobs' totals are those that loading reported."""
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "workbook_contents.parquet"))
    summary = load_share_tables(table, scratch)
    assert summary.count() == 11 * discover_workbooks(table).count()
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "ledger_rows.parquet"))
    inputs = Inputs(spark, scratch)
    assert inputs.ledger_rows.select(sorted(given.columns)).dtypes == given.select(sorted(given.columns)).dtypes
    keys = ["file_path", "sheet"]
    ledger = clean_ledger(inputs.ledger_rows, discover_workbooks(inputs.workbook_files)).filter("sheet != '费用'")
    cleaned = ledger.groupBy(*keys).agg(F.sum("amount").cast("decimal(38,4)").alias("amount_total"))
    reported = summary.join(cleaned.select(*keys), keys, "left_semi").select(*keys, "amount_total")
    assert cleaned.count() > 5 and reported.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(reported).count() == 0
