"""Properties: results do not depend on partitioning; parsing agrees with plain Python."""

import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import data_dir, rows_of_spark
from ledgerloom.functions.text import is_numeric_text, numeric_text
from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.operators.report import reshape_daily_report
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks


def test_results_do_not_depend_on_partitioning(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    wb = discover_workbooks(inputs.workbook_files)
    base_ledger = sorted(rows_of_spark(clean_ledger(inputs.ledger_rows, wb)), key=repr)
    base_report = sorted(rows_of_spark(reshape_daily_report(inputs.report_rows, wb)), key=repr)
    for n in (1, 3, 7):
        # Shuffled row order and a different split of the input rows.
        ledger = inputs.ledger_rows.repartition(n).orderBy(F.rand(n))
        report = inputs.report_rows.repartition(n).orderBy(F.rand(n))
        assert sorted(rows_of_spark(clean_ledger(ledger, wb)), key=repr) == base_ledger
        assert sorted(rows_of_spark(reshape_daily_report(report, wb)), key=repr) == base_report


def test_unpivot_yields_items_times_days(spark):
    inputs = Inputs(spark, data_dir("sf0.001"))
    wb = discover_workbooks(inputs.workbook_files)
    long = reshape_daily_report(inputs.report_rows, wb, trim="from")
    per_row = long.groupBy("file_path", "row_no").count()
    per_file = per_row.groupBy("file_path").agg(F.min("count").alias("lo"), F.max("count").alias("hi"))
    # Every kept row of a sheet has one cell per day column.
    assert per_file.filter(F.col("lo") != F.col("hi")).count() == 0


NUMERIC = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")

cell_text = st.one_of(
    st.from_regex(r"\A ?[+-]?[0-9]{1,8}(\.[0-9]{1,2})? ?\Z"),
    st.from_regex(r"\A[0-9]{1,3}(,[0-9]{3})+(\.[0-9]{2})?\Z"),
    st.text(alphabet="0123456789.,-+ 合计１２x", max_size=8),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(cell_text, min_size=1, max_size=20))
def test_numeric_text_agrees_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [(r[0], r[1]) for r in df.select(is_numeric_text("v"), numeric_text("v")).collect()]
    for text, (ok, value) in zip(texts, got):
        trimmed = text.strip(" ")
        want = NUMERIC.fullmatch(trimmed) is not None and trimmed.isascii()
        assert ok == want, text
        if want:
            assert value == Decimal(trimmed).quantize(Decimal("0.0001")), text
        else:
            assert value is None, text
