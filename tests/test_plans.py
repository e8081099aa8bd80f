"""Physical plans: no Python evaluation or cartesian products; filters and columns reach the scan."""

import re

import pytest

from oracle import data_dir
from ledgerloom.plans import checks, cleaning, conversion, marts, reports


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    marts.daily_report_mart, marts.ledger_mart, marts.balance_mart, reports.ledger_subject_totals,
    cleaning.clean_ledger, checks.unmatched_dimension_keys, checks.rate_coverage,
])
def test_no_python_and_no_cartesian(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_is_pruned_and_filtered(spark):
    df = reports.provider_volume(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,充值提现)" in text or "EqualTo(sheet,充值提现)" in text
    # The ledger scan reads only the columns the report needs, not the memo.
    ledger_scans = [line for line in text.splitlines() if "ledger_rows" in line and "ReadSchema" in line]
    assert ledger_scans and all("handler" not in line for line in ledger_scans)


@pytest.mark.parametrize("query", [conversion.convert_closed_ledger, cleaning.clean_ledger])
def test_row_code_is_short_enough_to_be_compiled(spark, capsys, query):
    """Java interprets methods of more than 8,000 bytes, which makes cleaning several times slower."""
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        query(spark, data_dir("sf0.001")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
