"""Approximate queries against exact brute-force results."""

import math

from pyspark.sql import functions as F

from oracle import data_dir
from ledgerloom.operators.ledger import clean_ledger
from ledgerloom.plans import reports
from ledgerloom.sources.tables import Inputs
from ledgerloom.sources.workbooks import discover_workbooks


def test_distinct_cards_within_tolerance(spark):
    root = data_dir("sf0.01")
    inputs = Inputs(spark, root)
    led = clean_ledger(inputs.ledger_rows, discover_workbooks(inputs.workbook_files)).filter(
        F.col("other_card").isNotNull())
    exact = {
        (r[0], r[1]): r[2]
        for r in led.groupBy("entity", "period").agg(F.count_distinct(F.regexp_replace("other_card", r"[ \t\r\n]", ""))).collect()
    }
    approx = {(r[0], r[1]): r[2] for r in reports.approx_distinct_cards(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_sketch_is_exact_for_small_and_close_for_large(spark):
    df = spark.range(0, 5000).select((F.col("id") % 50).alias("g"), F.col("id").cast("string").alias("v"))
    small = df.filter(F.col("g") < 49).groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 14)).alias("n"))
    assert {r[1] for r in small.collect()} == {100}
    big = spark.range(0, 200000).select(F.col("id").cast("string").alias("v"))
    n = big.agg(F.hll_sketch_estimate(F.hll_sketch_agg("v", 14))).collect()[0][0]
    assert abs(n - 200000) <= 0.05 * 200000


def exact_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values):
        if i + 1 >= need:
            return v
    return values[-1]


def test_amount_quantiles_within_two_percent(spark):
    root = data_dir("sf0.01")
    inputs = Inputs(spark, root)
    led = clean_ledger(inputs.ledger_rows, discover_workbooks(inputs.workbook_files))
    groups = {}
    for subject, amount in led.select("subject_l3", "amount").collect():
        groups.setdefault(subject, []).append(float(amount))
    got = {r[0]: r for r in reports.approx_amount_quantiles(spark, root).collect()}
    assert got.keys() == groups.keys()
    for subject, values in groups.items():
        row = got[subject]
        assert row["lines"] == len(values)
        for q, est in ((0.5, row["p50"]), (0.95, row["p95"])):
            want = exact_quantile(values, q)
            assert math.isclose(est, want, rel_tol=0.02, abs_tol=1e-9), (subject, q, est, want)
