"""Table jobs: re-runs, restarts, per-period replacement and publishing."""

import datetime as dt
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from oracle import data_dir, rows_of_spark
from ledgerloom.plans import jobs
from ledgerloom.plans.conversion import closed_table
from ledgerloom.session import shared_folder
from ledgerloom.sources.sinks import current_folder, publish_folder, read_current, replace_periods, replace_table
from ledgerloom.sources.tables import Inputs

AS_OF = dt.date(2023, 6, 15)


def snapshot(spark, path):
    return sorted(rows_of_spark(spark.read.parquet(path)), key=repr)


@pytest.fixture(scope="module")
def inputs(spark):
    return Inputs(spark, data_dir("sf0.001"))


def test_refresh_hot_rerun_writes_identical_tables(spark, inputs, scratch):
    first = sorted(rows_of_spark(jobs.refresh_hot_tables(spark, inputs, scratch, AS_OF)), key=repr)
    wh = jobs.Warehouse(spark, scratch)
    before = {t: snapshot(spark, current_folder(spark, wh.hot(t))) for t in jobs.FACT_TABLES}
    second = sorted(rows_of_spark(jobs.refresh_hot_tables(spark, inputs, scratch, AS_OF)), key=repr)
    assert first == second
    assert {t: snapshot(spark, current_folder(spark, wh.hot(t))) for t in jobs.FACT_TABLES} == before
    periods = {r[2] for r in first if r[0] != "accounts"}
    assert periods <= {"2023-06-01", "2023-05-01"}
    assert {r[0] for r in first} == {"ledger", "balance", "daily_report", "operations", "accounts"}
    errors = wh.read(wh.load_errors, jobs._schema(spark, jobs.ERROR_SCHEMA))
    expected = jobs.period_errors(inputs, [dt.date(2023, 6, 1), dt.date(2023, 5, 1)])
    assert sorted(rows_of_spark(errors.select(*expected.columns)), key=repr) == sorted(
        rows_of_spark(expected), key=repr)


def test_close_twice_equals_close_once(spark, inputs, scratch):
    jobs.close_period_tables(spark, inputs, scratch, AS_OF)
    wh = jobs.Warehouse(spark, scratch)
    once = {t: snapshot(spark, wh.closed(t)) for t in jobs.FACT_TABLES}
    jobs.close_period_tables(spark, inputs, scratch, AS_OF)
    assert {t: snapshot(spark, wh.closed(t)) for t in jobs.FACT_TABLES} == once
    balances = spark.read.parquet(wh.closed("balance"))
    expected = closed_table(inputs, "balance", dt.date(2023, 4, 1))
    assert sorted(rows_of_spark(balances.select("closing_converted")), key=repr) == sorted(
        rows_of_spark(expected.select("closing_converted")), key=repr)


def test_close_leaves_other_periods(spark, inputs, scratch):
    jobs.reload_tables(spark, inputs, scratch, ["2023-03"])
    wh = jobs.Warehouse(spark, scratch)
    march = snapshot(spark, wh.closed("ledger"))
    jobs.close_period_tables(spark, inputs, scratch, AS_OF)
    kept = spark.read.parquet(wh.closed("ledger")).filter(F.col("period") == "2023-03-01")
    assert sorted(rows_of_spark(kept.select(*spark.read.parquet(wh.closed("ledger")).columns)), key=repr) == march


def test_reload_empties_listed_period_without_workbooks(spark, inputs, scratch):
    wh = jobs.Warehouse(spark, scratch)
    jobs.reload_tables(spark, inputs, scratch, ["2023-03", "2023-04"])
    assert spark.read.parquet(wh.closed("ledger")).filter(F.col("period") == "2023-04-01").count() > 0
    # A share listing without the April workbooks: reloading April must leave it empty.
    files = inputs.workbook_files.filter(~F.col("folder").isin("2023-4"))
    trimmed = Inputs(spark, inputs.root, tables={"workbook_files": files})
    summary = jobs.reload_tables(spark, trimmed, scratch, ["2023-04"]).collect()
    assert summary == []
    assert spark.read.parquet(wh.closed("ledger")).filter(F.col("period") == "2023-04-01").count() == 0
    assert spark.read.parquet(wh.closed("ledger")).filter(F.col("period") == "2023-03-01").count() > 0


def test_backfill_restart_gives_same_tables(spark, inputs, scratch):
    wh = jobs.Warehouse(spark, scratch)
    # A stopped run: only the first part of the range was written.
    jobs.backfill_tables(spark, inputs, scratch, "2021-07", "2022-02")
    full = jobs.backfill_tables(spark, inputs, scratch, "2021-07", "2023-04")
    after_restart = {t: snapshot(spark, wh.closed(t)) for t in ("ledger", "balance", "daily_report")}
    again = jobs.backfill_tables(spark, inputs, scratch, "2021-07", "2023-04")
    assert {t: snapshot(spark, wh.closed(t)) for t in ("ledger", "balance", "daily_report")} == after_restart
    assert sorted(rows_of_spark(full), key=repr) == sorted(rows_of_spark(again), key=repr)


def test_backfill_rate_months_must_pair(spark, inputs, scratch):
    with pytest.raises(ValueError):
        jobs.backfill_tables(spark, inputs, scratch, "2023-03", "2023-04", ["2023-01"])


def test_restate_twice_starts_from_originals(spark, inputs, scratch):
    jobs.close_period_tables(spark, inputs, scratch, dt.date(2023, 5, 20))
    wh = jobs.Warehouse(spark, scratch)
    once = sorted(rows_of_spark(jobs.restate_table(spark, inputs, scratch, "balance", "2023-01", "2023-03")), key=repr)
    twice = sorted(rows_of_spark(jobs.restate_table(spark, inputs, scratch, "balance", "2023-01", "2023-03")), key=repr)
    assert once == twice
    assert spark.read.parquet(wh.closed("balance")).count() == len(once)


def test_publish_marts_overwrites_datasets(spark, inputs, scratch):
    first = sorted(rows_of_spark(jobs.publish_mart_datasets(spark, inputs, scratch, AS_OF)), key=repr)
    second = sorted(rows_of_spark(jobs.publish_mart_datasets(spark, inputs, scratch, AS_OF)), key=repr)
    assert first == second
    assert {r[0] for r in first} == {"Daily", "ThirdParty", "log", "Operation"}
    for name in ("Daily", "ThirdParty", "log", "Operation"):
        total = sum(int(r[2]) for r in first if r[0] == name)
        assert spark.read.parquet(f"{scratch}/{name}").count() == total


def test_publishing_writes_each_dataset_once(spark, inputs, scratch):
    checkpoints = Path(urlparse(shared_folder(spark)).path)
    before = set(checkpoints.glob("rdd-*"))
    jobs.publish_mart_datasets(spark, inputs, scratch, AS_OF)
    # Only the counts returned are settled; no dataset is stored a second time on its way.
    assert len(set(checkpoints.glob("rdd-*")) - before) == 1
    assert {p.name for p in Path(scratch).iterdir()} == {"Daily", "ThirdParty", "log", "Operation"}


def test_published_folder_keeps_its_rows_until_the_new_ones_are_written(spark, scratch):
    path = f"{scratch}/numbers"
    publish_folder(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_folder(broken, path)
    assert spark.read.parquet(path).count() == 5
    assert [p.name for p in Path(scratch).iterdir()] == ["numbers"]
    publish_folder(spark.range(3), path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]
    assert Path(path, "_SUCCESS").exists()


def _with_duplicate_rate(spark, inputs, month):
    from decimal import Decimal

    extra = spark.createDataFrame([(dt.date.fromisoformat(month), "林吉特", Decimal("9.9"))],
                                  "rate_month date, currency string, rate decimal(18,6)")
    return Inputs(spark, inputs.root, tables={"fx_rates": inputs.fx_rates.unionByName(extra)})


def test_refresh_fails_on_duplicate_needed_rate(spark, inputs, scratch):
    # May 2023 is the rate month of June, a hot month with ringgit rows.
    bad = _with_duplicate_rate(spark, inputs, "2023-05-01")
    with pytest.raises(Exception, match="duplicate exchange rate"):
        jobs.refresh_hot_tables(spark, bad, scratch, AS_OF)


def test_close_fails_on_duplicate_rate_of_its_month(spark, inputs, scratch):
    bad = _with_duplicate_rate(spark, inputs, "2023-03-01")
    with pytest.raises(Exception, match="duplicate exchange rate"):
        jobs.close_period_tables(spark, bad, scratch, AS_OF)
    # A duplicate for a month no job needs changes nothing.
    fine = _with_duplicate_rate(spark, inputs, "2019-01-01")
    assert jobs.close_period_tables(spark, fine, scratch, AS_OF).count() > 0


def test_concurrent_writes_fail_after_the_other_steps_finish(spark, scratch):
    written = []

    def slow_write():
        spark.range(1000).write.mode("overwrite").parquet(f"{scratch}/slow")
        written.append("slow")
        return "slow"

    def failing():
        raise ValueError("step failed")

    with pytest.raises(ValueError, match="step failed"):
        jobs.run_all(spark, [failing, slow_write])
    assert written == ["slow"]
    assert spark.read.parquet(f"{scratch}/slow").count() == 1000
    assert jobs.run_all(spark, [lambda: 1, lambda: 2, slow_write]) == [1, 2, "slow"]


def test_failed_replacement_keeps_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    replace_table(spark.range(5), path)
    old = read_current(spark, path)
    failing = spark.range(900).select(F.when(F.col("id") == 899, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped"):
            replace_table(failing, path)
        assert read_current(spark, path).count() == 5
    replace_table(spark.range(7), path)
    assert (read_current(spark, path).count(), old.count()) == (7, 5)
    replace_table(spark.range(2), path)
    assert read_current(spark, path).count() == 2


def test_months_are_written_once_in_few_files(spark, scratch):
    import glob

    months = [dt.date(2023, m, 1) for m in range(1, 5)]
    drawn = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(i):
        drawn.add(1)
        return i

    period = F.element_at(F.array(*map(F.lit, months)), (F.col("id") % 3 + 1).cast("int"))
    rows = spark.range(0, 3000, 1, 20).select(counted("id").alias("id"), period.alias("period"))
    replace_periods(rows, scratch, months)
    assert drawn.value == 3000
    assert [len(glob.glob(f"{scratch}/period={m}/*.parquet")) for m in months] == [1, 1, 1, 0]
    replace_periods(rows.filter("id < 0"), scratch, months[:1])
    assert {r.period for r in spark.read.parquet(scratch).select("period").distinct().collect()} == set(months[1:3])


@pytest.mark.parametrize("table", jobs.FACT_TABLES)
def test_only_wanted_months_are_scanned(spark, inputs, table):
    plan = closed_table(inputs, table, dt.date(2023, 4, 1))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(file_path,/share/accounts/2023-4/)" in plan


def test_caught_up_months_have_their_load_errors(spark, inputs, scratch):
    jobs.catch_up_tables(spark, inputs, scratch, AS_OF)
    wh = jobs.Warehouse(spark, scratch)
    stored = wh.read(wh.load_errors, jobs._schema(spark, jobs.ERROR_SCHEMA)).filter("period < '2023-05-01'")
    wanted = jobs.period_errors(inputs, None).filter("period < '2023-05-01'")
    assert wanted.count() > 0 and sorted(rows_of_spark(stored.select(wanted.columns))) == sorted(rows_of_spark(wanted))
