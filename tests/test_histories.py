"""Worked examples of the fee, fund, account-history and profit queries; stored tiers against rebuilt ones."""

import datetime as dt

import builders as b
from oracle import data_dir, rows_of_spark
from ledgerloom.plans import checks, jobs, marts, reports
from ledgerloom.plans.tiers import Tiers
from ledgerloom.sources.tables import Inputs


def book(month, name="acme"):
    return f"/s/2023-{month}/{name}.xlsx"


def day(month, d=1):
    return dt.date(2023, month, d)


def write(scratch, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{scratch}/{name}.parquet")


def test_fee_rates_leave_out_unreadable_cells(spark, scratch):
    def line(row_no, provider, **money):
        return {"file_path": book(6), "sheet": "余额表-三方", "row_no": row_no, "provider_name": provider,
                "balance_date": dt.datetime(2023, 6, 1), "closing": "1", **money}

    write(scratch, workbook_files=b.files(spark, [book(6)]), entity_map=b.entity_map(spark, [("acme", "人民币")]), fx_rates=b.fx_rates(spark, []).limit(0),
          balance_rows=b.table(spark, b.BALANCE_FIELDS, [
              line(3, "pay ", income="100", income_fee="2", outgo="50", outgo_fee="1"),
              line(4, "PAY", income="900", income_fee="?", outgo="0", outgo_fee="0"),
              line(5, None, income="x", income_fee="1", outgo="0", outgo_fee="3"),
          ]))
    got = {r.provider: r for r in reports.provider_fee_rates(spark, scratch).collect()}
    r = got["PAY"]
    assert (r.period, r.lines, r.income_total, r.income_fee_total, r.outgo_total) == (day(6), 2, 100, 2, 50)
    assert (r.income_fee_rate, r.outgo_fee_rate, r.fee_rate) == (0.02, 0.02, 0.02)
    r = got[None]
    assert (r.income_total, r.income_fee_rate, r.outgo_fee_total, r.outgo_fee_rate, r.fee_rate) == (None, None, 3, None, None)


def test_funds_are_carried_forward(spark, scratch):
    def line(month, row_no, amount, subject="hold", sheet="冻结"):
        return {"file_path": book(month), "sheet": sheet, "row_no": row_no, "subject_l2": subject, "amount": amount}

    write(scratch, workbook_files=b.files(spark, [book(m) for m in (1, 3, 4)]), ledger_rows=b.table(spark, b.LEDGER_FIELDS, [
        line(1, 3, "100"), line(1, 4, "20"), line(3, 3, "-50"), line(3, 4, "7", None), line(3, 5, "9", sheet="充值提现")]))
    got = {(r.subject_l2, r.period.month): (r.lines, r.movement, r.outstanding) for r in reports.outstanding_funds(spark, scratch).collect()}
    assert got == {("hold", 1): (2, 120, 120), ("hold", 2): (0, 0, 120), ("hold", 3): (1, -50, 70), ("hold", 4): (0, 0, 70),
                   (None, 3): (1, 7, 7), (None, 4): (0, 0, 7)}


def test_account_runs_end_at_changes_and_gaps(spark, scratch):
    def listed(month, status, row_no=3, provider="bank"):
        return {"file_path": book(month), "row_no": row_no, "account_alias": "a1 ", "provider_name": provider, "status": status}

    write(scratch, workbook_files=b.files(spark, [book(m) for m in range(1, 8)]), account_rows=b.table(spark, b.ACCOUNT_FIELDS, [
        listed(1, "on"), listed(2, "ON "), listed(2, "off", 4), listed(3, None), listed(4, None), listed(6, None), listed(7, None, provider=None)]))
    got = sorted((r.valid_from.month, r.valid_to.month, r.provider_name, r.status) for r in reports.account_history(spark, scratch).collect())
    assert got == [(1, 2, "BANK", "ON"), (3, 4, "BANK", None), (6, 6, "BANK", None), (7, 7, None, None)]


def test_profit_next_to_operations(spark, scratch):
    def sold(row_no, date, amount):
        return {"file_path": book(6), "row_no": row_no, "op_date": date, "amount": amount}

    write(scratch, workbook_files=b.files(spark, [book(6)]),
          operation_rows=b.table(spark, b.OPERATION_FIELDS, [
              sold(3, "2023/6/1", "30"), sold(4, "2023-06-01", "10"), sold(5, "2023/6/2", "5"), sold(6, "2023/6/4", "8"), sold(7, "合计", "99")]),
          report_rows=b.report(spark, book(6), ["2023/6/1", "2023/6/2", "2023/6/3", "2023/6/1"], [
              (3, "三、利润", ["40", "6", "1", "7"]), (4, "三、利润", ["1", "1", "1", "1"]),
              (5, "九、可分配现金", ["0"] * 4), (6, "坏帐", ["0"] * 4)]))
    got = {r.day.day: (r.operations_amount, r.profit, r.difference, r.status) for r in checks.operations_profit_check(spark, scratch).collect()}
    assert got == {1: (40, 40, 0, "equal"), 2: (5, 6, -1, "different"), 3: (None, 1, None, "no_operations"), 4: (8, None, None, "no_profit")}


def test_caught_up_warehouse_equals_a_new_one(spark, scratch):
    root = data_dir("sf0.001")
    inputs = Inputs(spark, root)
    caught_up = sorted(map(tuple, jobs.catch_up_warehouse(spark, root).collect()))
    new = sorted(map(tuple, jobs.catch_up_tables(spark, inputs, scratch).collect()))
    assert caught_up == new and len({r[1] for r in new}) == 2
    # The marts are the same from stored tables and from sheet rows.
    for name, build in marts.MARTS.items():
        stored, rebuilt = build(jobs.StoredTiers(inputs, scratch)), build(Tiers(inputs, dt.date(2023, 6, 15)))
        assert stored.columns == rebuilt.columns
        assert sorted(rows_of_spark(stored), key=repr) == sorted(rows_of_spark(rebuilt), key=repr), name
    # Week bounds are stored per month, so the report is read once for each tier.
    plan = marts.MARTS["Daily"](jobs.StoredTiers(inputs, scratch))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation [" in line and "item#" in line and "col_no#" in line for line in plan.splitlines()) == 2


def test_restated_month_reaches_the_marts(spark, scratch):
    root = data_dir("sf0.001")
    jobs.publish_mart_datasets(spark, Inputs(spark, root), scratch)
    restated = {tuple(r)[:3]: (r["rows"], r.converted_total) for r in jobs.publish_after_restatement(spark, root).collect()}
    changed = set()
    for name in marts.MARTS:
        amount = "closing" if name == "ThirdParty" else "amount_converted"
        for r in spark.read.parquet(f"{scratch}/{name}").groupBy("tier", "period").agg({"*": "count", amount: "sum"}).collect():
            rows, total = restated.pop((name, r.tier, r.period))
            assert rows == r["count(1)"]
            if total != r[f"sum({amount})"]:
                changed.add((name, r.period))
    assert not restated
    assert {p for _, p in changed} == {day(3)} and len(changed) >= 3
