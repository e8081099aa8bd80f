"""Worked examples of the comparisons between sheets and of the settlement statements."""

import datetime as dt
from decimal import Decimal

import builders as b
from ledgerloom.plans.reconciliation import ledger_account_conflicts, report_ledger_tieout
from ledgerloom.plans.settlement import settlement_statements

MAY, JUNE = "/s/2023-5/Acme.xlsx", "/s/2023-6/Acme.xlsx"


def day(text):
    return dt.date.fromisoformat(text)


def write(scratch, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")


def line(row_no, **values):
    return {"file_path": JUNE, "sheet": "充值提现", "row_no": row_no, "amount": "5"} | values


def test_lines_against_the_account_list(spark, scratch):
    def account(row_no, alias, provider=None, status=None, path=JUNE):
        return {"file_path": path, "row_no": row_no, "account_alias": alias, "provider_name": provider, "status": status}

    accounts = b.table(spark, b.ACCOUNT_FIELDS, [
        account(3, "A1", "Bank", "注销"), account(4, "a1 ", "bank ", "注销"), account(5, "B1", "Bank", "注销"), account(6, "B1", "Pay", "启用"),
        account(7, "C1", None), account(8, "C1", "Bank"), account(3, "old", "Bank", path=MAY),
    ])
    ledger = b.table(spark, b.LEDGER_FIELDS, [
        line(1, account_alias="a1", provider_name="BANK"), line(2, account_alias="A1", provider_name="Pay"), line(3, account_alias="B1", provider_name="pay"),
        line(4, account_alias="B1", provider_name="Cash"), line(5, account_alias="C1", provider_name="Cash"), line(6, account_alias="old"),
        line(7), line(8, account_alias="B1"),
    ])
    write(scratch, workbook_files=b.files(spark, [MAY, JUNE]), account_rows=accounts, ledger_rows=ledger)
    got = {(r.row_no, r.issue) for r in ledger_account_conflicts(spark, scratch).collect()}
    assert got == {(1, "cancelled"), (2, "cancelled"), (2, "other_provider"), (4, "other_provider"), (6, "not_listed")}


def test_report_against_ledger(spark, scratch):
    subjects = spark.createDataFrame(
        [("Sales", "fees"), ("sales ", "FEES"), ("Sales", "tips"), ("Rent", "rent"), ("Gifts", "gifts")], "item string, subject_l3 string"
    )
    ledger = b.table(spark, b.LEDGER_FIELDS, [
        line(1, subject_l3="Fees ", txn_date=dt.datetime(2023, 6, 1, 9)), line(2, subject_l3="fees", txn_date=dt.datetime(2023, 6, 1)),
        line(3, subject_l3="tips"), line(4, subject_l3="rent", txn_date=dt.datetime(2023, 6, 2)), line(5, subject_l3="unmapped", txn_date=dt.datetime(2023, 6, 2)),
    ])
    report = b.report(spark, JUNE, ["2023/6/1", "2023/6/2"], [
        (3, "Sales", ["7", "-"]), (4, "SALES", ["1", None]), (5, "Gifts", ["9", "9"]), (6, "九、可分配现金", [None, None]), (7, "Sales", ["100", "100"]), (8, "坏帐", [None, None]),
    ])
    write(scratch, workbook_files=b.files(spark, [JUNE]), ledger_rows=ledger, report_rows=report, subject_map=subjects)
    got = {tuple(r)[1:] for r in report_ledger_tieout(spark, scratch).collect()}
    assert got == {
        (day("2023-06-01"), "FEES", 2, Decimal(10), Decimal(8), Decimal(2)), (day("2023-06-01"), "TIPS", 0, None, Decimal(8), None),
        (day("2023-06-02"), "RENT", 1, Decimal(5), None, None),
    }


def test_settlement_windows(spark, scratch):
    def book(path, headers, profits):
        return b.report(spark, path, headers, [(3, "三、利润", profits), (4, "三、利润", ["1000"] * len(headers)), (5, "九、可分配现金", []), (6, "坏帐", [])])

    report = book(MAY, ["2023/5/16", "2023/5/31", "2023/5/31"], ["10", "20", "999"]).union(
        book(JUNE, ["2023/6/1", "2023/6/2", "2023/6/13", "2023/6/14"], ["1", "-", "3", "50"]))
    cycles = ["周结", "半月结", "半月结", "月结", "日结"]
    entities = spark.createDataFrame([("ACME ", c, "林吉特") for c in cycles], "entity string, settle_cycle string, book_currency string")
    rates = b.fx_rates(spark, [("2023-04-01", "林吉特", Decimal(2))])
    write(scratch, workbook_files=b.files(spark, [MAY, JUNE]), report_rows=report, entity_map=entities, fx_rates=rates)
    got = {(r.settle_cycle, r.window_start.isoformat(), r.window_end.isoformat()): tuple(r)[4:] for r in settlement_statements(spark, scratch).collect()}
    assert got == {
        ("月结", "2023-05-01", "2023-05-31"): (Decimal(30), Decimal(60), 29, False),
        ("月结", "2023-06-01", "2023-06-30"): (Decimal(4), None, 11, True),
        ("半月结", "2023-05-16", "2023-05-31"): (Decimal(30), Decimal(60), 14, False),
        ("半月结", "2023-06-01", "2023-06-15"): (Decimal(4), None, 11, True),
        ("周结", "2023-05-14", "2023-05-20"): (Decimal(10), Decimal(20), 6, False),
        # The week runs over the end of the month; the rate of May is missing.
        ("周结", "2023-05-28", "2023-06-03"): (Decimal(21), None, 5, False),
        ("周结", "2023-06-11", "2023-06-17"): (Decimal(3), None, 2, True),
    }
