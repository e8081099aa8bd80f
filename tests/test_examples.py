"""Worked examples of the cleaning, reshaping and conversion rules on small built tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as b
from ledgerloom.functions.dates import month_range, parse_text_date, us_week_no
from ledgerloom.functions.text import is_numeric_text, numeric_text, strip_number
from ledgerloom.operators import currency, report
from ledgerloom.operators.accounts import clean_accounts
from ledgerloom.operators.balances import clean_balances
from ledgerloom.operators.dimensions import join_accounts
from ledgerloom.operators.ledger import clean_ledger, ledger_errors, parse_expenses
from ledgerloom.operators.operations import clean_operations
from ledgerloom.sources.workbooks import discover_workbooks, latest_account_files

BOOK = "/share/accounts/2022-3/acme.xlsx"


@pytest.fixture
def workbooks(spark):
    return discover_workbooks(b.files(spark, [BOOK]))


def d(text):
    return dt.datetime.fromisoformat(text)


def expense(row_no, date, subject, memo, amount="100"):
    return {"file_path": BOOK, "sheet": "费用", "row_no": row_no, "txn_date": date and d(date),
            "subject_l3": subject, "memo": memo, "amount": amount}


def test_expense_memo_layouts(spark, workbooks):
    rows = b.table(spark, b.LEDGER_FIELDS, [
        expense(1, "2022-03-08", "办公", "rent/1/500"),
        expense(2, "2022-03-09", "办公", "server/2/1,500/12/acme/预付套餐*450.5usd*6.35"),
        expense(3, "2022-03-10", "办公", "paper/3"),
        expense(4, "2022-03-10", "保证金", "bond/acme/预付"),
        expense(5, "2022-03-10", "办公", "ads/1/x/1/acme/n*1,200usd*6.4"),
        expense(6, "2022-03-10", "办公", "ads/1/1/1/acme/n*5usd"),
        expense(7, None, "办公", "misc"),
        expense(8, "2022-03-10", None, "a/b"),
        expense(9, "2022-03-10", "系统佣金", None),
        expense(10, "2022-03-10", "办公", "odd/1/2/3/x/y/extra/parts"),
        expense(11, "2022-03-10", "办公", "z//", amount="1,000"),
    ])
    got = {r["row_no"]: r for r in parse_expenses(rows, workbooks).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 10]
    assert got[1]["memo"] == "rent/1/500" and got[1]["subject_l4"] is None
    r = got[2]
    assert (r["subject_l4"], r["quantity"], r["unit_price"], r["duration"], r["counterparty"]) == (
        "SERVER", Decimal("2"), Decimal("1500"), Decimal("12"), "ACME")
    assert r["note"] == "预付套餐*450.5USD*6.35" and r["prepaid"] == "Y" and r["package"] == "Y"
    assert (r["currency"], r["foreign_amount"], r["memo_rate"]) == ("USD", Decimal("450.5"), Decimal("6.35"))
    assert got[3]["subject_l4"] == "PAPER" and got[3]["quantity"] == 3 and got[3]["unit_price"] is None
    r = got[4]
    assert (r["subject_l4"], r["counterparty"], r["note"], r["prepaid"]) == ("BOND", "ACME", "预付", None)
    r = got[5]
    assert r["unit_price"] is None and r["note"] == "N*1,200USD*6.4"
    assert (r["currency"], r["foreign_amount"], r["memo_rate"]) == ("USD", Decimal("1200"), Decimal("6.4"))
    assert got[10]["note"] == "Y" and got[10]["counterparty"] == "X"
    errors = {(r["row_no"], r["reason"]) for r in ledger_errors(rows, workbooks).collect()}
    assert errors == {(6, "note_one_star"), (8, "expense_no_subject"), (9, "expense_no_memo")}


def test_ledger_numeric_amounts_and_other_sheets(spark, workbooks):
    amounts = ["0", "-5", " 12.5 ", "1,000", "合计", "", None, "１２", "+7", "3."]
    rows = b.table(spark, b.LEDGER_FIELDS, [
        {"file_path": BOOK, "sheet": "充值提现", "row_no": i, "amount": a, "txn_count": "12", "user_count": "x"}
        for i, a in enumerate(amounts)
    ] + [{"file_path": "/share/accounts/2022-3/~$acme.xlsx", "sheet": "充值提现", "row_no": 99, "amount": "1"}])
    got = sorted((r["row_no"], r["amount"], r["txn_count"], r["user_count"]) for r in clean_ledger(rows, workbooks).collect())
    assert got == [
        (0, Decimal("0"), 12, None), (1, Decimal("-5"), 12, None), (2, Decimal("12.5"), 12, None),
        (8, Decimal("7"), 12, None),
    ]


def test_numeric_text_and_strip(spark):
    df = spark.createDataFrame([("0",), ("-5",), ("12.5",), ("1,000",), ("合计",), ("",), (None,), ("１２",)], "v string")
    got = [(r[0], r[1]) for r in df.select(is_numeric_text("v"), numeric_text("v")).collect()]
    assert [g[0] for g in got] == [True, True, True, False, False, False, False, False]
    s = spark.createDataFrame([("\t00123\r\n",), (" 8 ",)], "v string").select(strip_number("v")).collect()
    assert [r[0] for r in s] == ["00123", "8"]


def test_free_text_dates(spark):
    texts = ["2023-06-03 00:00:00", "2023-06-03", "2023/6/3", "2023年6月3日", " 2023.06.03 ", "6月3日",
             "合计", None, "2022年5月", "2023-02-30", "2023/06/03"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_text_date("t").alias("d"))
    got = [r[0] for r in df.collect()]
    day = dt.date(2023, 6, 3)
    assert got == [day, day, day, day, day, None, None, None, None, None, day]


def report_sheet(spark, path=BOOK):
    headers = ["2022/3/1", "2022/3/2", "2022/3/3"]
    return b.report(spark, path, headers, [
        (3, "收入", ["100", None, "5"]),
        (4, "三、利润", ["40", "0", "5"]),
        (5, None, ["1", "1", "1"]),
        (6, "九、可分配现金", ["30", "30", "30"]),
        (7, "余额表", [None, None, None]),
        (8, "明细", ["9", "9", "9"]),
        (9, "坏帐", ["2", "0", "0"]),
    ])


def test_reshape_between_markers_with_cutoff(spark, workbooks):
    rows = report_sheet(spark)
    long = report.reshape_daily_report(rows, workbooks, "between", cutoff=dt.date(2022, 3, 2)).collect()
    assert len(long) == 8
    assert sorted({r["row_no"] for r in long}) == [3, 4, 6, 9]
    assert sum(1 for r in long if r["amount"] is None) == 1
    alerts = report.zero_profit_alerts(rows, workbooks, dt.date(2022, 3, 4)).collect()
    assert [(a["file_path"], a["day"]) for a in alerts] == [(BOOK, dt.date(2022, 3, 2))]


def test_reshape_without_cutoff_and_from_marker(spark, workbooks):
    rows = report_sheet(spark)
    assert report.reshape_daily_report(rows, workbooks, "between").count() == 12
    assert report.reshape_daily_report(rows, workbooks, "between", cutoff=dt.date(2022, 4, 9)).count() == 12
    assert report.reshape_daily_report(rows, workbooks, "from").count() == 9


def test_sheet_without_marker_is_skipped_and_reported(spark, workbooks):
    rows = b.report(spark, BOOK, ["2022/3/1", "合计"], [(3, "收入", ["1", "1"]), (4, "坏帐", ["0", "0"])])
    assert report.reshape_daily_report(rows, workbooks, "between").count() == 0
    errs = {(r["reason"], r["detail"]) for r in report.report_errors(rows, workbooks).collect()}
    assert errs == {("missing_marker", "九、可分配现金"), ("bad_day_header", "合计")}


def test_reversed_markers_drop_nothing(spark, workbooks):
    rows = b.report(spark, BOOK, ["2022/3/1"], [(3, "坏帐", ["1"]), (4, "x", ["1"]), (5, "九、可分配现金", ["1"])])
    assert report.drop_between_markers(rows, workbooks).count() == 3


def test_profit_alert_uses_first_profit_row(spark, workbooks):
    rows = b.report(spark, BOOK, ["2022/3/1", "2022/3/2"], [
        (3, "三、利润", ["0", None]), (4, "三、利润", ["0", "0"]),
        (5, "九、可分配现金", ["1", "1"]), (6, "坏帐", ["1", "1"]),
    ])
    assert report.zero_profit_alerts(rows, workbooks, dt.date(2022, 3, 4)).count() == 0
    assert report.zero_profit_alerts(rows, workbooks, dt.date(2022, 3, 3)).count() == 1


def conversion_facts(spark):
    return spark.createDataFrame(
        [("F", dt.date(2022, 3, 1)), ("F", dt.date(2022, 2, 1)), ("F", dt.date(2022, 1, 1)),
         ("D", dt.date(2022, 3, 1)), (None, dt.date(2022, 3, 1))],
        "entity string, period date",
    ).withColumn("amount", F.lit(100).cast("decimal(20,4)"))


def rates(spark, extra=()):
    return b.fx_rates(spark, [("2022-01-01", "林吉特", Decimal("1.5")), ("2022-02-01", "林吉特", Decimal("1.52345")),
                              ("2022-02-01", "泰铢", Decimal("0.2")), ("2022-02-01", "泰铢", Decimal("0.2")), *extra])


def test_conversion_modes(spark):
    facts = conversion_facts(spark)
    ents = b.entity_map(spark, [("f ", "林吉特"), ("D", "人民币")])
    hot = currency.convert(facts, ents, rates(spark), ["amount"])
    got = {(r["entity"], r["period"].month): r["amount_converted"] for r in hot.collect()}
    assert got[("F", 3)] == Decimal("152.35") and got[("F", 2)] == Decimal("150") and got[("F", 1)] is None
    assert got[("D", 3)] == Decimal("100") and got[(None, 3)] == Decimal("100")
    keep = currency.convert(facts.filter(F.col("period") == "2022-03-01"), ents, rates(spark), ["amount"], others="keep")
    got = {r["entity"]: r["amount_converted"] for r in keep.collect()}
    assert got == {"F": Decimal("152.35"), "D": None, None: None}
    restated = currency.restate(facts, ents, rates(spark), ["amount"], "2022-01", "2022-03")
    got = {(r["entity"], r["period"].month): r["amount_converted"] for r in restated.collect()}
    assert got[("F", 3)] == Decimal("150") and got[("D", 3)] == Decimal("100")
    assert got[("F", 2)] is None and got[(None, 3)] == Decimal("100")


def test_duplicate_needed_rate_fails(spark):
    facts = conversion_facts(spark)
    ents = b.entity_map(spark, [("F", "林吉特")])
    dup = rates(spark, [("2022-02-01", "林吉特", Decimal("1.6"))])
    with pytest.raises(Exception, match="duplicate exchange rate"):
        currency.convert(facts, ents, dup, ["amount"]).collect()
    # The duplicated month is not needed by domestic rows alone.
    domestic = facts.filter(F.col("entity") == "D")
    assert currency.convert(domestic, ents, dup, ["amount"]).count() == 1


def test_us_weeks(spark):
    days = [dt.date(2022, 1, 1), dt.date(2022, 1, 2), dt.date(2022, 12, 31), dt.date(2000, 12, 31),
            dt.date(2021, 3, 9), dt.date(2022, 3, 9)]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in days], "d date").select(us_week_no("d")).collect()]
    assert got == [1, 2, 53, 54, 11, 11]


def test_us_week_against_day_count(spark):
    """Week = 1 + Sundays after 1 January up to the day, checked for every day of 1995-2030."""
    df = spark.sql("SELECT explode(sequence(DATE'1995-01-01', DATE'2030-12-31')) AS d").select("d", us_week_no("d"))
    for day, week in df.collect():
        jan1 = day.replace(month=1, day=1)
        sundays = sum(1 for k in range(1, (day - jan1).days + 1) if (jan1 + dt.timedelta(days=k)).weekday() == 6)
        assert week == 1 + sundays, day


def test_discover_files(spark):
    paths = ["/s/2023-6/a.v2.xlsx", "/s/2023-6/~$a.xlsx", "/s/2023-6/b_old.XLSX", "/s/2023-6/c.csv"]
    got = discover_workbooks(b.files(spark, paths)).collect()
    assert [(r["file_path"], r["entity"], r["period"]) for r in got] == [("/s/2023-6/a.v2.xlsx", "a", dt.date(2023, 6, 1))]


def test_latest_snapshot_is_per_file_name(spark):
    paths = ["/s/2023-6/A.xlsx", "/s/2023-5/A.xlsx", "/s/2023-5/B.xlsx", "/s/2023-6/C.v2.xlsx", "/s/2023-5/C.xlsx"]
    wb = discover_workbooks(b.files(spark, paths))
    got = sorted((r["file_path"], r["source"]) for r in latest_account_files(wb, dt.date(2023, 6, 15)).collect())
    assert got == [("/s/2023-5/B.xlsx", "previous"), ("/s/2023-5/C.xlsx", "previous"),
                   ("/s/2023-6/A.xlsx", "current"), ("/s/2023-6/C.v2.xlsx", "current")]


def test_account_join_multiplies_and_keeps_fact_alias(spark):
    accounts = spark.createDataFrame(
        [("e", "ABC", "p", "m1", "bank"), ("e", "Abc", "p", "m2", "bank")],
        "entity string, account_alias string, provider_name string, memo string, card_bank string",
    )
    providers = spark.createDataFrame([("P", "code", "1")], "provider_name string, provider_code string, bank_tier string")
    facts = spark.createDataFrame([("E ", "abc"), ("e", "zzz")], "entity string, account_alias string")
    got = join_accounts(facts, accounts, providers).collect()
    assert len(got) == 3
    assert sorted((r["account_alias"], r["acc_alias"]) for r in got if r["account_alias"] == "abc") == [
        ("abc", "ABC"), ("abc", "Abc")]
    assert [r["acc_alias"] for r in got if r["account_alias"] == "zzz"] == [None]


def test_account_join_beyond_the_broadcast_bound(spark, monkeypatch):
    from ledgerloom.sources import tables

    accounts = spark.createDataFrame(
        [("e", f"a{i % 90}", "p", f"m{i}", None) for i in range(100)],
        "entity string, account_alias string, provider_name string, memo string, card_bank string",
    )
    providers = spark.createDataFrame([("P", "code", "1")], "provider_name string, provider_code string, bank_tier string")
    # A third of the facts has no account, another third the same one.
    alias = F.when(F.col("id") % 3 == 1, "a1").when(F.col("id") % 3 == 2, F.concat(F.lit("a"), F.col("id") % 120))
    facts = spark.range(6000).select("id", F.lit("e").alias("entity"), alias.alias("account_alias"))
    small = sorted(map(str, join_accounts(facts, accounts, providers).collect()))
    monkeypatch.setattr(tables, "BROADCAST_MAX_ROWS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        large = join_accounts(facts, accounts, providers)
        assert sorted(map(str, large.collect())) == small
        per_task = large.filter("account_alias IS NULL").groupBy(F.spark_partition_id()).count().collect()
        assert len(per_task) == 4 and max(r["count"] for r in per_task) < 1200
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_clean_balances_and_accounts_cells(spark):
    path = "/s/2023-6/e.xlsx"
    wb = discover_workbooks(b.files(spark, [path]))
    bal = b.table(spark, b.BALANCE_FIELDS, [
        {"file_path": path, "sheet": "余额表-银行", "row_no": 3, "balance_date": d("2023-06-01 08:00:00"),
         "opening": "1,000", "closing": "12.5", "income_count": "-", "outgo_count": "3", "memo": "finance",
         "purpose": "None"},
        {"file_path": path, "sheet": "余额表-银行", "row_no": 4, "balance_date": None, "closing": "1"},
    ])
    got = clean_balances(bal, wb).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["opening"], r["closing"], r["income_count"], r["outgo_count"]) == (None, Decimal("12.5"), None, 3)
    assert (r["memo"], r["purpose"], r["balance_date"]) == ("finance", None, dt.date(2023, 6, 1))
    acc = b.table(spark, b.ACCOUNT_FIELDS, [
        {"file_path": path, "row_no": 3, "account_alias": "a1", "account_no": "\t00123 \r\n", "phone": "138****1 ",
         "serial_no": "新增", "price": "1,200", "purchase_date": "2022年5月", "memo": "nan"},
        {"file_path": path, "row_no": 4, "account_alias": "a2", "serial_no": "2", "price": "1200",
         "purchase_date": "2022-05-03 00:00:00"},
        {"file_path": path, "row_no": 5, "account_alias": None},
    ])
    got = {r["row_no"]: r for r in clean_accounts(acc, wb).collect()}
    assert sorted(got) == [3, 4]
    assert (got[3]["account_no"], got[3]["phone"], got[3]["serial_no"], got[3]["price"]) == ("00123", "138****1", None, None)
    assert got[3]["purchase_date"] is None and got[3]["memo"] is None
    assert (got[4]["serial_no"], got[4]["price"], got[4]["purchase_date"]) == ("2", Decimal("1200"), dt.date(2022, 5, 3))


def test_clean_operations_rows(spark):
    path = "/s/2023-6/e.xlsx"
    wb = discover_workbooks(b.files(spark, [path]))
    ops = b.table(spark, b.OPERATION_FIELDS, [
        {"file_path": path, "row_no": 3, "op_date": "6月3日", "order_count": "1,234", "stake": "5,000.5", "amount": "-12"},
        {"file_path": path, "row_no": 4, "op_date": "2023/6/4", "amount": "1,234.50"},
        {"file_path": path, "row_no": 5, "op_date": "合计", "stake": "abc", "amount": "7"},
    ])
    got = {r["row_no"]: r for r in clean_operations(ops, wb).collect()}
    assert sorted(got) == [3, 5]
    assert (got[3]["op_date"], got[3]["order_count"], got[3]["stake"], got[3]["amount"]) == (
        None, Decimal("1234"), Decimal("5000.5"), Decimal("-12"))
    assert got[5]["stake"] is None


def test_month_range():
    assert month_range("2023-03", "2023-01") == []
    assert month_range("2022-11", "2023-02")[-1] == dt.date(2023, 2, 1)


def test_duplicate_lines_survive_hash_collisions(spark, scratch):
    from ledgerloom.plans.checks import duplicate_ledger_lines

    path = "/s/2023-6/e.xlsx"
    b.files(spark, [path]).write.parquet(f"{scratch}/workbook_files.parquet")
    rows = b.table(spark, b.LEDGER_FIELDS, [
        # These two lines hash alike (NULLs are skipped by the hash) but differ.
        {"file_path": path, "sheet": "充值提现", "row_no": 3, "amount": "5", "handler": None, "memo": "x"},
        {"file_path": path, "sheet": "充值提现", "row_no": 4, "amount": "5", "handler": "x", "memo": None},
        # A real copy, pasted twice.
        {"file_path": path, "sheet": "充值提现", "row_no": 5, "amount": "7", "memo": "m"},
        {"file_path": path, "sheet": "充值提现", "row_no": 6, "amount": "7", "memo": "m"},
        {"file_path": path, "sheet": "冻结", "row_no": 6, "amount": "7", "memo": "m"},
    ])
    rows.write.parquet(f"{scratch}/ledger_rows.parquet")
    got = [(r["sheet"], r["first_row_no"], r["copies"]) for r in duplicate_ledger_lines(spark, scratch).collect()]
    assert got == [("充值提现", 5, 2)]


def test_padded_header_does_not_match_cutoff(spark, workbooks):
    rows = b.report(spark, BOOK, ["2022/03/01", "2022/03/02", "2022/3/3"], [(3, "收入", ["1", "2", "3"])])
    kept = report.cutoff_days(rows, workbooks, dt.date(2022, 3, 2)).count()
    assert kept == 3
    assert report.cutoff_days(rows, workbooks, dt.date(2022, 3, 3)).count() == 3
    b2 = b.report(spark, BOOK, ["2022/3/1", "2022/3/2", "2022/3/3"], [(3, "收入", ["1", "2", "3"])])
    assert sorted(r["col_no"] for r in report.cutoff_days(b2, workbooks, dt.date(2022, 3, 2)).collect()) == [2, 3]
