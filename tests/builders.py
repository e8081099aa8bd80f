"""Small input tables built in tests.  All names, amounts and memos are made up."""

import datetime as dt

LEDGER_FIELDS = [
    ("file_path", "string"), ("sheet", "string"), ("row_no", "int"), ("serial_no", "string"),
    ("txn_date", "timestamp_ntz"), ("subject_l1", "string"), ("subject_l2", "string"), ("subject_l3", "string"),
    ("account_alias", "string"), ("provider_name", "string"), ("amount", "string"), ("txn_count", "string"),
    ("user_count", "string"), ("own_card", "string"), ("other_card", "string"), ("txn_type", "string"),
    ("handler", "string"), ("memo", "string"),
]

BALANCE_FIELDS = [
    ("file_path", "string"), ("sheet", "string"), ("row_no", "int"), ("balance_date", "timestamp_ntz"),
    ("account_alias", "string"), ("provider_name", "string"), ("purpose", "string"), ("opening", "string"),
    ("closing", "string"), ("income", "string"), ("income_fee", "string"), ("outgo", "string"),
    ("outgo_fee", "string"), ("balance_diff", "string"), ("backoffice_income", "string"),
    ("order_adjustment", "string"), ("income_count", "string"), ("outgo_count", "string"), ("memo", "string"),
    ("tail_note", "string"),
]

ACCOUNT_FIELDS = [("file_path", "string"), ("row_no", "int")] + [
    (c, "string") for c in (
        "serial_no", "account_type", "account_alias", "provider_name", "holder", "account_no", "login", "phone",
        "province", "city", "credit_grade", "price", "purchase_date", "status", "card_bank", "handler", "memo",
    )
]

OPERATION_FIELDS = [
    ("file_path", "string"), ("row_no", "int"), ("op_date", "string"), ("channel", "string"),
    ("order_count", "string"), ("stake", "string"), ("amount", "string"), ("note", "string"),
]

REPORT_SCHEMA = "file_path string, row_no int, item string, cells array<struct<col_no:int,header:string,value:string>>"


def ddl(fields):
    return ", ".join(f"{n} {t}" for n, t in fields)


def table(spark, fields, rows):
    """Rows given as dicts; missing columns are NULL."""
    names = [n for n, _ in fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl(fields))


def files(spark, paths, modified=dt.datetime(2023, 1, 1)):
    rows = []
    for p in paths:
        folder, name = p.split("/")[-2], p.split("/")[-1]
        rows.append((p, folder, name, 1, modified))
    return spark.createDataFrame(rows, "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz")


def report(spark, path, headers, rows):
    """rows: list of (row_no, item, [values...]) under ``headers`` (columns 2..)."""
    data = []
    for row_no, item, values in rows:
        cells = [(i + 2, h, v) for i, (h, v) in enumerate(zip(headers, values))]
        data.append((path, row_no, item, cells))
    return spark.createDataFrame(data, REPORT_SCHEMA)


def entity_map(spark, rows):
    return spark.createDataFrame(
        [(e, None, None, None, None, None, None, None, None, None, c) for e, c in rows],
        "entity string, division_no string, office_no string, entity_code string, group_no string, "
        "settle_time string, settle_cycle string, region string, company string, group_name string, "
        "book_currency string",
    )


def fx_rates(spark, rows):
    return spark.createDataFrame(
        [(dt.date.fromisoformat(m), c, r) for m, c, r in rows], "rate_month date, currency string, rate decimal(18,6)"
    )
