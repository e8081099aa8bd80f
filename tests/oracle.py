"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "workbook_files", "ledger_rows", "balance_rows", "report_rows", "operation_rows",
    "account_rows", "entity_map", "provider_map", "subject_map", "fx_rates",
)


def data_dir(name: str) -> str:
    """A test-data folder (sf0.001, sf0.01, odd, ...) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return format(decimal.Decimal(v), "f")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, limit=5):
    """Rows only in Spark and rows only in SQL (as multisets)."""
    a, b = collections.Counter(spark_rows), collections.Counter(sql_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_same(df, con, sql, columns=None):
    cols = columns or df.columns
    got = rows_of_spark(df.select(*cols))
    want = rows_of_sql(con, f"SELECT {', '.join(cols)} FROM ({sql}) q")
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (
        f"{len(got)} spark rows vs {len(want)} sql rows\nonly spark: {only_spark}\nonly sql: {only_sql}"
    )
