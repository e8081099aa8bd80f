"""DuckDB SQL stating what the table jobs report and the alerts they write (run date 2023-06-15)."""

from ledgerloom.plans.cleaning_sql import (
    CLEAN_BALANCES_SQL,
    CLEAN_LEDGER_SQL,
    CLEAN_OPERATIONS_SQL,
    REFRESH_ACCOUNTS_SQL,
    reshape_sql,
)
from ledgerloom.plans.conversion_sql import (
    BALANCE_MONEY,
    CONVERT_HOT_BALANCES_SQL,
    CONVERT_HOT_LEDGER_SQL,
    CONVERT_HOT_OPERATIONS_SQL,
    CONVERT_HOT_REPORT_SQL,
    converted_sql,
)
from ledgerloom.plans.reports_sql import (
    BALANCE_MART_SQL,
    DAILY_REPORT_MART_SQL,
    LEDGER_MART_SQL,
    OPERATIONS_MART_SQL,
)

ZERO_PROFIT_ALERTS_SQL = f"""
WITH r AS (SELECT * FROM ({reshape_sql("between", "2023/6/13")}) x
           WHERE period = DATE '2023-06-01' AND item = '三、利润'),
f AS (SELECT file_path, min(row_no) AS first_row FROM r GROUP BY file_path)
SELECT DISTINCT r.file_path, r.entity, r.period, r.day
FROM r JOIN f ON r.file_path = f.file_path AND r.row_no = f.first_row
WHERE r.day = DATE '2023-06-13' AND r.amount = 0
"""


def _summary(name: str, rows_sql: str, amount: str, converted: bool = True) -> str:
    conv = f"sum({amount}_converted)" if converted else "NULL"
    return f"""
SELECT '{name}' AS table_name, entity, period, count(*) AS rows, CAST(sum({amount}) AS DECIMAL(38,4)) AS amount_total,
       CAST({conv} AS DECIMAL(38,8)) AS converted_total
FROM ({rows_sql}) s GROUP BY entity, period
"""


REFRESH_HOT_SQL = " UNION ALL ".join([
    _summary("ledger", CONVERT_HOT_LEDGER_SQL, "amount"),
    _summary("balance", CONVERT_HOT_BALANCES_SQL, "closing"),
    _summary("daily_report", CONVERT_HOT_REPORT_SQL, "amount"),
    _summary("operations", CONVERT_HOT_OPERATIONS_SQL, "amount"),
    f"""SELECT 'accounts', entity, CAST(NULL AS DATE), count(*), CAST(NULL AS DECIMAL(38,4)), CAST(NULL AS DECIMAL(38,8))
        FROM ({REFRESH_ACCOUNTS_SQL}) a GROUP BY entity""",
])


def _in(rows_sql: str, condition: str) -> str:
    return f"SELECT * FROM ({rows_sql}) p WHERE {condition}"


CLOSE_PERIOD_SQL = " UNION ALL ".join([
    _summary("ledger", converted_sql(_in(CLEAN_LEDGER_SQL, "period = DATE '2023-04-01'"), ["amount"]), "amount"),
    _summary("balance", converted_sql(_in(CLEAN_BALANCES_SQL, "period = DATE '2023-04-01'"), BALANCE_MONEY), "closing"),
    _summary("daily_report", converted_sql(_in(reshape_sql("between"), "period = DATE '2023-04-01'"), ["amount"]),
             "amount"),
    _summary("operations", converted_sql(_in(CLEAN_OPERATIONS_SQL, "period = DATE '2023-04-01'"),
                                         ["stake", "amount"]), "amount"),
])

RELOAD_PERIODS_SQL = " UNION ALL ".join([
    _summary(name, _in(sql, "period IN (DATE '2023-03-01', DATE '2023-04-01')"), amount, converted=False)
    for name, sql, amount in (
        ("ledger", CLEAN_LEDGER_SQL, "amount"),
        ("balance", CLEAN_BALANCES_SQL, "closing"),
        ("daily_report", reshape_sql("from"), "amount"),
    )
])

BACKFILL_PERIODS_SQL = " UNION ALL ".join([
    _summary(name, converted_sql(_in(sql, "period BETWEEN DATE '2021-07-01' AND DATE '2023-04-01'"), measures), amount)
    for name, sql, measures, amount in (
        ("ledger", CLEAN_LEDGER_SQL, ["amount"], "amount"),
        ("balance", CLEAN_BALANCES_SQL, BALANCE_MONEY, "closing"),
        ("daily_report", reshape_sql("from"), ["amount"], "amount"),
    )
])

PUBLISH_MARTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, tier, count(*) AS rows FROM ({sql}) m GROUP BY tier"
    for name, sql in (
        ("Daily", DAILY_REPORT_MART_SQL),
        ("ThirdParty", BALANCE_MART_SQL),
        ("log", LEDGER_MART_SQL),
        ("Operation", OPERATIONS_MART_SQL),
    )
)
