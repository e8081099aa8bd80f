"""DuckDB SQL stating what the conversion queries and the reporting tiers return.

Built for the default run date 2023-06-15: M = 2023-06, hot months 2023-06
and 2023-05, the newly closed month 2023-04, cutoff header 2023/6/13.
"""

from ledgerloom.plans.cleaning_sql import (
    CLEAN_BALANCES_SQL,
    CLEAN_LEDGER_SQL,
    CLEAN_OPERATIONS_SQL,
    reshape_sql,
)

BALANCE_MONEY = [
    "opening", "closing", "income", "income_fee", "outgo", "outgo_fee",
    "balance_diff", "backoffice_income", "order_adjustment",
]

RINGGIT_SQL = "SELECT DISTINCT upper(rtrim(entity, ' ')) AS ek FROM entity_map WHERE book_currency = '林吉特'"

RATES_SQL = """
SELECT rate_month, count(*) AS n, max(CAST(round(rate, 4) AS DECIMAL(16,4))) AS rate
FROM fx_rates WHERE currency = '林吉特' GROUP BY rate_month
"""


def converted_sql(rows_sql: str, measures, rate_month="CAST(x.period - INTERVAL 1 MONTH AS DATE)", scope="TRUE",
                  others="copy") -> str:
    """Rows of ``rows_sql`` with ``<m>_converted`` for each measure."""
    cols = []
    for m in measures:
        foreign = f"CASE WHEN rt.n > 1 THEN error('duplicate rate') ELSE x.{m} * rt.rate END"
        other = f"x.{m}" if others == "copy" else "NULL"
        cols.append(
            f"CAST(CASE WHEN NOT ({scope}) THEN NULL WHEN fe.ek IS NOT NULL THEN {foreign} ELSE {other} END "
            f"AS DECIMAL(37,8)) AS {m}_converted"
        )
    return f"""
SELECT x.*, {', '.join(cols)}
FROM ({rows_sql}) x
LEFT JOIN ({RINGGIT_SQL}) fe ON fe.ek = upper(rtrim(x.entity, ' '))
LEFT JOIN ({RATES_SQL}) rt ON rt.rate_month = {rate_month}
"""


HOT = "DATE '2023-05-01', DATE '2023-06-01'"

HOT_REPORT_ROWS_SQL = reshape_sql("between", "2023/6/13", HOT)
CLOSED_REPORT_ROWS_SQL = reshape_sql("between")


def _hot(rows_sql):
    return f"SELECT * FROM ({rows_sql}) h WHERE period IN ({HOT})"


def _closed(rows_sql):
    return f"SELECT * FROM ({rows_sql}) c WHERE period = DATE '2023-04-01'"


def _pairs(measures):
    return ", ".join(f"{m}, {m}_converted" for m in measures)


CONVERT_HOT_REPORT_SQL = (
    "SELECT file_path, row_no, col_no, entity, period, amount, amount_converted FROM ("
    + converted_sql(_hot(HOT_REPORT_ROWS_SQL), ["amount"]) + ") z"
)
CONVERT_HOT_LEDGER_SQL = (
    "SELECT file_path, sheet, row_no, entity, period, amount, amount_converted FROM ("
    + converted_sql(_hot(CLEAN_LEDGER_SQL), ["amount"]) + ") z"
)
CONVERT_HOT_OPERATIONS_SQL = (
    "SELECT file_path, row_no, entity, period, stake, amount, stake_converted, amount_converted FROM ("
    + converted_sql(_hot(CLEAN_OPERATIONS_SQL), ["stake", "amount"]) + ") z"
)
CONVERT_HOT_BALANCES_SQL = (
    f"SELECT file_path, sheet, row_no, entity, period, {_pairs(BALANCE_MONEY)} FROM ("
    + converted_sql(_hot(CLEAN_BALANCES_SQL), BALANCE_MONEY) + ") z"
)
CONVERT_CLOSED_REPORT_SQL = (
    "SELECT file_path, row_no, col_no, entity, period, amount, amount_converted FROM ("
    + converted_sql(_closed(CLOSED_REPORT_ROWS_SQL), ["amount"], others="keep") + ") z"
)
CONVERT_CLOSED_LEDGER_SQL = (
    "SELECT file_path, sheet, row_no, entity, period, amount, amount_converted FROM ("
    + converted_sql(_closed(CLEAN_LEDGER_SQL), ["amount"], others="keep") + ") z"
)
CONVERT_CLOSED_OPERATIONS_SQL = (
    "SELECT file_path, row_no, entity, period, stake, amount, stake_converted, amount_converted FROM ("
    + converted_sql(_closed(CLEAN_OPERATIONS_SQL), ["stake", "amount"], others="keep") + ") z"
)
CONVERT_CLOSED_BALANCES_SQL = (
    f"SELECT file_path, sheet, row_no, entity, period, {_pairs(BALANCE_MONEY)} FROM ("
    + converted_sql(_closed(CLEAN_BALANCES_SQL), BALANCE_MONEY, others="copy") + ") z"
)


def _tiered(rows_sql):
    return (
        "SELECT *, CASE WHEN period >= DATE '2023-05-01' THEN 'hot' ELSE 'closed' END AS tier "
        f"FROM ({rows_sql}) t WHERE period <= DATE '2023-06-01'"
    )


# Both tiers as of 2023-06-15, converted at the month before each period.
TIER_LEDGER_SQL = converted_sql(_tiered(CLEAN_LEDGER_SQL), ["amount"])
TIER_BALANCES_SQL = converted_sql(_tiered(CLEAN_BALANCES_SQL), BALANCE_MONEY)
TIER_OPERATIONS_SQL = converted_sql(_tiered(CLEAN_OPERATIONS_SQL), ["stake", "amount"])
TIER_REPORT_SQL = converted_sql(_tiered(HOT_REPORT_ROWS_SQL), ["amount"])


def _restate(rows_sql, measures, keys):
    """Closed tier before 2023-05 as the close loads it, then 2023-03 restated at 2023-01."""
    closed = converted_sql(f"SELECT * FROM ({rows_sql}) c WHERE period < DATE '2023-05-01'", measures)
    scope = "x.period = DATE '2023-03-01'"
    cols = []
    for m in measures:
        foreign = f"CASE WHEN rt.n > 1 THEN error('duplicate rate') ELSE x.{m} * rt.rate END"
        cols.append(
            f"CAST(CASE WHEN NOT ({scope}) THEN x.{m}_converted WHEN fe.ek IS NOT NULL THEN {foreign} "
            f"ELSE x.{m} END AS DECIMAL(37,8)) AS {m}_converted"
        )
    if measures == BALANCE_MONEY:
        shown = ", ".join(f"x.{m}, {c.rsplit(' AS ', 1)[0]} AS {m}_converted" for m, c in zip(measures, cols))
    elif len(measures) == 2:
        shown = ", ".join(f"x.{m}" for m in measures) + ", " + ", ".join(cols)
    else:
        shown = f"x.{measures[0]}, {cols[0]}"
    return f"""
SELECT {', '.join('x.' + k for k in keys)}, x.entity, x.period, {shown}
FROM ({closed}) x
LEFT JOIN ({RINGGIT_SQL}) fe ON fe.ek = upper(rtrim(x.entity, ' '))
LEFT JOIN ({RATES_SQL}) rt ON rt.rate_month = DATE '2023-01-01'
"""


RESTATE_REPORT_SQL = _restate(CLOSED_REPORT_ROWS_SQL, ["amount"], ["file_path", "row_no", "col_no"])
RESTATE_LEDGER_SQL = _restate(CLEAN_LEDGER_SQL, ["amount"], ["file_path", "sheet", "row_no"])
RESTATE_OPERATIONS_SQL = _restate(CLEAN_OPERATIONS_SQL, ["stake", "amount"], ["file_path", "row_no"])
RESTATE_BALANCES_SQL = _restate(CLEAN_BALANCES_SQL, BALANCE_MONEY, ["file_path", "sheet", "row_no"])
