"""DuckDB SQL stating what the data-quality checks return (run date 2023-06-15)."""

from ledgerloom.plans.cleaning_sql import (
    CLEAN_BALANCES_SQL,
    CLEAN_LEDGER_SQL,
    RESHAPE_DAILY_REPORT_SQL,
    REFRESH_ACCOUNTS_SQL,
    WORKBOOKS_SQL,
)

EDITED_AFTER_CLOSE_SQL = f"""
SELECT w.file_path, w.entity, w.period, f.modified_at,
       CAST(date_diff('day', CAST(w.period + INTERVAL 2 MONTH AS DATE), CAST(f.modified_at AS DATE)) AS INTEGER) AS days_late
FROM ({WORKBOOKS_SQL}) w JOIN workbook_files f USING (file_path)
WHERE w.period <= DATE '2023-04-01' AND f.modified_at >= CAST(w.period + INTERVAL 2 MONTH AS TIMESTAMP)
"""

DUPLICATE_LEDGER_LINES_SQL = f"""
SELECT file_path, sheet, min(row_no) AS first_row_no, count(*) AS copies
FROM ledger_rows
WHERE regexp_full_match(trim(amount, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')
  AND file_path IN (SELECT file_path FROM ({WORKBOOKS_SQL}) w)
GROUP BY file_path, sheet, serial_no, txn_date, subject_l1, subject_l2, subject_l3, account_alias, provider_name,
         amount, txn_count, user_count, own_card, other_card, txn_type, handler, memo
HAVING count(*) >= 2
"""

LATE_LEDGER_ROWS_SQL = f"""
SELECT file_path, sheet, row_no, entity, period, txn_date,
       CAST((year(txn_date) - year(period)) * 12 + month(txn_date) - month(period) AS INTEGER) AS months_off
FROM ({CLEAN_LEDGER_SQL}) l
WHERE txn_date IS NOT NULL AND date_trunc('month', txn_date) <> period
"""

UNMATCHED_DIMENSION_KEYS_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL}), acc AS ({REFRESH_ACCOUNTS_SQL}),
ent AS (SELECT 'entity' AS dimension, upper(rtrim(entity, ' ')) AS key_value FROM wb
        WHERE upper(rtrim(entity, ' ')) NOT IN (SELECT upper(rtrim(entity, ' ')) FROM entity_map WHERE entity IS NOT NULL)),
sub AS (SELECT 'subject' AS dimension, upper(rtrim(item, ' ')) AS key_value FROM ({RESHAPE_DAILY_REPORT_SQL}) r
        WHERE NOT EXISTS (SELECT 1 FROM subject_map s WHERE upper(rtrim(s.item, ' ')) = upper(rtrim(r.item, ' ')))),
pro AS (SELECT 'provider' AS dimension, upper(rtrim(provider_name, ' ')) AS key_value FROM acc a
        WHERE NOT EXISTS (SELECT 1 FROM provider_map p WHERE upper(rtrim(p.provider_name, ' ')) = upper(rtrim(a.provider_name, ' ')))),
act AS (SELECT 'account' AS dimension, upper(rtrim(account_alias, ' ')) || '|' || upper(rtrim(entity, ' ')) AS key_value
        FROM ({CLEAN_LEDGER_SQL}) l
        WHERE NOT EXISTS (SELECT 1 FROM acc a WHERE upper(rtrim(a.account_alias, ' ')) = upper(rtrim(l.account_alias, ' '))
                            AND upper(rtrim(a.entity, ' ')) = upper(rtrim(l.entity, ' '))))
SELECT dimension, key_value, count(*) AS fact_rows
FROM (SELECT * FROM ent UNION ALL SELECT * FROM sub UNION ALL SELECT * FROM pro UNION ALL SELECT * FROM act) u
GROUP BY ALL
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
SELECT 'entity' AS dimension, upper(rtrim(entity, ' ')) AS key_value, count(*) AS rows FROM entity_map GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'provider', upper(rtrim(provider_name, ' ')), count(*) FROM provider_map GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'subject', upper(rtrim(item, ' ')), count(*) FROM subject_map GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'rate', strftime(rate_month, '%Y-%m-%d') || '|' || currency, count(*) FROM fx_rates GROUP BY ALL HAVING count(*) >= 2
"""

RATE_COVERAGE_SQL = f"""
WITH needed AS (SELECT DISTINCT CAST(period - INTERVAL 1 MONTH AS DATE) AS rate_month FROM ({WORKBOOKS_SQL}) w),
cur AS (SELECT DISTINCT currency FROM fx_rates),
n AS (SELECT c.currency, d.rate_month,
             (SELECT count(*) FROM fx_rates f WHERE f.currency = c.currency AND f.rate_month = d.rate_month) AS rows
      FROM cur c, needed d)
SELECT currency, rate_month, rows,
       CASE WHEN rows = 0 THEN 'missing' WHEN rows = 1 THEN 'ok' ELSE 'duplicate' END AS status
FROM n
"""

WORKBOOK_SHEET_COVERAGE_SQL = f"""
SELECT w.file_path, w.entity, w.period,
  CAST((SELECT count(DISTINCT sheet) FROM ledger_rows x WHERE x.file_path = w.file_path) AS INTEGER) AS ledger_sheets,
  (SELECT count(*) FROM ledger_rows x WHERE x.file_path = w.file_path) AS ledger_lines,
  (SELECT count(*) FROM balance_rows x WHERE x.file_path = w.file_path) AS balance_lines,
  (SELECT count(*) FROM report_rows x WHERE x.file_path = w.file_path) AS report_lines,
  (SELECT count(*) FROM operation_rows x WHERE x.file_path = w.file_path) AS operation_lines,
  (SELECT count(*) FROM account_rows x WHERE x.file_path = w.file_path) AS account_lines
FROM ({WORKBOOKS_SQL}) w
"""

BALANCE_RECONCILIATION_SQL = f"""
SELECT * FROM (
  SELECT file_path, sheet, row_no, entity, balance_date, account_alias,
    CAST(closing - opening - coalesce(income, 0) + coalesce(income_fee, 0) + coalesce(outgo, 0)
         + coalesce(outgo_fee, 0) - coalesce(balance_diff, 0) AS DECIMAL(26,4)) AS gap
  FROM ({CLEAN_BALANCES_SQL}) b WHERE opening IS NOT NULL AND closing IS NOT NULL
) g WHERE gap <> 0
"""

BALANCE_CONTINUITY_SQL = f"""
WITH b AS (
  SELECT *, lag(closing) OVER (PARTITION BY file_path, sheet, upper(rtrim(account_alias, ' ')) ORDER BY row_no) AS prev_closing
  FROM ({CLEAN_BALANCES_SQL}) c WHERE account_alias IS NOT NULL
)
SELECT file_path, sheet, row_no, account_alias, balance_date, prev_closing, opening
FROM b WHERE opening IS NOT NULL AND prev_closing IS NOT NULL AND opening <> prev_closing
"""


def _workbook_month_status_sql() -> str:
    from ledgerloom.plans.cleaning_sql import LOAD_ERRORS_SQL
    from ledgerloom.plans.jobs_sql import ZERO_PROFIT_ALERTS_SQL

    def per_file(sql, name):
        return f"(SELECT file_path, count(*) AS {name} FROM ({sql}) x GROUP BY file_path)"

    return f"""
SELECT w.file_path, w.entity, w.period,
  CASE WHEN w.period > DATE '2023-06-01' THEN 'future'
       WHEN w.period IN (DATE '2023-05-01', DATE '2023-06-01') THEN 'hot' ELSE 'closed' END AS tier,
  coalesce(l.ledger_lines, 0) AS ledger_lines, coalesce(b.balance_lines, 0) AS balance_lines,
  coalesce(r.report_cells, 0) AS report_cells, coalesce(e.load_errors, 0) AS load_errors,
  w.file_path IN (SELECT file_path FROM ({ZERO_PROFIT_ALERTS_SQL}) a) AS zero_profit_alert,
  w.file_path IN (SELECT file_path FROM ({EDITED_AFTER_CLOSE_SQL}) c) AS edited_after_close
FROM ({WORKBOOKS_SQL}) w
LEFT JOIN {per_file(CLEAN_LEDGER_SQL, "ledger_lines")} l USING (file_path)
LEFT JOIN {per_file(CLEAN_BALANCES_SQL, "balance_lines")} b USING (file_path)
LEFT JOIN {per_file(RESHAPE_DAILY_REPORT_SQL, "report_cells")} r USING (file_path)
LEFT JOIN {per_file(LOAD_ERRORS_SQL, "load_errors")} e USING (file_path)
"""


WORKBOOK_MONTH_STATUS_SQL = _workbook_month_status_sql()
