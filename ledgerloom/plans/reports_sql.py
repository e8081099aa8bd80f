"""DuckDB SQL stating what the reporting queries and marts return (run date 2023-06-15)."""

from ledgerloom.plans.cleaning_sql import (
    CLEAN_BALANCES_SQL,
    CLEAN_LEDGER_SQL,
    CLEAN_OPERATIONS_SQL,
    PARSE_EXPENSES_SQL,
    REFRESH_ACCOUNTS_SQL,
    US_WEEK_SQL,
    WORKBOOKS_SQL,
)
from ledgerloom.plans.conversion_sql import (
    TIER_BALANCES_SQL,
    TIER_LEDGER_SQL,
    TIER_OPERATIONS_SQL,
    TIER_REPORT_SQL,
)

LEDGER_SUBJECT_TOTALS_SQL = f"""
SELECT entity, period, subject_l1, subject_l2, subject_l3, count(*) AS lines,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount_total, CAST(sum(amount_converted) AS DECIMAL(38,8)) AS converted_total
FROM ({TIER_LEDGER_SQL}) t GROUP BY ALL
"""

REPORT_ITEM_MONTH_TOTALS_SQL = f"""
SELECT entity, period, item, count(amount) AS days,
       CAST(sum(amount) AS DECIMAL(38,4)) AS amount_total, CAST(sum(amount_converted) AS DECIMAL(38,8)) AS converted_total
FROM ({TIER_REPORT_SQL}) t GROUP BY ALL
"""

WEEKLY_REPORT_TOTALS_SQL = f"""
SELECT entity, item, CAST(year(day) AS INTEGER) AS year, {US_WEEK_SQL} AS week_no, count(amount_converted) AS days,
       CAST(sum(amount_converted) AS DECIMAL(38,8)) AS converted_total
FROM ({TIER_REPORT_SQL}) t GROUP BY ALL
"""

MONTH_OVER_MONTH_ITEMS_SQL = f"""
WITH m AS (
  SELECT entity, item, period, CAST(sum(amount_converted) AS DECIMAL(38,8)) AS total
  FROM ({TIER_REPORT_SQL}) t GROUP BY ALL
)
SELECT a.entity, a.item, a.period, a.total, b.total AS prev_total, CAST(a.total - b.total AS DECIMAL(38,8)) AS change
FROM m a LEFT JOIN m b
  ON a.entity IS NOT DISTINCT FROM b.entity AND a.item IS NOT DISTINCT FROM b.item
 AND b.period = CAST(a.period - INTERVAL 1 MONTH AS DATE)
"""

SUBJECT_PERIOD_TOTALS_SQL = f"""
SELECT t.period, s.subject_l1, s.subject_l2, s.subject_l3, count(*) AS rows,
       CAST(sum(t.amount_converted) AS DECIMAL(38,8)) AS converted_total
FROM ({TIER_REPORT_SQL}) t
LEFT JOIN subject_map s ON upper(rtrim(s.item, ' ')) = upper(rtrim(t.item, ' '))
GROUP BY ALL
"""

DAILY_CASH_POSITION_SQL = f"""
SELECT entity, balance_date, count(DISTINCT upper(rtrim(account_alias, ' '))) AS accounts, count(*) AS lines,
       CAST(sum(closing_converted) AS DECIMAL(38,8)) AS closing_total
FROM ({TIER_BALANCES_SQL}) t GROUP BY ALL
"""

PROVIDER_VOLUME_SQL = f"""
SELECT period, upper(rtrim(provider_name, ' ')) AS provider, subject_l2, count(*) AS lines,
       CAST(sum(amount_converted) AS DECIMAL(38,8)) AS converted_total, CAST(sum(txn_count) AS BIGINT) AS txn_total
FROM ({TIER_LEDGER_SQL}) t WHERE sheet = '充值提现' GROUP BY ALL
"""

EXPENSE_BY_COUNTERPARTY_SQL = f"""
SELECT period, counterparty, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS amount_total,
       CAST(sum(quantity) AS DECIMAL(38,4)) AS quantity_total
FROM ({PARSE_EXPENSES_SQL}) e WHERE txn_date >= DATE '2022-03-09' GROUP BY ALL
"""

PREPAID_PACKAGE_EXPENSES_SQL = f"""
WITH e AS ({PARSE_EXPENSES_SQL}),
f AS (SELECT entity, period, 'prepaid' AS flag, amount FROM e WHERE prepaid = 'Y'
      UNION ALL SELECT entity, period, 'package' AS flag, amount FROM e WHERE package = 'Y')
SELECT entity, period, flag, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS amount_total FROM f GROUP BY ALL
"""

FOREIGN_EXPENSE_CHECK_SQL = f"""
SELECT file_path, row_no, entity, period, currency, foreign_amount, memo_rate, amount,
       CAST(foreign_amount * memo_rate AS DECIMAL(38,12)) AS implied_amount,
       CAST(amount - CAST(foreign_amount * memo_rate AS DECIMAL(38,12)) AS DECIMAL(38,12)) AS difference
FROM ({PARSE_EXPENSES_SQL}) e WHERE foreign_amount IS NOT NULL AND memo_rate IS NOT NULL
"""

OPERATIONS_DAILY_KPIS_SQL = f"""
SELECT entity, op_date, count(*) AS rows, CAST(sum(order_count) AS DECIMAL(38,4)) AS order_count,
       CAST(sum(stake) AS DECIMAL(38,4)) AS stake, CAST(sum(amount) AS DECIMAL(38,4)) AS amount,
       CASE WHEN sum(stake) <> 0 THEN CAST(sum(amount) AS DOUBLE) / CAST(sum(stake) AS DOUBLE) END AS margin
FROM ({CLEAN_OPERATIONS_SQL}) o WHERE op_date IS NOT NULL GROUP BY ALL
"""

ACCOUNT_ACTIVITY_SQL = f"""
WITH a AS ({REFRESH_ACCOUNTS_SQL}),
l AS (SELECT upper(rtrim(account_alias, ' ')) AS ak, upper(rtrim(entity, ' ')) AS ek, count(*) AS n, sum(amount) AS s
      FROM ({CLEAN_LEDGER_SQL}) c WHERE period IN (DATE '2023-05-01', DATE '2023-06-01') GROUP BY ALL)
SELECT a.file_path, a.row_no, a.entity, a.account_alias, coalesce(l.n, 0) AS ledger_lines,
       CAST(coalesce(l.s, 0) AS DECIMAL(38,4)) AS amount_total
FROM a LEFT JOIN l ON l.ak = upper(rtrim(a.account_alias, ' ')) AND l.ek = upper(rtrim(a.entity, ' '))
"""

ACCOUNT_CHANGES_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL}),
r AS (SELECT DISTINCT upper(rtrim(wb.entity, ' ')) AS entity, upper(rtrim(a.account_alias, ' ')) AS account_alias, wb.period
      FROM account_rows a JOIN wb USING (file_path)
      WHERE a.account_alias IS NOT NULL AND wb.period IN (DATE '2023-05-01', DATE '2023-06-01')),
g AS (SELECT entity, account_alias, max(CASE WHEN period = DATE '2023-06-01' THEN 1 ELSE 0 END) AS now,
             max(CASE WHEN period = DATE '2023-05-01' THEN 1 ELSE 0 END) AS before FROM r GROUP BY ALL)
SELECT entity, account_alias, CASE WHEN now = 1 THEN 'added' ELSE 'removed' END AS change FROM g WHERE now <> before
"""

_ENTITY = "division_no, office_no, entity_code, group_no, settle_time, settle_cycle, region, company, group_name"

DAILY_REPORT_MART_SQL = f"""
WITH t AS (SELECT *, {US_WEEK_SQL} AS week_no FROM ({TIER_REPORT_SQL}) r),
b AS (SELECT tier, week_no, min(day) AS week_start, max(day) AS week_end FROM t GROUP BY ALL)
SELECT t.tier, t.item, t.day, t.amount, t.entity, t.period, t.amount_converted, e.division_no, e.office_no,
       s.subject_l1, s.subject_l2, s.subject_l3, s.subject_code, e.settle_cycle, e.group_no, e.region, e.company,
       t.week_no, b.week_start, b.week_end
FROM t
LEFT JOIN entity_map e ON upper(rtrim(e.entity, ' ')) = upper(rtrim(t.entity, ' '))
LEFT JOIN subject_map s ON upper(rtrim(s.item, ' ')) = upper(rtrim(t.item, ' '))
LEFT JOIN b ON b.tier = t.tier AND b.week_no = t.week_no
"""

_ACCOUNTS = f"""
SELECT upper(rtrim(a.account_alias, ' ')) AS ak, upper(rtrim(a.entity, ' ')) AS aek, a.account_alias AS acc_alias,
       a.provider_name AS acc_provider, a.memo AS acc_memo, a.card_bank AS acc_card_bank, p.provider_code, p.bank_tier
FROM ({REFRESH_ACCOUNTS_SQL}) a
LEFT JOIN provider_map p ON upper(rtrim(p.provider_name, ' ')) = upper(rtrim(a.provider_name, ' '))
"""

BALANCE_MART_SQL = f"""
SELECT t.tier, upper(a.acc_alias) AS account_alias, t.entity, upper(a.acc_provider) AS provider_name, t.sheet, t.period,
  t.balance_date, t.balance_diff_converted AS balance_diff, t.backoffice_income_converted AS backoffice_income,
  upper(t.memo) AS memo, t.order_adjustment_converted AS order_adjustment, t.outgo_fee_converted AS outgo_fee,
  t.outgo_count, t.outgo_converted AS outgo, t.income_fee_converted AS income_fee, t.income_count,
  t.income_converted AS income, t.opening_converted AS opening, t.closing_converted AS closing, t.purpose,
  upper(a.acc_memo) AS account_memo, e.group_name, a.provider_code, a.bank_tier, e.division_no, e.entity_code,
  e.group_no, e.settle_time, e.settle_cycle, a.acc_card_bank AS card_bank, e.company
FROM ({TIER_BALANCES_SQL}) t
LEFT JOIN ({_ACCOUNTS}) a ON a.ak = upper(rtrim(t.account_alias, ' ')) AND a.aek = upper(rtrim(t.entity, ' '))
LEFT JOIN entity_map e ON upper(rtrim(e.entity, ' ')) = upper(rtrim(t.entity, ' '))
"""

LEDGER_MART_SQL = f"""
SELECT t.tier, t.subject_l1, t.subject_l2, t.subject_l3, upper(t.subject_l4) AS subject_l4, t.txn_date, t.period,
  t.amount, t.entity, t.txn_count, upper(t.account_alias) AS account_alias, upper(a.acc_provider) AS provider_name,
  upper(t.memo) AS memo, t.handler, t.txn_type, t.own_card, t.other_card, t.counterparty,
  upper(a.acc_memo) AS account_memo, e.group_name, a.provider_code, a.bank_tier, e.division_no, e.settle_time,
  e.settle_cycle, e.entity_code, e.group_no, t.serial_no, t.user_count, t.quantity, t.unit_price, t.duration,
  t.note, t.prepaid, t.package, t.currency, t.foreign_amount, t.memo_rate, t.amount_converted, e.company
FROM ({TIER_LEDGER_SQL}) t
LEFT JOIN ({_ACCOUNTS}) a ON a.ak = upper(rtrim(t.account_alias, ' ')) AND a.aek = upper(rtrim(t.entity, ' '))
LEFT JOIN entity_map e ON upper(rtrim(e.entity, ' ')) = upper(rtrim(t.entity, ' '))
"""

OPERATIONS_MART_SQL = f"""
SELECT tier, entity, period, file_path, row_no, op_date, channel, order_count, stake, amount, note,
       stake_converted, amount_converted
FROM ({TIER_OPERATIONS_SQL}) t
"""

FX_EXPOSURE_SQL = f"""
WITH t AS (SELECT * FROM ({TIER_LEDGER_SQL}) l
           WHERE upper(rtrim(entity, ' ')) IN (SELECT upper(rtrim(entity, ' ')) FROM entity_map WHERE book_currency = '林吉特')),
g AS (SELECT entity, period, tier, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS amount_total,
             CAST(sum(amount_converted) AS DECIMAL(38,8)) AS converted_total,
             count(CASE WHEN amount IS NOT NULL AND amount_converted IS NULL THEN 1 END) AS unconverted_lines
      FROM t GROUP BY ALL),
r AS (SELECT rate_month, count(*) AS n, max(CAST(round(rate, 4) AS DECIMAL(16,4))) AS rate
      FROM fx_rates WHERE currency = '林吉特' GROUP BY rate_month)
SELECT g.entity, g.period, g.tier, CAST(g.period - INTERVAL 1 MONTH AS DATE) AS rate_month,
       CASE WHEN r.n = 1 THEN r.rate END AS rate, g.lines, g.amount_total, g.converted_total, g.unconverted_lines
FROM g LEFT JOIN r ON r.rate_month = CAST(g.period - INTERVAL 1 MONTH AS DATE)
"""

LEDGER_BALANCE_TIEOUT_SQL = f"""
WITH l AS (
  SELECT entity, upper(rtrim(account_alias, ' ')) AS account_alias, txn_date AS day,
         sum(CASE WHEN subject_l2 = '充值' THEN amount END) AS deposits,
         sum(CASE WHEN subject_l2 = '提现' THEN amount END) AS withdrawals
  FROM ({CLEAN_LEDGER_SQL}) c
  WHERE sheet = '充值提现' AND txn_date IS NOT NULL AND account_alias IS NOT NULL GROUP BY ALL),
b AS (
  SELECT entity, upper(rtrim(account_alias, ' ')) AS account_alias, balance_date AS day,
         sum(income) AS income, sum(outgo) AS outgo
  FROM ({CLEAN_BALANCES_SQL}) x WHERE account_alias IS NOT NULL GROUP BY ALL)
SELECT coalesce(l.entity, b.entity) AS entity, coalesce(l.account_alias, b.account_alias) AS account_alias,
       coalesce(l.day, b.day) AS day,
       CAST(l.deposits AS DECIMAL(38,4)) AS deposits, CAST(l.withdrawals AS DECIMAL(38,4)) AS withdrawals,
       CAST(b.income AS DECIMAL(38,4)) AS income, CAST(b.outgo AS DECIMAL(38,4)) AS outgo,
       CAST(coalesce(b.income, 0) - coalesce(l.deposits, 0) AS DECIMAL(38,4)) AS deposit_gap,
       CAST(coalesce(b.outgo, 0) - coalesce(l.withdrawals, 0) AS DECIMAL(38,4)) AS withdrawal_gap
FROM l FULL JOIN b ON l.entity = b.entity AND l.account_alias = b.account_alias AND l.day = b.day
"""
