"""DuckDB SQL stating what the cleaning and reshaping queries return.

Each constant reads the input tables as views named after them.  They are
independent statements of the same rules, used to test the Spark plans.
"""

NUMERIC = r"'[+-]?[0-9]+(\.[0-9]+)?'"

WORKBOOKS_SQL = """
SELECT file_path, file_name, split_part(file_name, '.', 1) AS entity,
       make_date(CAST(split_part(folder, '-', 1) AS INTEGER), CAST(split_part(folder, '-', 2) AS INTEGER), 1) AS period
FROM workbook_files
WHERE ends_with(file_name, 'xlsx') AND NOT contains(file_name, '~$')
"""

DISCOVER_WORKBOOKS_SQL = WORKBOOKS_SQL

IGNORED_FILES_SQL = """
WITH paths AS (
  SELECT file_path FROM ledger_rows UNION SELECT file_path FROM balance_rows
  UNION SELECT file_path FROM report_rows UNION SELECT file_path FROM operation_rows
  UNION SELECT file_path FROM account_rows
)
SELECT f.file_path, f.folder, f.file_name,
       CASE WHEN contains(f.file_name, '~$') THEN 'lock_file' ELSE 'not_xlsx' END AS reason,
       f.file_path IN (SELECT file_path FROM paths) AS has_sheet_rows
FROM workbook_files f
WHERE NOT (ends_with(f.file_name, 'xlsx') AND NOT contains(f.file_name, '~$'))
"""

# Typed ledger rows with the expense parse; reject is the load-error reason.
TYPED_LEDGER_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL}),
base AS (
  SELECT r.*, wb.entity, wb.period, CAST(r.txn_date AS DATE) AS d, upper(r.memo) AS mu,
         string_split(upper(r.memo), '/') AS mp
  FROM ledger_rows r JOIN wb USING (file_path)
  WHERE r.sheet IN ('充值提现', '收支调整', '冻结', '借入借出', '借出台湾', '费用')
    AND regexp_full_match(trim(r.amount, ' '), {NUMERIC})
),
f AS (
  SELECT *, sheet = '费用' AND d >= DATE '2022-03-09' AS structured,
         regexp_matches(subject_l3, '系统佣金|被盗刷|保证金') AS short_l,
         mp[6] AS lnote
  FROM base
),
g AS (
  SELECT *, coalesce(structured AND NOT short_l, false) AS is_long,
         coalesce(structured AND short_l, false) AS is_short,
         coalesce(contains(lnote, '*'), false) AS has_star,
         coalesce(len(string_split(lnote, '*')) >= 3, false) AS star3,
         string_split(replace(lnote, ',', ''), '*') AS sp
  FROM f
)
SELECT file_path, sheet, row_no, entity, period, serial_no, d AS txn_date, subject_l1, subject_l2, subject_l3,
  account_alias, provider_name, CAST(trim(amount, ' ') AS DECIMAL(20,4)) AS amount,
  CASE WHEN regexp_full_match(trim(txn_count, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(txn_count, ' ') AS BIGINT) END AS txn_count,
  CASE WHEN regexp_full_match(trim(user_count, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(user_count, ' ') AS BIGINT) END AS user_count,
  own_card, other_card, txn_type, handler,
  CASE WHEN structured THEN mu ELSE memo END AS memo,
  CASE WHEN is_long OR is_short THEN mp[1] END AS subject_l4,
  CASE WHEN is_long AND regexp_full_match(trim(replace(mp[2], ',', ''), ' '), {NUMERIC}) THEN TRY_CAST(trim(replace(mp[2], ',', ''), ' ') AS DECIMAL(20,4)) END AS quantity,
  CASE WHEN is_long AND regexp_full_match(trim(replace(mp[3], ',', ''), ' '), {NUMERIC}) THEN TRY_CAST(trim(replace(mp[3], ',', ''), ' ') AS DECIMAL(20,4)) END AS unit_price,
  CASE WHEN is_long AND regexp_full_match(trim(replace(mp[4], ',', ''), ' '), {NUMERIC}) THEN TRY_CAST(trim(replace(mp[4], ',', ''), ' ') AS DECIMAL(20,4)) END AS duration,
  CASE WHEN is_long THEN mp[5] WHEN is_short THEN mp[2] END AS counterparty,
  CASE WHEN is_long THEN lnote WHEN is_short THEN mp[3] END AS note,
  CASE WHEN is_long AND contains(lnote, '预付') THEN 'Y' END AS prepaid,
  CASE WHEN is_long AND contains(lnote, '套餐') THEN 'Y' END AS package,
  CASE WHEN is_long AND has_star AND star3 THEN regexp_replace(sp[2], '[\\p{{Nd}}()+?:.]', '', 'g') END AS currency,
  CASE WHEN is_long AND has_star AND star3 THEN TRY_CAST(nullif(regexp_extract(sp[2], '[0-9]+(\\.[0-9]+)?'), '') AS DECIMAL(20,4)) END AS foreign_amount,
  CASE WHEN is_long AND has_star AND star3 THEN TRY_CAST(nullif(regexp_extract(sp[3], '[0-9]+(\\.[0-9]+)?'), '') AS DECIMAL(20,8)) END AS memo_rate,
  CASE WHEN structured AND subject_l3 IS NULL THEN 'expense_no_subject'
       WHEN is_short AND memo IS NULL THEN 'expense_no_memo'
       WHEN is_long AND has_star AND NOT star3 THEN 'note_one_star' END AS reject,
  sheet = '费用' AND d IS NULL AS undated_expense
FROM g
"""

LEDGER_COLUMNS_SQL = """file_path, sheet, row_no, entity, period, serial_no, txn_date, subject_l1, subject_l2,
  subject_l3, account_alias, provider_name, amount, txn_count, user_count, own_card, other_card, txn_type, handler,
  memo, subject_l4, quantity, unit_price, duration, counterparty, note, prepaid, package, currency, foreign_amount,
  memo_rate"""

CLEAN_LEDGER_SQL = f"""
SELECT {LEDGER_COLUMNS_SQL} FROM ({TYPED_LEDGER_SQL}) t WHERE reject IS NULL AND NOT undated_expense
"""

PARSE_EXPENSES_SQL = f"""
SELECT file_path, row_no, entity, period, txn_date, subject_l3, amount, memo, subject_l4, quantity, unit_price,
       duration, counterparty, note, prepaid, package, currency, foreign_amount, memo_rate
FROM ({TYPED_LEDGER_SQL}) t
WHERE sheet = '费用' AND reject IS NULL AND txn_date IS NOT NULL
"""

_MONEY = "CASE WHEN regexp_full_match(trim({c}, ' '), " + NUMERIC + ") THEN TRY_CAST(trim({c}, ' ') AS DECIMAL(20,4)) END AS {c}"
_COUNT = "CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END AS {c}"
_SENT = "CASE WHEN {c} NOT IN ('nan', 'NaT', 'None') THEN {c} END AS {c}"

CLEAN_BALANCES_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL})
SELECT b.file_path, b.sheet, b.row_no, wb.entity, wb.period, CAST(b.balance_date AS DATE) AS balance_date,
  {_SENT.format(c='account_alias')}, {_SENT.format(c='provider_name')}, {_SENT.format(c='purpose')},
  {', '.join(_MONEY.format(c=c) for c in ['opening', 'closing', 'income', 'income_fee', 'outgo', 'outgo_fee',
                                         'balance_diff', 'backoffice_income', 'order_adjustment'])},
  {_COUNT.format(c='income_count')}, {_COUNT.format(c='outgo_count')}, {_SENT.format(c='memo')}
FROM balance_rows b JOIN wb USING (file_path)
WHERE b.sheet IN ('余额表-银行', '余额表-三方') AND b.balance_date IS NOT NULL
"""

_DATE_RE = (
    r"'^([0-9]{4})(?:-([0-9]{2})-([0-9]{2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?|/([0-9]{1,2})/([0-9]{1,2})"
    r"|年([0-9]{1,2})月([0-9]{1,2})日|\.([0-9]{2})\.([0-9]{2}))$'"
)


def _text_date(c: str) -> str:
    t = f"trim({c}, ' \t\n\r')"
    g = [f"regexp_extract({t}, {_DATE_RE}, {i})" for i in range(10)]
    m = f"coalesce(nullif({g[2]}, ''), nullif({g[4]}, ''), nullif({g[6]}, ''), nullif({g[8]}, ''))"
    d = f"coalesce(nullif({g[3]}, ''), nullif({g[5]}, ''), nullif({g[7]}, ''), nullif({g[9]}, ''))"
    return (
        f"CASE WHEN regexp_matches({t}, {_DATE_RE}) THEN "
        f"TRY_CAST(try_strptime({g[1]} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE) END"
    )


def _first_number(c: str) -> str:
    return f"TRY_CAST(nullif(regexp_extract(replace({c}, ',', ''), '[+-]?[0-9]+(\\.[0-9]+)?'), '') AS DECIMAL(20,4))"


CLEAN_OPERATIONS_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL})
SELECT o.file_path, o.row_no, wb.entity, wb.period, {_text_date('o.op_date')} AS op_date, o.channel,
  {_first_number('o.order_count')} AS order_count, {_first_number('o.stake')} AS stake,
  {_first_number('o.amount')} AS amount, o.note
FROM operation_rows o JOIN wb USING (file_path)
WHERE regexp_full_match(trim(o.amount, ' '), {NUMERIC})
"""


def _account_select(source: str) -> str:
    def s(c, expr=None):
        e = expr or c
        return f"CASE WHEN {e} NOT IN ('nan', 'NaT', 'None') THEN {e} END AS {c}"

    strip = "trim({c}, ' \t\n\r')"
    return f"""
SELECT wb.entity, a.file_path, a.row_no,
  CASE WHEN regexp_full_match(trim(a.serial_no, ' '), {NUMERIC}) THEN a.serial_no END AS serial_no,
  {s('account_type')}, {s('account_alias')}, {s('provider_name')}, {s('holder')},
  {s('account_no', strip.format(c='account_no'))}, {s('login')}, {s('phone', strip.format(c='phone'))},
  {s('province')}, {s('city')}, {s('credit_grade')},
  CASE WHEN regexp_full_match(trim(a.price, ' '), {NUMERIC}) THEN TRY_CAST(trim(a.price, ' ') AS DECIMAL(20,4)) END AS price,
  {_text_date("CASE WHEN a.purchase_date NOT IN ('nan', 'NaT', 'None') THEN a.purchase_date END")} AS purchase_date,
  {s('status')}, {s('card_bank')}, {s('handler')}, {s('memo')}
FROM account_rows a JOIN ({source}) wb USING (file_path)
WHERE a.account_alias IS NOT NULL
"""


CLEAN_ACCOUNTS_SQL = _account_select(WORKBOOKS_SQL)

LATEST_ACCOUNT_FILES_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL})
SELECT file_path, file_name, entity, period, 'current' AS source FROM wb WHERE period = DATE '2023-06-01'
UNION ALL
SELECT file_path, file_name, entity, period, 'previous' AS source FROM wb
WHERE period = DATE '2023-05-01'
  AND file_name NOT IN (SELECT file_name FROM wb WHERE period = DATE '2023-06-01')
"""

REFRESH_ACCOUNTS_SQL = _account_select(
    f"SELECT file_path, entity FROM ({LATEST_ACCOUNT_FILES_SQL}) laf"
)

MARKERS_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL})
SELECT r.file_path, wb.entity, wb.period,
  min(CASE WHEN item = '三、利润' THEN row_no END) AS profit_row,
  min(CASE WHEN item = '九、可分配现金' THEN row_no END) AS cash_row,
  min(CASE WHEN item = '余额表' THEN row_no END) AS balance_row,
  min(CASE WHEN item = '坏帐' THEN row_no END) AS bad_debt_row
FROM report_rows r JOIN wb USING (file_path)
GROUP BY r.file_path, wb.entity, wb.period
"""

DROP_BETWEEN_MARKERS_SQL = f"""
SELECT r.file_path, r.row_no, r.item
FROM report_rows r JOIN ({MARKERS_SQL}) m USING (file_path)
WHERE m.cash_row IS NOT NULL AND m.bad_debt_row IS NOT NULL
  AND NOT (r.row_no > m.cash_row AND r.row_no < m.bad_debt_row)
"""

DROP_FROM_MARKER_SQL = f"""
SELECT r.file_path, r.row_no, r.item
FROM report_rows r JOIN ({MARKERS_SQL}) m USING (file_path)
WHERE m.balance_row IS NOT NULL AND r.row_no < m.balance_row
"""

MARKER_POSITION_SQL = f"""
SELECT file_path, marker, row_no FROM ({MARKERS_SQL}) m
UNPIVOT INCLUDE NULLS (row_no FOR marker IN (profit_row AS '三、利润', cash_row AS '九、可分配现金',
                                             balance_row AS '余额表', bad_debt_row AS '坏帐'))
"""

UNPIVOT_DAYS_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL}),
c AS (SELECT r.file_path, r.row_no, r.item, unnest(r.cells) AS c FROM report_rows r JOIN wb USING (file_path))
SELECT file_path, row_no, c.col_no AS col_no, item, c.header AS header, c.value AS value,
  CASE WHEN regexp_full_match(trim(c.value, ' '), {NUMERIC}) THEN TRY_CAST(trim(c.value, ' ') AS DECIMAL(20,4)) END AS amount
FROM c
"""

CUTOFF_DAYS_SQL = f"""
WITH wb AS ({WORKBOOKS_SQL}),
c AS (SELECT r.file_path, r.row_no, unnest(r.cells) AS c FROM report_rows r JOIN wb USING (file_path)),
s AS (SELECT file_path, row_no, min(CASE WHEN c.header = '2023/6/13' THEN c.col_no END) OVER (PARTITION BY file_path, row_no) AS stop, c FROM c)
SELECT file_path, row_no, c.col_no AS col_no, c.header AS header FROM s WHERE stop IS NULL OR c.col_no <= stop
"""


def reshape_sql(trim: str = "between", cutoff_text: str = None, cutoff_periods_sql: str = None) -> str:
    """Long daily report rows after the trim and an optional cutoff header."""
    keep = {
        "between": "m.cash_row IS NOT NULL AND m.bad_debt_row IS NOT NULL AND NOT (r.row_no > m.cash_row AND r.row_no < m.bad_debt_row)",
        "from": "m.balance_row IS NOT NULL AND r.row_no < m.balance_row",
    }[trim]
    if cutoff_text is None:
        stop = "NULL"
    else:
        scope = "TRUE" if cutoff_periods_sql is None else f"period IN ({cutoff_periods_sql})"
        stop = (
            f"CASE WHEN {scope} THEN min(CASE WHEN c.header = '{cutoff_text}' THEN c.col_no END) "
            "OVER (PARTITION BY file_path, row_no) END"
        )
    return f"""
WITH t AS (
  SELECT r.file_path, r.row_no, m.entity, m.period, r.item, r.cells
  FROM report_rows r JOIN ({MARKERS_SQL}) m USING (file_path)
  WHERE {keep} AND r.item IS NOT NULL
),
c AS (SELECT file_path, row_no, entity, period, item, unnest(cells) AS c FROM t),
s AS (SELECT *, {stop} AS stop FROM c)
SELECT file_path, row_no, c.col_no AS col_no, entity, period, item,
  CAST(strptime(c.header, '%Y/%-m/%-d') AS DATE) AS day,
  CASE WHEN regexp_full_match(trim(c.value, ' '), {NUMERIC}) THEN TRY_CAST(trim(c.value, ' ') AS DECIMAL(20,4)) END AS amount
FROM s
WHERE (stop IS NULL OR c.col_no <= stop) AND regexp_full_match(c.header, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}')
"""


RESHAPE_DAILY_REPORT_SQL = reshape_sql("between")

US_WEEK_SQL = "CAST((dayofyear(day) + dayofweek(date_trunc('year', day)) - 1) // 7 + 1 AS INTEGER)"

US_WEEK_NUMBERS_SQL = f"""
SELECT DISTINCT day, {US_WEEK_SQL} AS week_no FROM ({RESHAPE_DAILY_REPORT_SQL}) x
"""

WEEK_BOUNDS_SQL = f"""
SELECT {US_WEEK_SQL} AS week_no, min(day) AS week_start, max(day) AS week_end
FROM ({RESHAPE_DAILY_REPORT_SQL}) x GROUP BY 1
"""

WEEK_BOUNDS_BY_YEAR_SQL = f"""
SELECT CAST(year(day) AS INTEGER) AS year, {US_WEEK_SQL} AS week_no, min(day) AS week_start, max(day) AS week_end
FROM ({RESHAPE_DAILY_REPORT_SQL}) x GROUP BY 1, 2
"""

PREVIOUS_MONTH_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT period FROM ({WORKBOOKS_SQL}) w),
r AS (SELECT rate_month, count(*) AS n, max(CAST(round(rate, 4) AS DECIMAL(16,4))) AS rate
      FROM fx_rates WHERE currency = '林吉特' GROUP BY rate_month)
SELECT p.period, CAST(p.period - INTERVAL 1 MONTH AS DATE) AS rate_month, r.rate
FROM p LEFT JOIN r ON r.rate_month = CAST(p.period - INTERVAL 1 MONTH AS DATE)
"""

LOAD_ERRORS_SQL = f"""
WITH m AS ({MARKERS_SQL}),
missing AS (
  SELECT file_path, '日报' AS sheet, CAST(NULL AS INTEGER) AS row_no, 'missing_marker' AS reason, '九、可分配现金' AS detail
  FROM m WHERE cash_row IS NULL
  UNION ALL
  SELECT file_path, '日报', NULL, 'missing_marker', '坏帐' FROM m WHERE bad_debt_row IS NULL
),
headers AS (
  SELECT DISTINCT r.file_path, '日报' AS sheet, CAST(NULL AS INTEGER) AS row_no, 'bad_day_header' AS reason,
         c.header AS detail
  FROM (SELECT file_path, unnest(cells) AS c FROM report_rows) r
  WHERE r.file_path IN (SELECT file_path FROM ({WORKBOOKS_SQL}) w) AND c.col_no >= 2
    AND NOT coalesce(regexp_full_match(c.header, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}'), false)
),
expenses AS (
  SELECT file_path, sheet, row_no, reject AS reason, CAST(NULL AS VARCHAR) AS detail
  FROM ({TYPED_LEDGER_SQL}) t WHERE reject IS NOT NULL
)
SELECT DISTINCT * FROM (SELECT * FROM missing UNION ALL SELECT * FROM headers UNION ALL SELECT * FROM expenses) u
"""
