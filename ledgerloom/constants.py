"""Business constants of the bookkeeping workbooks.

The workbooks are written in Chinese; sheet names, marker items and keywords
below are the exact texts found in them.
"""

import datetime as _dt

# Transaction sheets that feed the ledger: deposits/withdrawals, adjustments,
# frozen funds, loans, loans to Taiwan, expenses.
LEDGER_SHEETS = ("充值提现", "收支调整", "冻结", "借入借出", "借出台湾", "费用")
EXPENSE_SHEET = "费用"
DEPOSIT_SHEET = "充值提现"
# Sheets of funds that come back: frozen funds, loans, loans to Taiwan.
FUND_SHEETS = ("冻结", "借入借出", "借出台湾")

# Balance sheets: banks and payment providers.
BALANCE_SHEETS = ("余额表-银行", "余额表-三方")

# The daily report sheet and its structural marker items.
REPORT_SHEET = "日报"
PROFIT_MARKER = "三、利润"          # first profit line
CASH_MARKER = "九、可分配现金"       # distributable cash
BALANCE_MARKER = "余额表"           # balance-sheet section start
BAD_DEBT_MARKER = "坏帐"            # bad debt
REPORT_MARKERS = (PROFIT_MARKER, CASH_MARKER, BALANCE_MARKER, BAD_DEBT_MARKER)

# Expense memos dated on or after this day use the slash layout.
EXPENSE_CUTOVER = _dt.date(2022, 3, 9)

# Level-3 subjects (commission, fraud loss, deposit) whose memos use the short
# layout sub4/counterparty/note.
SHORT_MEMO_SUBJECTS = ("系统佣金", "被盗刷", "保证金")

# Note keywords that flag prepaid expenses and package deals.
PREPAID_WORD = "预付"
PACKAGE_WORD = "套餐"

# Cell texts that mean "no value" in the exported sheets.
SENTINELS = ("nan", "NaT", "None")

# Currency code of the ringgit, the one foreign booking currency.
RINGGIT = "林吉特"

# Characters stripped from account, phone and card numbers.
NUMBER_WHITESPACE = " \t\n\r"

# Default run date of the daily jobs.
DEFAULT_AS_OF = _dt.date(2023, 6, 15)

# Level-2 subjects of the deposit sheet: deposits and withdrawals.
DEPOSIT_SUBJECT = "充值"
WITHDRAWAL_SUBJECT = "提现"

# Status of an account that is no longer in use.
CANCELLED = "注销"

# Settlement cycles: weekly, half-monthly and monthly.
WEEKLY = "周结"
HALF_MONTHLY = "半月结"
MONTHLY = "月结"
