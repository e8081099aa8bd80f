"""ledgerloom: Spark jobs for multi-entity monthly bookkeeping.

Each business entity keeps one hand-edited workbook per month.  The decoded
sheet rows of those workbooks are cleaned into ledger, balance, daily-report,
operations and account tables, converted into the reporting currency at the
previous month's rate, split into a hot tier (current and previous month) and
a closed tier (older months), and joined to entity, provider and subject
mappings to form the analyst marts.

Every operator is a DataFrame -> DataFrame function; the ``plans`` package
wires them into runnable jobs that take a folder of input tables.
"""

__version__ = "0.1.0"
