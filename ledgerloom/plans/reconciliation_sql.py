"""DuckDB SQL stating what the comparisons between sheets return."""

from ledgerloom.plans.cleaning_sql import CLEAN_ACCOUNTS_SQL, CLEAN_LEDGER_SQL, RESHAPE_DAILY_REPORT_SQL, WORKBOOKS_SQL

_KEY = "upper(rtrim({}, ' '))"

LEDGER_ACCOUNT_CONFLICTS_SQL = f"""
WITH a AS (
  SELECT {_KEY.format('c.entity')} AS e, w.period AS p, {_KEY.format('c.account_alias')} AS al, c.status,
         {_KEY.format('c.provider_name')} AS prov
  FROM ({CLEAN_ACCOUNTS_SQL}) c JOIN ({WORKBOOKS_SQL}) w USING (file_path)),
l AS (
  SELECT *, {_KEY.format('entity')} AS e, {_KEY.format('account_alias')} AS al, {_KEY.format('provider_name')} AS prov
  FROM ({CLEAN_LEDGER_SQL}) x WHERE account_alias IS NOT NULL),
known AS (SELECT * FROM l WHERE EXISTS (SELECT 1 FROM a WHERE a.e = l.e AND a.p = l.period AND a.al = l.al)),
issues AS (
  SELECT *, 'not_listed' AS issue FROM l
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.e = l.e AND a.p = l.period AND a.al = l.al)
  UNION ALL
  SELECT *, 'cancelled' FROM known k
  WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.e = k.e AND a.p = k.period AND a.al = k.al AND a.status IS DISTINCT FROM '注销')
  UNION ALL
  SELECT *, 'other_provider' FROM known k
  WHERE prov IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM a WHERE a.e = k.e AND a.p = k.period AND a.al = k.al AND (a.prov IS NULL OR a.prov = k.prov)))
SELECT file_path, sheet, row_no, issue, entity, period, account_alias, provider_name, amount FROM issues
"""

REPORT_LEDGER_TIEOUT_SQL = f"""
WITH led AS (SELECT entity, txn_date AS day, {_KEY.format('subject_l3')} AS s, amount FROM ({CLEAN_LEDGER_SQL}) x),
m AS (
  SELECT DISTINCT {_KEY.format('item')} AS i, {_KEY.format('subject_l3')} AS s FROM subject_map
  WHERE subject_l3 IS NOT NULL AND {_KEY.format('subject_l3')} IN (SELECT s FROM led WHERE s IS NOT NULL)),
sides AS (
  SELECT entity, day, s, amount AS l, NULL AS r, 1 AS n FROM led WHERE day IS NOT NULL AND s IN (SELECT s FROM m)
  UNION ALL
  SELECT entity, day, m.s, NULL, amount, 0 FROM ({RESHAPE_DAILY_REPORT_SQL}) x JOIN m ON m.i = {_KEY.format('x.item')}
  WHERE amount IS NOT NULL)
SELECT entity, day, s AS subject_l3, CAST(sum(n) AS BIGINT) AS lines, CAST(sum(l) AS DECIMAL(38,4)) AS ledger_amount,
       CAST(sum(r) AS DECIMAL(38,4)) AS report_amount, CAST(sum(l) - sum(r) AS DECIMAL(38,4)) AS difference
FROM sides GROUP BY ALL HAVING sum(l) IS NOT NULL OR sum(r) IS NOT NULL
"""
