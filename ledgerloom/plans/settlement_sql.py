"""DuckDB SQL stating the settlement statements as of 2023-06-15."""

from ledgerloom.plans.conversion_sql import TIER_REPORT_SQL

SETTLEMENT_STATEMENTS_SQL = f"""
WITH p AS (
  SELECT *, min(row_no) OVER (PARTITION BY file_path) AS first_row FROM ({TIER_REPORT_SQL}) t WHERE item = '三、利润'),
d AS (
  SELECT entity, day, amount, amount_converted FROM p WHERE row_no = first_row
  QUALIFY row_number() OVER (PARTITION BY file_path, day ORDER BY col_no) = 1),
c AS (
  SELECT DISTINCT upper(rtrim(entity, ' ')) AS e, settle_cycle FROM entity_map WHERE settle_cycle IN ('月结', '半月结', '周结')),
w AS (
  SELECT d.*, settle_cycle,
    CAST(CASE WHEN settle_cycle = '周结' THEN day - CAST(dayofweek(day) AS INTEGER)
         WHEN settle_cycle = '半月结' AND day(day) > 15 THEN date_trunc('month', day) + INTERVAL 15 DAY
         ELSE date_trunc('month', day) END AS DATE) AS window_start,
    CAST(CASE WHEN settle_cycle = '周结' THEN day - CAST(dayofweek(day) AS INTEGER) + 6
         WHEN settle_cycle = '半月结' AND day(day) <= 15 THEN date_trunc('month', day) + INTERVAL 14 DAY
         ELSE last_day(day) END AS DATE) AS window_end
  FROM d JOIN c ON c.e = upper(rtrim(d.entity, ' ')) WHERE amount IS NOT NULL)
SELECT entity, settle_cycle, window_start, window_end, CAST(sum(amount) AS DECIMAL(38,4)) AS profit_total,
  CASE WHEN count(*) = count(amount_converted) THEN CAST(sum(amount_converted) AS DECIMAL(38,8)) END AS converted_total,
  CAST(greatest(0, least(window_end, DATE '2023-06-13') - window_start + 1)
       - count(DISTINCT CASE WHEN day <= DATE '2023-06-13' THEN day END) AS INTEGER) AS missing_days,
  window_end > DATE '2023-06-13' AS is_open
FROM w GROUP BY entity, settle_cycle, window_start, window_end
"""
