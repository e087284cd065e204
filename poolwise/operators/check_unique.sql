-- check_unique: reference result in DuckDB SQL over views named after the raw tables.
WITH staged_tips AS (
  SELECT shift_date, venue_id, gross_sales,
         CAST(COALESCE(cash_tips, 0) AS DECIMAL(14,2)) AS cash_tips,
         CAST(COALESCE(credit_tips, 0) AS DECIMAL(14,2)) AS credit_tips,
         CAST(round(gross_sales * 0.19, 2) AS DECIMAL(14,2)) AS auto_gratuity_amount,
         CAST(round(gross_sales * 0.19 + COALESCE(cash_tips, 0) + COALESCE(credit_tips, 0), 2) AS DECIMAL(14,2)) AS total_tip_pool,
         loaded_at
  FROM daily_takings
)
, staged_audit_log AS (SELECT audit_id, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, shift_date, snapshot_timestamp, clock_in, clock_out, hours_at_snapshot, event_type, loaded_at FROM clockout_log)
SELECT 'staged_tips' AS relation, key_value, COUNT(*) AS occurrences
FROM (SELECT CAST(venue_id AS VARCHAR) || '|' || strftime(shift_date, '%Y-%m-%d') AS key_value FROM staged_tips) WHERE key_value IS NOT NULL GROUP BY key_value HAVING COUNT(*) > 1
UNION ALL
SELECT 'staged_audit_log' AS relation, audit_id AS key_value, COUNT(*) AS occurrences
FROM staged_audit_log WHERE audit_id IS NOT NULL GROUP BY audit_id HAVING COUNT(*) > 1
