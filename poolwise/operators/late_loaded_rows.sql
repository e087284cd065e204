-- late_loaded_rows: reference result in DuckDB SQL over views named after the raw tables.
SELECT * FROM (
  SELECT 'shift_entries' AS source, venue_id, shift_date, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, loaded_at,
         CAST(CAST(loaded_at AS DATE) - shift_date AS INTEGER) AS delay_days
  FROM shift_entries WHERE loaded_at IS NOT NULL
  UNION ALL
  SELECT 'daily_takings', venue_id, shift_date, CAST(NULL AS VARCHAR), loaded_at,
         CAST(CAST(loaded_at AS DATE) - shift_date AS INTEGER)
  FROM daily_takings WHERE loaded_at IS NOT NULL
) WHERE delay_days > 2
