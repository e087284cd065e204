-- load_counts: reference result in DuckDB SQL over views named after the raw tables.
WITH rows AS (
  SELECT venue_id, shift_date, 's' AS src FROM shift_entries
  UNION ALL SELECT venue_id, shift_date, 't' FROM daily_takings
  UNION ALL SELECT venue_id, shift_date, 'a' FROM clockout_log
)
SELECT venue_id, shift_date, COUNT(*) FILTER (WHERE src = 's') AS shift_rows,
       COUNT(*) FILTER (WHERE src = 't') AS takings_rows, COUNT(*) FILTER (WHERE src = 'a') AS audit_rows
FROM rows GROUP BY venue_id, shift_date
