-- audit_summary_by_employee: reference result in DuckDB SQL over views named after the raw tables.
WITH log AS (SELECT audit_id, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, shift_date, snapshot_timestamp, clock_in, clock_out, hours_at_snapshot, event_type, loaded_at FROM clockout_log),
events AS (SELECT venue_id, employee_name, shift_date, clock_in, clock_out, hours_at_snapshot, COUNT(*) AS n FROM log GROUP BY venue_id, employee_name, shift_date, clock_in, clock_out, hours_at_snapshot)
SELECT venue_id, employee_name, CAST(date_trunc('month', shift_date) AS DATE) AS month,
       COUNT(*) AS events, CAST(SUM(n) AS BIGINT) AS log_rows, CAST(SUM(hours_at_snapshot) AS DECIMAL(20,4)) AS event_hours
FROM events GROUP BY venue_id, employee_name, CAST(date_trunc('month', shift_date) AS DATE)
