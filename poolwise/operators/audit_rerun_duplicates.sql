-- audit_rerun_duplicates: reference result in DuckDB SQL over views named after the raw tables.
WITH log AS (SELECT audit_id, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, shift_date, snapshot_timestamp, clock_in, clock_out, hours_at_snapshot, event_type, loaded_at FROM clockout_log)
SELECT venue_id, employee_name, shift_date, clock_in, clock_out, hours_at_snapshot, COUNT(DISTINCT audit_id) AS copies, COUNT(*) AS log_rows,
       MIN(snapshot_timestamp) AS first_snapshot, MAX(snapshot_timestamp) AS last_snapshot
FROM log GROUP BY venue_id, employee_name, shift_date, clock_in, clock_out, hours_at_snapshot HAVING COUNT(*) > 1
