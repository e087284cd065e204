-- reconcile_audit_log: reference result in DuckDB SQL over views named after the raw tables.
WITH logged AS (
  SELECT DISTINCT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, shift_date, clock_in, clock_out, hours_at_snapshot AS hours FROM clockout_log
),
early AS (
  SELECT DISTINCT venue_id, employee_name, shift_date, clock_in, clock_out, audit_hours AS hours FROM {{early_clockouts}}
),
worked AS (
  SELECT DISTINCT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, shift_date, clock_in FROM shift_entries
)
SELECT *, 'unlogged' AS status,
       (venue_id, employee_name, shift_date, clock_in) IN (SELECT (venue_id, employee_name, shift_date, clock_in) FROM logged) AS corrected
FROM (SELECT * FROM early EXCEPT SELECT * FROM logged)
UNION ALL
SELECT *, 'unsupported' AS status,
       (venue_id, employee_name, shift_date, clock_in) IN (SELECT (venue_id, employee_name, shift_date, clock_in) FROM worked) AS corrected
FROM (SELECT * FROM logged EXCEPT SELECT * FROM early)
