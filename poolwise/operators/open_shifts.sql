-- open_shifts: reference result in DuckDB SQL over views named after the raw tables.
SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, hours_worked,
       COALESCE(hours_worked > 0, false) AS paid
FROM shift_entries WHERE clock_out IS NULL
