-- overlapping_shifts: reference result in DuckDB SQL over views named after the raw tables.
WITH rows AS (
  SELECT row_number() OVER () AS id, venue_id, shift_date, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out
  FROM shift_entries WHERE clock_out > clock_in
),
flagged AS (
  SELECT a.id, a.venue_id, a.shift_date, a.employee_name,
         EXISTS (SELECT 1 FROM rows b WHERE b.venue_id = a.venue_id AND b.shift_date = a.shift_date
                 AND b.employee_name = a.employee_name AND b.id <> a.id
                 AND b.clock_in < a.clock_out AND a.clock_in < b.clock_out) AS hit
  FROM rows a
)
SELECT venue_id, shift_date, employee_name, COUNT(*) FILTER (WHERE hit) AS overlapping_rows, COUNT(*) AS shift_rows
FROM flagged GROUP BY venue_id, shift_date, employee_name HAVING COUNT(*) FILTER (WHERE hit) > 0
