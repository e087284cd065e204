-- overnight_shifts: reference result in DuckDB SQL over views named after the raw tables.
SELECT * FROM (
  SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out,
         CAST(clock_in AS DATE) <> shift_date AS starts_other_day,
         COALESCE(CAST(clock_out AS DATE) <> shift_date, false) AS ends_other_day
  FROM shift_entries
) WHERE starts_other_day OR ends_other_day
