-- unrostered_shift_workers: reference result in DuckDB SQL over views named after the raw tables.
WITH staged_shifts AS (
  SELECT * FROM (
    SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out,
           CAST(COALESCE(hours_worked, CASE WHEN clock_out IS NOT NULL THEN CAST(CAST(sign((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * ((2 * abs((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * 100 + 60) // 120) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE 0 END) AS DECIMAL(10,4)) AS hours_worked,
           COALESCE(is_mid_shift_clockout, false) AS is_mid_shift_clockout, loaded_at
    FROM shift_entries
  ) WHERE hours_worked > 0
),
employee_daily_hours AS (
  SELECT shift_date, venue_id, employee_name, CAST(SUM(hours_worked) AS DECIMAL(20,4)) AS hours_worked, COUNT(*) AS shift_count
  FROM staged_shifts GROUP BY shift_date, venue_id, employee_name
)
,
people AS (SELECT venue_id, employee_name, COUNT(*) AS days, CAST(SUM(hours_worked) AS DECIMAL(20,4)) AS hours
           FROM employee_daily_hours GROUP BY venue_id, employee_name),
listed AS (SELECT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, bool_or(is_active) AS active FROM (
  SELECT * FROM (SELECT venue_id, employee_name, COALESCE(role, 'server') AS role, (CASE WHEN is_active IS NULL THEN true
              WHEN lower(regexp_replace(is_active, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('1', 'on', 't', 'true', 'y', 'yes') THEN true
              WHEN lower(regexp_replace(is_active, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('0', 'off', 'f', 'false', 'n', 'no') THEN false END) AS is_active FROM staff_roster)
  WHERE employee_name IS NOT NULL AND is_active IS NOT NULL) GROUP BY ALL)
SELECT * FROM (
  SELECT p.venue_id, p.employee_name,
         CASE WHEN l.active IS NULL THEN 'absent' WHEN NOT l.active THEN 'inactive' END AS status, p.days, p.hours
  FROM people p LEFT JOIN listed l ON l.venue_id = p.venue_id AND l.employee_name = p.employee_name
) WHERE status IS NOT NULL
