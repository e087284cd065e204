-- daily_staff_hours: reference result in DuckDB SQL over views named after the raw tables.
WITH staged_shifts AS (
  SELECT * FROM (
    SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out,
           CAST(COALESCE(hours_worked, CASE WHEN clock_out IS NOT NULL THEN CAST(CAST(sign((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * ((2 * abs((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * 100 + 60) // 120) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE 0 END) AS DECIMAL(10,4)) AS hours_worked,
           COALESCE(is_mid_shift_clockout, false) AS is_mid_shift_clockout, loaded_at
    FROM shift_entries
  ) WHERE hours_worked > 0
),
daily_staff_hours AS (
  SELECT shift_date, venue_id, CAST(SUM(hours_worked) AS DECIMAL(20,4)) AS total_hours_all_staff
  FROM staged_shifts GROUP BY shift_date, venue_id
)
SELECT * FROM daily_staff_hours
