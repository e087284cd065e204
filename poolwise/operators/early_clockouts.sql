-- early_clockouts: reference result in DuckDB SQL over views named after the raw tables.
SELECT * FROM (
  SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out,
         CAST(COALESCE(hours_worked, CASE WHEN clock_out IS NULL THEN 0 ELSE CAST(CAST(sign((epoch_us(clock_out) - epoch_us(clock_in))) * ((2 * abs((epoch_us(clock_out) - epoch_us(clock_in))) * 100 + 3600000000) // 7200000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END) AS DECIMAL(10,4)) AS audit_hours,
         CASE WHEN COALESCE(is_mid_shift_clockout, false) THEN 'flagged'
              WHEN clock_out IS NOT NULL AND CAST(COALESCE(hours_worked, CASE WHEN clock_out IS NULL THEN 0 ELSE CAST(CAST(sign((epoch_us(clock_out) - epoch_us(clock_in))) * ((2 * abs((epoch_us(clock_out) - epoch_us(clock_in))) * 100 + 3600000000) // 7200000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END) AS DECIMAL(10,4)) > 0 AND CAST(COALESCE(hours_worked, CASE WHEN clock_out IS NULL THEN 0 ELSE CAST(CAST(sign((epoch_us(clock_out) - epoch_us(clock_in))) * ((2 * abs((epoch_us(clock_out) - epoch_us(clock_in))) * 100 + 3600000000) // 7200000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) END) AS DECIMAL(10,4)) < 8 THEN 'short' END AS reason
  FROM shift_entries
) WHERE reason IS NOT NULL
