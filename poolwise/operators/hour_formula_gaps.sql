-- hour_formula_gaps: reference result in DuckDB SQL over views named after the raw tables.
SELECT * FROM (
  SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out,
         CAST(CAST(sign((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * ((2 * abs((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * 100 + 60) // 120) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS pay_hours, CAST(CAST(sign((epoch_us(clock_out) - epoch_us(clock_in))) * ((2 * abs((epoch_us(clock_out) - epoch_us(clock_in))) * 100 + 3600000000) // 7200000000) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) AS audit_hours
  FROM shift_entries WHERE hours_worked IS NULL AND clock_out IS NOT NULL
) WHERE pay_hours <> audit_hours
