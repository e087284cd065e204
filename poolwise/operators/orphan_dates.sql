-- orphan_dates: reference result in DuckDB SQL over views named after the raw tables.
WITH staged_shifts AS (
  SELECT * FROM (
    SELECT shift_date, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out,
           CAST(COALESCE(hours_worked, CASE WHEN clock_out IS NOT NULL THEN CAST(CAST(sign((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * ((2 * abs((sign((epoch_us(clock_out) - epoch_us(clock_in))) * (abs((epoch_us(clock_out) - epoch_us(clock_in))) // 60000000))) * 100 + 60) // 120) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(10,2)) ELSE 0 END) AS DECIMAL(10,4)) AS hours_worked,
           COALESCE(is_mid_shift_clockout, false) AS is_mid_shift_clockout, loaded_at
    FROM shift_entries
  ) WHERE hours_worked > 0
),
staged_tips AS (
  SELECT shift_date, venue_id, gross_sales,
         CAST(COALESCE(cash_tips, 0) AS DECIMAL(14,2)) AS cash_tips,
         CAST(COALESCE(credit_tips, 0) AS DECIMAL(14,2)) AS credit_tips,
         CAST(round(gross_sales * 0.19, 2) AS DECIMAL(14,2)) AS auto_gratuity_amount,
         CAST(round(gross_sales * 0.19 + COALESCE(cash_tips, 0) + COALESCE(credit_tips, 0), 2) AS DECIMAL(14,2)) AS total_tip_pool,
         loaded_at
  FROM daily_takings
),
tip_pool AS (
  SELECT shift_date, venue_id, gross_sales, cash_tips, credit_tips, auto_gratuity_amount, total_tip_pool FROM staged_tips
),
daily_staff_hours AS (
  SELECT shift_date, venue_id, CAST(SUM(hours_worked) AS DECIMAL(20,4)) AS total_hours_all_staff
  FROM staged_shifts GROUP BY shift_date, venue_id
)
,
pools AS (SELECT venue_id, shift_date, COUNT(*) AS pool_rows, CAST(SUM(total_tip_pool) AS DECIMAL(14,2)) AS total_tip_pool
          FROM tip_pool GROUP BY venue_id, shift_date)
SELECT COALESCE(h.venue_id, p.venue_id) AS venue_id, COALESCE(h.shift_date, p.shift_date) AS shift_date,
       CASE WHEN p.venue_id IS NULL THEN 'hours_without_pool' ELSE 'pool_without_hours' END AS kind,
       h.total_hours_all_staff AS staff_hours, COALESCE(p.pool_rows, 0) AS pool_rows, p.total_tip_pool
FROM daily_staff_hours h FULL OUTER JOIN pools p ON p.venue_id = h.venue_id AND p.shift_date = h.shift_date
WHERE h.venue_id IS NULL OR p.venue_id IS NULL
