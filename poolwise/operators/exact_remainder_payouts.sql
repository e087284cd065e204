-- exact_remainder_payouts: reference result in DuckDB SQL over views named after the raw tables.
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
employee_daily_hours AS (
  SELECT shift_date, venue_id, employee_name, CAST(SUM(hours_worked) AS DECIMAL(20,4)) AS hours_worked, COUNT(*) AS shift_count
  FROM staged_shifts GROUP BY shift_date, venue_id, employee_name
),
daily_staff_hours AS (
  SELECT shift_date, venue_id, CAST(SUM(hours_worked) AS DECIMAL(20,4)) AS total_hours_all_staff
  FROM staged_shifts GROUP BY shift_date, venue_id
)
,
pools AS (SELECT venue_id, shift_date, gross_sales, auto_gratuity_amount, cash_tips, credit_tips, total_tip_pool, COUNT(*) AS copies
          FROM tip_pool GROUP BY ALL),
paired AS (
  SELECT h.venue_id, h.shift_date, h.employee_name, h.hours_worked, t.total_hours_all_staff, p.gross_sales, p.auto_gratuity_amount,
         p.cash_tips, p.credit_tips, p.total_tip_pool, p.copies,
         CAST(p.total_tip_pool * 100 AS HUGEINT) * CAST(h.hours_worked * 10000 AS HUGEINT) AS prod,
         CAST(t.total_hours_all_staff * 10000 AS HUGEINT) AS w_total,
         CAST(p.total_tip_pool * 100 AS HUGEINT) AS pool_cents
  FROM employee_daily_hours h
  JOIN daily_staff_hours t ON t.venue_id = h.venue_id AND t.shift_date = h.shift_date
  JOIN pools p ON p.venue_id = h.venue_id AND p.shift_date = h.shift_date
),
floored AS (
  SELECT *, CASE WHEN prod >= 0 THEN prod // w_total ELSE -((-prod + w_total - 1) // w_total) END AS floor_cents FROM paired
),
ranked AS (
  SELECT *, pool_cents - SUM(floor_cents) OVER g AS leftover,
         row_number() OVER (g ORDER BY prod - floor_cents * w_total DESC, employee_name ASC) AS place
  FROM floored
  WINDOW g AS (PARTITION BY venue_id, shift_date, gross_sales, auto_gratuity_amount, cash_tips, credit_tips, total_tip_pool)
)
SELECT venue_id, shift_date, employee_name, hours_worked, total_hours_all_staff, total_tip_pool,
       CAST(CAST(floor_cents + CASE WHEN place <= leftover THEN 1 ELSE 0 END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS total_payout
FROM ranked, range(CAST(copies AS BIGINT)) AS copy(i)
