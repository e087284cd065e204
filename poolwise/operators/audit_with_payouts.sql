-- audit_with_payouts: reference result in DuckDB SQL over views named after the raw tables.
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
),
employee_payouts AS (
  SELECT h.shift_date, h.venue_id, h.employee_name, h.hours_worked, h.shift_count, t.total_hours_all_staff,
         CAST(h.hours_worked AS DOUBLE) / CAST(t.total_hours_all_staff AS DOUBLE) AS hours_share_pct,
         p.gross_sales, p.auto_gratuity_amount, p.cash_tips, p.credit_tips, p.total_tip_pool,
         CAST(CAST(sign(CAST(p.auto_gratuity_amount * 100 AS HUGEINT)) * ((2 * abs(CAST(p.auto_gratuity_amount * 100 AS HUGEINT)) * CAST(h.hours_worked * 10000 AS HUGEINT) + CAST(t.total_hours_all_staff * 10000 AS HUGEINT)) // (2 * CAST(t.total_hours_all_staff * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS auto_gratuity_share,
         CAST(CAST(sign(CAST(p.cash_tips * 100 AS HUGEINT)) * ((2 * abs(CAST(p.cash_tips * 100 AS HUGEINT)) * CAST(h.hours_worked * 10000 AS HUGEINT) + CAST(t.total_hours_all_staff * 10000 AS HUGEINT)) // (2 * CAST(t.total_hours_all_staff * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS cash_share,
         CAST(CAST(sign(CAST(p.credit_tips * 100 AS HUGEINT)) * ((2 * abs(CAST(p.credit_tips * 100 AS HUGEINT)) * CAST(h.hours_worked * 10000 AS HUGEINT) + CAST(t.total_hours_all_staff * 10000 AS HUGEINT)) // (2 * CAST(t.total_hours_all_staff * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS credit_share,
         CAST(CAST(sign(CAST(p.total_tip_pool * 100 AS HUGEINT)) * ((2 * abs(CAST(p.total_tip_pool * 100 AS HUGEINT)) * CAST(h.hours_worked * 10000 AS HUGEINT) + CAST(t.total_hours_all_staff * 10000 AS HUGEINT)) // (2 * CAST(t.total_hours_all_staff * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS total_payout
  FROM employee_daily_hours h
  JOIN daily_staff_hours t ON t.shift_date = h.shift_date AND t.venue_id = h.venue_id
  JOIN tip_pool p ON p.shift_date = h.shift_date AND p.venue_id = h.venue_id
)
,
log AS (SELECT audit_id, venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, shift_date, snapshot_timestamp, clock_in, clock_out, hours_at_snapshot, event_type, loaded_at FROM clockout_log),
events AS (SELECT DISTINCT venue_id, employee_name, shift_date, clock_in, clock_out, hours_at_snapshot FROM log)
SELECT e.venue_id, e.shift_date, e.employee_name, e.clock_in, e.clock_out, e.hours_at_snapshot,
       p.hours_worked AS day_hours, p.total_payout
FROM events e LEFT JOIN employee_payouts p
  ON p.venue_id = e.venue_id AND p.shift_date = e.shift_date AND p.employee_name = e.employee_name
