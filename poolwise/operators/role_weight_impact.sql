-- role_weight_impact: reference result in DuckDB SQL over views named after the raw tables.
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
),
csv_employees AS (
SELECT * FROM (SELECT venue_id, employee_name, COALESCE(role, 'server') AS role, (CASE WHEN is_active IS NULL THEN true
            WHEN lower(regexp_replace(is_active, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('1', 'on', 't', 'true', 'y', 'yes') THEN true
            WHEN lower(regexp_replace(is_active, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('0', 'off', 'f', 'false', 'n', 'no') THEN false END) AS is_active FROM staff_roster)
WHERE employee_name IS NOT NULL AND is_active IS NOT NULL
),
roles AS (
  SELECT DISTINCT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, lower(regexp_replace(role, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS role FROM csv_employees WHERE is_active
),
entries AS (SELECT venue_id, lower(regexp_replace(role, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS role, valid_from, weight FROM role_weights),
weights AS (
  SELECT h.venue_id, h.shift_date, h.employee_name, MAX(
    (SELECT MAX(w.weight) FROM entries w WHERE w.venue_id = r.venue_id AND w.role = r.role AND w.valid_from = (
      SELECT MAX(x.valid_from) FROM entries x WHERE x.venue_id = r.venue_id AND x.role = r.role AND x.valid_from <= h.shift_date))) AS weight
  FROM employee_daily_hours h JOIN roles r ON r.venue_id = h.venue_id AND r.employee_name = h.employee_name
  GROUP BY ALL
),
weighted AS (
  SELECT h.venue_id, h.shift_date, h.employee_name, CAST(h.hours_worked * COALESCE(w.weight, 1) AS DECIMAL(26,6)) AS wh
  FROM employee_daily_hours h LEFT JOIN weights w ON w.venue_id = h.venue_id AND w.shift_date = h.shift_date AND w.employee_name = h.employee_name
),
totals AS (SELECT venue_id, shift_date, SUM(wh) AS twh FROM weighted GROUP BY ALL),
amounts AS (
  SELECT e.venue_id, e.employee_name, CAST(date_trunc('month', e.shift_date) AS DATE) AS month, e.total_payout,
         CAST(CAST(sign(CAST(e.total_tip_pool * 100 AS HUGEINT)) * ((2 * abs(CAST(e.total_tip_pool * 100 AS HUGEINT)) * CAST(w.wh * 1000000 AS HUGEINT) + CAST(t.twh * 1000000 AS HUGEINT)) // (2 * CAST(t.twh * 1000000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2)) AS weighted_payout
  FROM employee_payouts e
  JOIN weighted w ON w.venue_id = e.venue_id AND w.shift_date = e.shift_date AND w.employee_name IS NOT DISTINCT FROM e.employee_name
  JOIN totals t ON t.venue_id = e.venue_id AND t.shift_date = e.shift_date
)
SELECT venue_id, employee_name, month, CAST(SUM(total_payout) AS DECIMAL(20,2)) AS hours_payout,
       CAST(SUM(weighted_payout) AS DECIMAL(20,2)) AS weighted_payout,
       CAST(SUM(weighted_payout) - SUM(total_payout) AS DECIMAL(20,2)) AS change
FROM amounts GROUP BY venue_id, employee_name, month
