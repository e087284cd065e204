-- pay_period_settlement: reference result in DuckDB SQL over views named after the raw tables.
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
closes AS (
  SELECT venue_id, period_end AS e, lag(period_end) OVER (PARTITION BY venue_id ORDER BY period_end) AS p
  FROM (SELECT DISTINCT venue_id, period_end FROM pay_periods)
),
hours AS (
  SELECT c.venue_id, c.e, s.shift_date, s.employee_name, SUM(s.hours_worked) AS h
  FROM closes c JOIN staged_shifts s ON s.venue_id = c.venue_id AND s.shift_date <= c.e
   AND (s.loaded_at IS NULL OR CAST(s.loaded_at AS DATE) <= c.e + 2)
  GROUP BY ALL
),
staff AS (SELECT venue_id, e, shift_date, SUM(h) AS t FROM hours GROUP BY ALL),
known AS (
  SELECT h.venue_id, h.e, h.shift_date, h.employee_name, SUM(CAST(CAST(sign(CAST(p.total_tip_pool * 100 AS HUGEINT)) * ((2 * abs(CAST(p.total_tip_pool * 100 AS HUGEINT)) * CAST(h.h * 10000 AS HUGEINT) + CAST(t.t * 10000 AS HUGEINT)) // (2 * CAST(t.t * 10000 AS HUGEINT))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(14,2))) AS total
  FROM hours h JOIN staff t ON t.venue_id = h.venue_id AND t.e = h.e AND t.shift_date = h.shift_date
  JOIN staged_tips p ON p.venue_id = h.venue_id AND p.shift_date = h.shift_date
   AND (p.loaded_at IS NULL OR CAST(p.loaded_at AS DATE) <= h.e + 2)
  GROUP BY ALL
),
parts AS (
  SELECT k.venue_id, k.e, k.employee_name, k.total AS amount, c.p IS NULL OR k.shift_date > c.p AS is_current
  FROM known k JOIN closes c ON c.venue_id = k.venue_id AND c.e = k.e
  UNION ALL
  SELECT k.venue_id, c.e, k.employee_name, -k.total, false
  FROM known k JOIN closes c ON c.venue_id = k.venue_id AND c.p = k.e
),
sums AS (
  SELECT venue_id, e, employee_name, COALESCE(SUM(amount) FILTER (is_current), 0) AS current_payout,
         COALESCE(SUM(amount) FILTER (NOT is_current), 0) AS adjustment, bool_or(is_current) AS paid
  FROM parts GROUP BY ALL
)
SELECT venue_id, e AS period_end, employee_name, CAST(current_payout AS DECIMAL(20,2)) AS current_payout,
       CAST(adjustment AS DECIMAL(20,2)) AS adjustment, CAST(current_payout + adjustment AS DECIMAL(20,2)) AS amount_due
FROM sums WHERE paid OR adjustment <> 0
