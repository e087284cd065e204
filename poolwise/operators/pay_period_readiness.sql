-- pay_period_readiness: reference result in DuckDB SQL over views named after the raw tables.
WITH found AS (
  SELECT venue_id, shift_date, kind AS point, 1 AS n, total_tip_pool AS money FROM {{orphan_dates}}
  UNION ALL SELECT venue_id, shift_date, 'takings', 1, 0 FROM {{duplicate_takings_days}}
  UNION ALL SELECT venue_id, shift_date, 'repeated', copies - 1, 0 FROM {{duplicate_shift_rows}}
  UNION ALL SELECT venue_id, shift_date, 'overlapping', 1, 0 FROM {{overlapping_shifts}}
  UNION ALL SELECT venue_id, shift_date, 'open', 1, 0 FROM {{open_shifts}} WHERE NOT paid
  UNION ALL SELECT venue_id, shift_date, 'paid', 0, total_payout FROM {{employee_payouts}}
)
SELECT p.venue_id, period_start, period_end,
       count(*) FILTER (point = 'hours_without_pool') AS days_without_pool,
       count(*) FILTER (point = 'pool_without_hours') AS days_without_hours,
       count(*) FILTER (point = 'takings') AS repeated_takings_days,
       CAST(coalesce(sum(n) FILTER (point = 'repeated'), 0) AS BIGINT) AS repeated_shifts,
       count(*) FILTER (point = 'overlapping') AS overlapping_staff_days,
       count(*) FILTER (point = 'open') AS unpaid_open_shifts,
       coalesce(sum(n), 0) = 0 AS ready,
       CAST(coalesce(sum(money) FILTER (point = 'paid'), 0) AS DECIMAL(20,2)) AS payable,
       CAST(coalesce(sum(money) FILTER (point = 'pool_without_hours'), 0) AS DECIMAL(20,2)) AS unpaid_pool
FROM pay_periods p LEFT JOIN found f ON f.venue_id = p.venue_id AND shift_date BETWEEN period_start AND period_end
GROUP BY p.venue_id, period_start, period_end
