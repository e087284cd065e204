-- payout_history: reference result in DuckDB SQL over views named after the raw tables.
WITH shifts AS (SELECT *, coalesce(CAST(loaded_at AS DATE), DATE '0001-01-01') AS known FROM {{staged_shifts}}),
pools AS (SELECT *, coalesce(CAST(loaded_at AS DATE), DATE '0001-01-01') AS known FROM {{staged_tips}}),
days AS (SELECT venue_id, shift_date, known AS day FROM shifts UNION SELECT venue_id, shift_date, known FROM pools),
hours AS (
  SELECT d.venue_id, d.shift_date, day, employee_name, sum(hours_worked) AS own
  FROM days d JOIN shifts s ON s.venue_id = d.venue_id AND s.shift_date = d.shift_date AND known <= day GROUP BY ALL
),
staff AS (SELECT *, sum(own) OVER (PARTITION BY venue_id, shift_date, day) AS everyone FROM hours),
payouts AS (
  SELECT s.venue_id, s.shift_date, day, employee_name,
         sum(sign(total_tip_pool) * ((2 * abs(CAST(total_tip_pool * 100 AS HUGEINT)) * CAST(own * 10000 AS HUGEINT) + CAST(everyone * 10000 AS HUGEINT))
             // (2 * CAST(everyone * 10000 AS HUGEINT)))) AS cents
  FROM staff s JOIN pools p ON p.venue_id = s.venue_id AND p.shift_date = s.shift_date AND known <= day GROUP BY ALL
),
changes AS (
  SELECT *, lag(cents) OVER (PARTITION BY venue_id, shift_date, employee_name ORDER BY day) AS before FROM payouts
)
SELECT venue_id, shift_date, employee_name, row_number() OVER w AS version,
       nullif(day, DATE '0001-01-01') AS known_from, CAST(lead(day) OVER w - 1 AS DATE) AS known_to,
       CAST(CAST(cents AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS total_payout,
       CAST(CAST(cents - before AS DECIMAL(38,0)) * 0.01 AS DECIMAL(20,2)) AS change
FROM changes WHERE cents IS DISTINCT FROM before
WINDOW w AS (PARTITION BY venue_id, shift_date, employee_name ORDER BY day)
