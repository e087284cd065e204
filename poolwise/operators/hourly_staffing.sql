-- hourly_staffing: reference result in DuckDB SQL over views named after the raw tables.
WITH shifts AS (
  SELECT DISTINCT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, clock_in, clock_out FROM shift_entries WHERE clock_out > clock_in
),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', clock_in), clock_out, INTERVAL 1 HOUR)) AS hour FROM shifts
),
pieces AS (
  SELECT venue_id, hour, employee_name, epoch_us(greatest(clock_in, hour)) AS a, epoch_us(least(clock_out, hour + INTERVAL 1 HOUR)) AS b
  FROM hours WHERE clock_out > hour
),
-- Between two neighbouring times at which anyone comes or goes, nothing changes.
times AS (SELECT venue_id, hour, a AS moment FROM pieces UNION SELECT venue_id, hour, b FROM pieces),
stretches AS (SELECT *, lead(moment) OVER (PARTITION BY venue_id, hour ORDER BY moment) AS until FROM times),
levels AS (
  SELECT s.venue_id, s.hour, moment, until, count(DISTINCT employee_name) AS present
  FROM stretches s JOIN pieces p ON p.venue_id = s.venue_id AND p.hour = s.hour AND p.a <= moment AND p.b >= until
  GROUP BY ALL
),
peaks AS (SELECT venue_id, hour, max(present) AS peak_staff, sum(present * (until - moment)) AS micros FROM levels GROUP BY ALL),
staff AS (SELECT venue_id, hour, count(DISTINCT employee_name) AS staff FROM pieces GROUP BY ALL)
SELECT venue_id, hour, staff, peak_staff,
       CAST(CAST((2 * CAST(micros AS HUGEINT) * 10000 + 3600000000) // 7200000000 AS DECIMAL(38,0)) * 0.0001 AS DECIMAL(20,4)) AS staff_hours
FROM staff JOIN peaks USING (venue_id, hour)
