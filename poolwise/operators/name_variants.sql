-- name_variants: reference result in DuckDB SQL over views named after the raw tables.
WITH names AS (SELECT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, COUNT(*) AS n FROM shift_entries GROUP BY ALL)
SELECT venue_id, lower(employee_name) AS folded_name, list_sort(list(employee_name)) AS variants, CAST(SUM(n) AS BIGINT) AS shift_rows
FROM names GROUP BY venue_id, lower(employee_name) HAVING COUNT(*) >= 2
