-- roster_conflicts: reference result in DuckDB SQL over views named after the raw tables.
WITH entries AS (SELECT venue_id, regexp_replace(employee_name, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name, role, is_active FROM (
  SELECT * FROM (SELECT venue_id, employee_name, COALESCE(role, 'server') AS role, (CASE WHEN is_active IS NULL THEN true
              WHEN lower(regexp_replace(is_active, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('1', 'on', 't', 'true', 'y', 'yes') THEN true
              WHEN lower(regexp_replace(is_active, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('0', 'off', 'f', 'false', 'n', 'no') THEN false END) AS is_active FROM staff_roster)
  WHERE employee_name IS NOT NULL AND is_active IS NOT NULL))
SELECT venue_id, employee_name, COUNT(*) AS entries, list_sort(list_distinct(list(role))) AS roles, bool_or(is_active) AS any_active
FROM entries GROUP BY venue_id, employee_name
HAVING COUNT(*) >= 2 AND (COUNT(DISTINCT role) > 1 OR COUNT(DISTINCT is_active) > 1)
