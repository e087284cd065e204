-- grid_header_check: reference result in DuckDB SQL over views named after the raw tables.
WITH headers AS (
  SELECT sheet_id, tab, venue_id AS header_venue_id, list_transform(cells[1:26], lambda c: regexp_replace(c, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS names, len(cells) AS header_cells
  FROM sheet_grid WHERE row_no = 0
),
checked AS (
  SELECT header_venue_id AS venue_id, sheet_id, tab,
         list_filter(CASE WHEN tab = 'Shifts' THEN ['shift_date', 'employee_name', 'clock_in']
                          WHEN tab = 'DailyTips' THEN ['shift_date', 'gross_sales'] ELSE [] END,
                     lambda r: NOT list_contains(names, r)) AS missing,
         list_sort(list_distinct(list_filter(names, lambda n: len(list_filter(names, lambda m: m = n)) > 1))) AS repeated,
         CAST(greatest(header_cells - 26, 0) AS INTEGER) AS cut_cells
  FROM headers
)
SELECT * FROM checked WHERE len(missing) > 0 OR len(repeated) > 0 OR cut_cells > 0
