-- grid_records: reference result in DuckDB SQL over views named after the raw tables.
WITH headers AS (
  SELECT sheet_id, tab, venue_id AS header_venue_id, list_transform(cells[1:26], lambda c: regexp_replace(c, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS names, len(cells) AS header_cells
  FROM sheet_grid WHERE row_no = 0
),
rows AS (
  SELECT g.venue_id, g.sheet_id, g.tab, g.row_no, g.cells, h.names
  FROM sheet_grid g JOIN headers h ON h.sheet_id = g.sheet_id AND h.tab = g.tab WHERE g.row_no > 0
),
fields AS (SELECT venue_id, sheet_id, tab, row_no, cells, names, unnest(list_distinct(names)) AS field FROM rows)
SELECT venue_id, sheet_id, tab, row_no, field,
       COALESCE(cells[len(names) - list_position(list_reverse(names), field) + 1], '') AS value
FROM fields
