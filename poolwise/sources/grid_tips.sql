-- grid_tips: reference result in DuckDB SQL over views named after the raw tables.
WITH headers AS (
  SELECT sheet_id, tab, venue_id AS header_venue_id, list_transform(cells[1:26], lambda c: regexp_replace(c, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS names, len(cells) AS header_cells
  FROM sheet_grid WHERE row_no = 0
),
rows AS (
  SELECT g.venue_id, g.sheet_id, g.tab, g.row_no, g.cells, h.names
  FROM sheet_grid g JOIN headers h ON h.sheet_id = g.sheet_id AND h.tab = g.tab WHERE g.row_no > 0
),
checked AS (
  SELECT venue_id, sheet_id, tab, row_no, (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'shift_date') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'shift_date') THEN len(names) - list_position(list_reverse(names), 'shift_date') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_replace((CASE WHEN list_contains(names, 'shift_date') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'shift_date') THEN len(names) - list_position(list_reverse(names), 'shift_date') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) AS shift_date, (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'gross_sales') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'gross_sales') THEN len(names) - list_position(list_reverse(names), 'gross_sales') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'gross_sales') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'gross_sales') THEN len(names) - list_position(list_reverse(names), 'gross_sales') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(14,2)) END) AS gross_sales,
         (CASE WHEN ((CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END) = '') THEN CAST(0 AS DECIMAL(14,2)) ELSE (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(14,2)) END) END) AS cash_tips, (CASE WHEN ((CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END) = '') THEN CAST(0 AS DECIMAL(14,2)) ELSE (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(14,2)) END) END) AS credit_tips,
         list_filter([CASE WHEN (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'shift_date') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'shift_date') THEN len(names) - list_position(list_reverse(names), 'shift_date') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_replace((CASE WHEN list_contains(names, 'shift_date') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'shift_date') THEN len(names) - list_position(list_reverse(names), 'shift_date') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'shift_date' END, CASE WHEN (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'gross_sales') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'gross_sales') THEN len(names) - list_position(list_reverse(names), 'gross_sales') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'gross_sales') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'gross_sales') THEN len(names) - list_position(list_reverse(names), 'gross_sales') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(14,2)) END) IS NULL THEN 'gross_sales' END, CASE WHEN (NOT ((CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END) = '') AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'cash_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'cash_tips') THEN len(names) - list_position(list_reverse(names), 'cash_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(14,2)) END) IS NULL) THEN 'cash_tips' END, CASE WHEN (NOT ((CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END) = '') AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'credit_tips') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'credit_tips') THEN len(names) - list_position(list_reverse(names), 'credit_tips') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(14,2)) END) IS NULL) THEN 'credit_tips' END], lambda x: x IS NOT NULL) AS bad_fields
  FROM rows WHERE tab = 'DailyTips'
)
SELECT venue_id, sheet_id, row_no, shift_date, gross_sales, cash_tips, credit_tips FROM checked WHERE len(bad_fields) = 0
