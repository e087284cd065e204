-- grid_shifts: reference result in DuckDB SQL over views named after the raw tables.
WITH headers AS (
  SELECT sheet_id, tab, venue_id AS header_venue_id, list_transform(cells[1:26], lambda c: regexp_replace(c, '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS names, len(cells) AS header_cells
  FROM sheet_grid WHERE row_no = 0
),
rows AS (
  SELECT g.venue_id, g.sheet_id, g.tab, g.row_no, g.cells, h.names
  FROM sheet_grid g JOIN headers h ON h.sheet_id = g.sheet_id AND h.tab = g.tab WHERE g.row_no > 0
),
typed AS (
  SELECT venue_id, sheet_id, tab, row_no,
         (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'shift_date') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'shift_date') THEN len(names) - list_position(list_reverse(names), 'shift_date') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(regexp_replace((CASE WHEN list_contains(names, 'shift_date') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'shift_date') THEN len(names) - list_position(list_reverse(names), 'shift_date') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '%Y-%m-%d') AS DATE) END) AS shift_date, regexp_replace((CASE WHEN list_contains(names, 'employee_name') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'employee_name') THEN len(names) - list_position(list_reverse(names), 'employee_name') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS employee_name,
         (CASE WHEN (regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') OR regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')) AND (CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT) <= 23 AND CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT) <= 59 AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[6] AS BIGINT) ELSE 0 END) <= 59) THEN try(make_timestamp(CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[1] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[2] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[3] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT), (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[6] AS BIGINT) ELSE 0 END))) WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') AND (CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT) <= 23 AND CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT) <= 59 AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[6] AS BIGINT) ELSE 0 END) <= 59) THEN try(make_timestamp(CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[3] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[1] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[2] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_in') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_in') THEN len(names) - list_position(list_reverse(names), 'clock_in') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT), 0)) END) AS clock_in,
         CASE WHEN NOT ((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END) = '') THEN (CASE WHEN (regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') OR regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')) AND (CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT) <= 23 AND CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT) <= 59 AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[6] AS BIGINT) ELSE 0 END) <= 59) THEN try(make_timestamp(CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[1] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[2] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[3] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT), (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[6] AS BIGINT) ELSE 0 END))) WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}') AND (CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT) <= 23 AND CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT) <= 59 AND (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') THEN CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[6] AS BIGINT) ELSE 0 END) <= 59) THEN try(make_timestamp(CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[3] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[1] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[2] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[4] AS BIGINT), CAST(regexp_split_to_array(regexp_replace((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[-/ :]')[5] AS BIGINT), 0)) END) END AS clock_out,
         CASE WHEN NOT ((CASE WHEN list_contains(names, 'hours_worked') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'hours_worked') THEN len(names) - list_position(list_reverse(names), 'hours_worked') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'hours_worked') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'hours_worked') THEN len(names) - list_position(list_reverse(names), 'hours_worked') + 1 END)], '') END) = '') THEN (CASE WHEN regexp_full_match(regexp_replace((CASE WHEN list_contains(names, 'hours_worked') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'hours_worked') THEN len(names) - list_position(list_reverse(names), 'hours_worked') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(regexp_replace((CASE WHEN list_contains(names, 'hours_worked') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'hours_worked') THEN len(names) - list_position(list_reverse(names), 'hours_worked') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS DECIMAL(10,4)) END) END AS hours_worked,
         COALESCE(lower(regexp_replace((CASE WHEN list_contains(names, 'is_mid_shift_clockout') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'is_mid_shift_clockout') THEN len(names) - list_position(list_reverse(names), 'is_mid_shift_clockout') + 1 END)], '') END), '^[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) IN ('true', '1', 'yes', 'y'), false) AS is_mid_shift_clockout,
         ((CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'clock_out') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'clock_out') THEN len(names) - list_position(list_reverse(names), 'clock_out') + 1 END)], '') END) = '') AS out_blank, ((CASE WHEN list_contains(names, 'hours_worked') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'hours_worked') THEN len(names) - list_position(list_reverse(names), 'hours_worked') + 1 END)], '') END) IS NULL OR (CASE WHEN list_contains(names, 'hours_worked') THEN COALESCE(cells[(CASE WHEN list_contains(names, 'hours_worked') THEN len(names) - list_position(list_reverse(names), 'hours_worked') + 1 END)], '') END) = '') AS hours_blank
  FROM rows WHERE tab = 'Shifts'
),
checked AS (SELECT *, list_filter([CASE WHEN shift_date IS NULL THEN 'shift_date' END, CASE WHEN employee_name IS NULL THEN 'employee_name' END, CASE WHEN clock_in IS NULL THEN 'clock_in' END, CASE WHEN NOT out_blank AND clock_out IS NULL THEN 'clock_out' END, CASE WHEN NOT hours_blank AND hours_worked IS NULL THEN 'hours_worked' END], lambda x: x IS NOT NULL) AS bad_fields FROM typed)
SELECT venue_id, sheet_id, row_no, shift_date, employee_name, clock_in, clock_out, hours_worked, is_mid_shift_clockout
FROM checked WHERE len(bad_fields) = 0
