-- duplicate_shift_rows: reference result in DuckDB SQL over views named after the raw tables.
SELECT shift_date, venue_id, employee_name, clock_in, clock_out, hours_worked, is_mid_shift_clockout, loaded_at, COUNT(*) AS copies FROM shift_entries GROUP BY ALL HAVING COUNT(*) > 1
