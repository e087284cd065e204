-- duplicate_takings_days: reference result in DuckDB SQL over views named after the raw tables.
SELECT venue_id, shift_date, COUNT(*) AS takings_rows,
       COUNT(DISTINCT (gross_sales, cash_tips, credit_tips)) AS versions, MAX(loaded_at) AS last_loaded
FROM daily_takings GROUP BY venue_id, shift_date HAVING COUNT(*) > 1
