-- negative_amounts: reference result in DuckDB SQL over views named after the raw tables.
SELECT * FROM (
  SELECT venue_id, shift_date, gross_sales, cash_tips, credit_tips,
         list_filter([CASE WHEN gross_sales < 0 THEN 'gross_sales' END, CASE WHEN cash_tips < 0 THEN 'cash_tips' END,
                      CASE WHEN credit_tips < 0 THEN 'credit_tips' END], lambda x: x IS NOT NULL) AS negative_fields
  FROM daily_takings
) WHERE len(negative_fields) > 0
