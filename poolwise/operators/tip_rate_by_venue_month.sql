-- tip_rate_by_venue_month: reference result in DuckDB SQL over views named after the raw tables.
WITH staged_tips AS (
  SELECT shift_date, venue_id, gross_sales,
         CAST(COALESCE(cash_tips, 0) AS DECIMAL(14,2)) AS cash_tips,
         CAST(COALESCE(credit_tips, 0) AS DECIMAL(14,2)) AS credit_tips,
         CAST(round(gross_sales * 0.19, 2) AS DECIMAL(14,2)) AS auto_gratuity_amount,
         CAST(round(gross_sales * 0.19 + COALESCE(cash_tips, 0) + COALESCE(credit_tips, 0), 2) AS DECIMAL(14,2)) AS total_tip_pool,
         loaded_at
  FROM daily_takings
)

SELECT *, CASE WHEN sales <> 0 THEN CAST(tips AS DOUBLE) / CAST(sales AS DOUBLE) END AS tip_rate FROM (
  SELECT venue_id, CAST(date_trunc('month', shift_date) AS DATE) AS month, COUNT(*) AS takings_rows,
         CAST(SUM(gross_sales) AS DECIMAL(20,2)) AS sales, CAST(SUM(cash_tips + credit_tips) AS DECIMAL(20,2)) AS tips,
         CAST(SUM(auto_gratuity_amount) AS DECIMAL(20,2)) AS auto_gratuity
  FROM staged_tips GROUP BY ALL)
