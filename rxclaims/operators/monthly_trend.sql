-- monthly_trend: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT CAST(date_trunc('month', dispensing_date) AS DATE) AS month_start, COUNT(claim_id) AS claim_count, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims GROUP BY 1 ORDER BY 1 NULLS FIRST
