-- pharmacy_quality_scorecard: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT pharmacy_id, COUNT(claim_id) AS total_records, COUNT(*) FILTER (WHERE COALESCE(data_quality_flag <> 'CLEAN', false)) AS total_errors, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
    FROM pharmacy_claims GROUP BY pharmacy_id
), r AS (SELECT *, CAST(((2 * 10000 * (total_errors) + (total_records)) // NULLIF(2 * (total_records), 0)) / 100.0 AS DECIMAL(5,2)) AS error_rate_pct FROM g)
SELECT pharmacy_id, total_records, total_errors, error_rate_pct, CASE WHEN error_rate_pct IS NULL THEN 'D' WHEN error_rate_pct <= 5 THEN 'A' WHEN error_rate_pct <= 10 THEN 'B' WHEN error_rate_pct <= 20 THEN 'C' ELSE 'D' END AS data_quality_grade, total_paid FROM r
