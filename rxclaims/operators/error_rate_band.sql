-- error_rate_band: DuckDB SQL stating the result over the view pharmacy_claims.
WITH r AS (SELECT COALESCE(CAST(COUNT(*) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS error_rate FROM pharmacy_claims)
SELECT error_rate, CASE WHEN error_rate <= 0.05 THEN 'green' WHEN error_rate <= 0.10 THEN 'yellow' ELSE 'red' END AS error_rate_band FROM r
