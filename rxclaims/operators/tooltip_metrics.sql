-- tooltip_metrics: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT 'monthly_trend' AS visual, strftime(dispensing_date, '%Y-%m') AS axis_value, COUNT(claim_id) AS claim_count,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims  GROUP BY 2
UNION ALL
SELECT 'error_type' AS visual, data_quality_flag AS axis_value, COUNT(claim_id) AS claim_count,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN') GROUP BY 2
UNION ALL
SELECT 'error_rate_by_plan' AS visual, plan_type AS axis_value, COUNT(claim_id) AS claim_count,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims  GROUP BY 2
UNION ALL
SELECT 'volume_by_tier' AS visual, drug_tier AS axis_value, COUNT(claim_id) AS claim_count,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims  GROUP BY 2
UNION ALL
SELECT 'top_drugs' AS visual, drug_name AS axis_value, COUNT(claim_id) AS claim_count,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims  GROUP BY 2
UNION ALL
SELECT 'formulary' AS visual, COALESCE(formulary_status, '') || '|' || COALESCE(prior_auth_flag, '') AS axis_value, COUNT(claim_id) AS claim_count,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims  GROUP BY 2
