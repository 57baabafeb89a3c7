-- measures_by_group: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT plan_type, CAST(date_trunc('month', dispensing_date) AS DATE) AS month_start, COUNT(*) AS total_claims,
    COUNT(*) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')) AS flagged_claims, COALESCE(CAST(COUNT(*) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS error_rate,
    CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid, CAST(SUM(plan_paid_amount) AS DECIMAL(22,2)) AS total_plan_paid,
    COALESCE(CAST(SUM(paid_amount) AS DOUBLE) / COUNT(*), 0.0) AS avg_paid_per_claim, COUNT(DISTINCT member_id) AS total_members
FROM pharmacy_claims GROUP BY 1, 2
