-- rejection_code_distribution_by_plan: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT plan_type, rejection_code, COUNT(claim_id) AS rejection_count
    FROM pharmacy_claims WHERE claim_status = 'Rejected' GROUP BY plan_type, rejection_code
), t AS (SELECT plan_type, SUM(rejection_count) AS n FROM g GROUP BY plan_type)
SELECT g.plan_type, rejection_code, rejection_count, CAST(((2 * 10000 * (rejection_count) + (t.n)) // NULLIF(2 * (t.n), 0)) / 100.0 AS DECIMAL(5,2)) AS pct_of_plan_rejections
FROM g JOIN t ON g.plan_type IS NOT DISTINCT FROM t.plan_type
