-- rejection_code_distribution: DuckDB SQL stating the result over the view pharmacy_claims.
WITH rejected AS (
    SELECT rejection_code, COUNT(claim_id) AS rejection_count
    FROM pharmacy_claims WHERE claim_status = 'Rejected' GROUP BY rejection_code
), total AS (SELECT SUM(rejection_count) AS n FROM rejected)
SELECT rejection_code, rejection_count, CAST(((2 * 10000 * (rejection_count) + (total.n)) // NULLIF(2 * (total.n), 0)) / 100.0 AS DECIMAL(5,2)) AS pct_of_rejections
FROM rejected, total
ORDER BY rejection_count DESC, rejection_code NULLS FIRST
