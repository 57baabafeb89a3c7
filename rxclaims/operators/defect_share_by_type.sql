-- defect_share_by_type: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT data_quality_flag, COUNT(*) AS claim_count FROM pharmacy_claims GROUP BY data_quality_flag
), t AS (SELECT SUM(claim_count) AS n FROM g)
SELECT data_quality_flag, claim_count, CAST(((2 * 10000 * (claim_count) + (t.n)) // NULLIF(2 * (t.n), 0)) / 100.0 AS DECIMAL(5,2)) AS pct_of_claims
FROM g, t WHERE data_quality_flag <> 'CLEAN' ORDER BY claim_count DESC
