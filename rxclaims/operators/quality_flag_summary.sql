-- quality_flag_summary: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT data_quality_flag, COUNT(*) AS claim_count FROM pharmacy_claims GROUP BY data_quality_flag
), t AS (
    SELECT CAST(SUM(claim_count) AS BIGINT) AS total_records,
        CAST(COALESCE(SUM(claim_count) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')), 0) AS BIGINT) AS flagged_records FROM g
)
SELECT data_quality_flag, claim_count, total_records, flagged_records,
    CAST(((2 * 1000 * (flagged_records) + (total_records)) // NULLIF(2 * (total_records), 0)) / 10.0 AS DECIMAL(4,1)) AS flagged_pct
FROM g, t ORDER BY claim_count DESC
