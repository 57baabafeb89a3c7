-- error_type_distribution: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT data_quality_flag, COUNT(claim_id) AS claim_count FROM pharmacy_claims
WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN') GROUP BY data_quality_flag ORDER BY claim_count DESC, data_quality_flag NULLS FIRST
