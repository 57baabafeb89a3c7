-- flagged_claims_count: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT COUNT(*) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')) AS flagged_claims_count FROM pharmacy_claims
