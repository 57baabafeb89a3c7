-- error_type_distribution_by_plan: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT plan_type, data_quality_flag, COUNT(claim_id) AS claim_count FROM pharmacy_claims
WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN') GROUP BY plan_type, data_quality_flag
