-- formulary_breakdown: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT formulary_status, prior_auth_flag, COUNT(claim_id) AS claim_count
FROM pharmacy_claims GROUP BY formulary_status, prior_auth_flag
