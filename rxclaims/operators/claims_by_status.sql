-- claims_by_status: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_status, COUNT(claim_id) AS claim_count FROM pharmacy_claims GROUP BY claim_status
