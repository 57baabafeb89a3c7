-- total_claims: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT COUNT(*) AS total_claims FROM pharmacy_claims
