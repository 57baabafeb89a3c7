-- avg_paid_per_claim: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT COALESCE(CAST(SUM(paid_amount) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS avg_paid_per_claim FROM pharmacy_claims
