-- total_paid: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid FROM pharmacy_claims
