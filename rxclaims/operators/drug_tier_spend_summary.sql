-- drug_tier_spend_summary: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT drug_tier, COUNT(claim_id) AS claim_count, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid,
        COUNT(paid_amount) AS n_paid
    FROM pharmacy_claims GROUP BY drug_tier
)
SELECT drug_tier, claim_count, total_paid, CASE WHEN n_paid = 0 THEN NULL ELSE CAST(SIGN(total_paid) * ((2 * ABS(CAST(total_paid * 100 AS HUGEINT)) + n_paid) // (2 * n_paid)) / 100.0 AS DECIMAL(10,2)) END AS avg_paid_per_claim
FROM g ORDER BY total_paid DESC
