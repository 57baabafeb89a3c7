-- tier_spend_concentration: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT drug_tier, COUNT(*) AS claim_count, CAST(SUM(plan_paid_amount) AS DECIMAL(22,2)) AS total_plan_paid
    FROM pharmacy_claims GROUP BY drug_tier
), t AS (SELECT SUM(claim_count) AS n, SUM(total_plan_paid) AS p FROM g)
SELECT drug_tier, claim_count, total_plan_paid, CAST(((2 * 10000 * (claim_count) + (t.n)) // NULLIF(2 * (t.n), 0)) / 100.0 AS DECIMAL(5,2)) AS pct_of_claims,
    CASE WHEN total_plan_paid IS NULL OR t.p IS NULL OR t.p = 0 THEN NULL ELSE CAST(
        SIGN(total_plan_paid) * SIGN(t.p) * ((2 * 10000 * ABS(CAST(total_plan_paid * 100 AS HUGEINT)) + ABS(CAST(t.p * 100 AS HUGEINT)))
        // (2 * ABS(CAST(t.p * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(5,2)) END AS pct_of_plan_paid
FROM g, t ORDER BY pct_of_plan_paid DESC
