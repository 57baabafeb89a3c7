-- formulary_conflict_exposure_by_plan: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT plan_type, COUNT(*) FILTER (WHERE COALESCE(formulary_status = 'Off-Formulary' AND prior_auth_flag = 'N' AND claim_status = 'Paid', false)) AS conflict_claims,
        CAST(COALESCE(SUM(paid_amount) FILTER (WHERE COALESCE(formulary_status = 'Off-Formulary' AND prior_auth_flag = 'N' AND claim_status = 'Paid', false)), 0) AS DECIMAL(22,2)) AS conflict_paid,
        CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS plan_paid
    FROM pharmacy_claims GROUP BY plan_type
)
SELECT plan_type, conflict_claims, conflict_paid, plan_paid, CASE WHEN conflict_paid IS NULL OR plan_paid IS NULL OR plan_paid = 0 THEN NULL ELSE CAST(
        SIGN(conflict_paid) * SIGN(plan_paid) * ((2 * 10000 * ABS(CAST(conflict_paid * 100 AS HUGEINT)) + ABS(CAST(plan_paid * 100 AS HUGEINT)))
        // (2 * ABS(CAST(plan_paid * 100 AS HUGEINT)))) / 100.0 AS DECIMAL(7,2)) END AS pct_of_plan_paid FROM g
