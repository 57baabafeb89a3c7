-- copay_logic_check: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, paid_amount, copay_amount, plan_paid_amount,
    CAST(copay_amount - paid_amount AS DECIMAL(13,2)) AS overage_amount
FROM pharmacy_claims
WHERE copay_amount > paid_amount
ORDER BY overage_amount DESC
