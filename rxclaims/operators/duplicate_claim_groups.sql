-- duplicate_claim_groups: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT member_id, ndc_code, dispensing_date, COUNT(*) AS claim_count,
    COUNT(DISTINCT claim_id) AS distinct_claim_ids, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid
FROM pharmacy_claims GROUP BY member_id, ndc_code, dispensing_date HAVING COUNT(*) >= 2
