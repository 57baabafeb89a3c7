-- resubmission_status_changes: DuckDB SQL stating the result over the view pharmacy_claims.
WITH numbered AS (
    SELECT claim_id, member_id, ndc_code, dispensing_date, claim_status,
        ROW_NUMBER() OVER w AS rn,
        FIRST_VALUE(claim_id) OVER w AS first_claim_id,
        FIRST_VALUE(claim_status) OVER w AS first_claim_status
    FROM pharmacy_claims
    WINDOW w AS (PARTITION BY member_id, ndc_code, dispensing_date
                 ORDER BY claim_id NULLS FIRST, claim_status NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT claim_id, member_id, ndc_code, dispensing_date, claim_status, first_claim_id, first_claim_status
FROM numbered
WHERE rn > 1 AND claim_status IS DISTINCT FROM first_claim_status
