-- duplicate_claim_detection: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, ndc_code, dispensing_date, paid_amount, occurrence_number FROM (
    SELECT claim_id, member_id, ndc_code, dispensing_date, paid_amount,
        CAST(ROW_NUMBER() OVER (PARTITION BY member_id, ndc_code, dispensing_date
            ORDER BY claim_id NULLS FIRST, paid_amount NULLS FIRST) AS INTEGER) AS occurrence_number
    FROM pharmacy_claims)
WHERE occurrence_number > 1
ORDER BY member_id, ndc_code, dispensing_date
