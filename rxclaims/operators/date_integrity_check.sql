-- date_integrity_check: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, dispensing_date, claim_submission_date,
    CAST(claim_submission_date - dispensing_date AS INTEGER) AS days_between
FROM pharmacy_claims
WHERE claim_submission_date < dispensing_date
ORDER BY claim_id NULLS FIRST
