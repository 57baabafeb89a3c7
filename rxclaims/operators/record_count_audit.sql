-- record_count_audit: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT
    COUNT(claim_id) AS total_records,
    COUNT(DISTINCT member_id) AS distinct_members,
    MIN(dispensing_date) AS earliest_dispensing_date,
    MAX(dispensing_date) AS latest_dispensing_date,
    MIN(claim_submission_date) AS earliest_submission_date,
    MAX(claim_submission_date) AS latest_submission_date
FROM pharmacy_claims
