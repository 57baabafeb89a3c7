-- rejection_outcomes: DuckDB SQL stating the result over the view pharmacy_claims.
WITH c AS (
    SELECT *, row_number() OVER () AS rid, CASE WHEN claim_submission_date <> DATE '2099-12-31' THEN claim_submission_date END AS sent
    FROM pharmacy_claims
), following AS (
    SELECT r.rid, p.sent, MIN(p.claim_id) AS claim_id
    FROM c r JOIN c p ON p.member_id = r.member_id AND p.ndc_code = r.ndc_code AND p.sent >= r.sent
    WHERE r.claim_status = 'Rejected' AND p.claim_status = 'Paid' AND regexp_full_match(r.ndc_code, '[0-9]{11}')
    GROUP BY r.rid, p.sent
), next AS (
    SELECT rid, sent, claim_id FROM following QUALIFY row_number() OVER (PARTITION BY rid ORDER BY sent) = 1
)
SELECT c.claim_id, c.member_id, c.ndc_code, c.rejection_code, next.claim_id AS paid_claim_id, next.sent AS paid_submission_date,
    CAST(next.sent - c.sent AS INTEGER) AS days_to_payment
FROM c LEFT JOIN next USING (rid) WHERE c.claim_status = 'Rejected'
