-- formulary_conflict_check: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, drug_name, formulary_status, prior_auth_flag, claim_status, paid_amount
FROM pharmacy_claims
WHERE formulary_status = 'Off-Formulary' AND prior_auth_flag = 'N' AND claim_status = 'Paid'
ORDER BY paid_amount DESC
