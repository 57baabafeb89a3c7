-- first_occurrence_claims: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, member_dob, member_state, plan_type, drug_name, ndc_code, drug_tier, days_supply, quantity_dispensed, prescriber_npi, pharmacy_id, dispensing_date, claim_submission_date, paid_amount, copay_amount, plan_paid_amount, formulary_status, prior_auth_flag, claim_status, rejection_code, data_quality_flag FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY member_id, ndc_code, dispensing_date ORDER BY claim_id NULLS FIRST, member_id NULLS FIRST, member_dob NULLS FIRST, member_state NULLS FIRST, plan_type NULLS FIRST, drug_name NULLS FIRST, ndc_code NULLS FIRST, drug_tier NULLS FIRST, days_supply NULLS FIRST, quantity_dispensed NULLS FIRST, prescriber_npi NULLS FIRST, pharmacy_id NULLS FIRST, dispensing_date NULLS FIRST, claim_submission_date NULLS FIRST, paid_amount NULLS FIRST, copay_amount NULLS FIRST, plan_paid_amount NULLS FIRST, formulary_status NULLS FIRST, prior_auth_flag NULLS FIRST, claim_status NULLS FIRST, rejection_code NULLS FIRST, data_quality_flag NULLS FIRST) AS rn
    FROM pharmacy_claims)
WHERE rn = 1
