-- slice_by_plan: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, member_dob, member_state, plan_type, drug_name, ndc_code, drug_tier, days_supply, quantity_dispensed, prescriber_npi, pharmacy_id, dispensing_date, claim_submission_date, paid_amount, copay_amount, plan_paid_amount, formulary_status, prior_auth_flag, claim_status, rejection_code, data_quality_flag FROM pharmacy_claims WHERE plan_type IN ('Medicare Part D', 'Medicaid')
