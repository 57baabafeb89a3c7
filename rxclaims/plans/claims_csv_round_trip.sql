-- claims_csv_round_trip: DuckDB SQL stating the rows read back: the input with '' strings as NULL.
SELECT
    NULLIF(claim_id, '') AS claim_id,
    NULLIF(member_id, '') AS member_id,
    member_dob,
    NULLIF(member_state, '') AS member_state,
    NULLIF(plan_type, '') AS plan_type,
    NULLIF(drug_name, '') AS drug_name,
    NULLIF(ndc_code, '') AS ndc_code,
    NULLIF(drug_tier, '') AS drug_tier,
    days_supply,
    quantity_dispensed,
    NULLIF(prescriber_npi, '') AS prescriber_npi,
    NULLIF(pharmacy_id, '') AS pharmacy_id,
    dispensing_date,
    claim_submission_date,
    paid_amount,
    copay_amount,
    plan_paid_amount,
    NULLIF(formulary_status, '') AS formulary_status,
    NULLIF(prior_auth_flag, '') AS prior_auth_flag,
    NULLIF(claim_status, '') AS claim_status,
    NULLIF(rejection_code, '') AS rejection_code,
    NULLIF(data_quality_flag, '') AS data_quality_flag
FROM pharmacy_claims
