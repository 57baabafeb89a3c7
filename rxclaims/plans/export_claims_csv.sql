-- export_claims_csv: DuckDB SQL stating the data line written for each row of pharmacy_claims.
SELECT
    CASE WHEN claim_id IS NULL THEN '' WHEN regexp_matches(claim_id, '[,"\r\n]') THEN '"' || replace(claim_id, '"', '""') || '"' ELSE claim_id END || ',' ||
    CASE WHEN member_id IS NULL THEN '' WHEN regexp_matches(member_id, '[,"\r\n]') THEN '"' || replace(member_id, '"', '""') || '"' ELSE member_id END || ',' ||
    COALESCE(strftime(member_dob, '%Y-%m-%d'), '') || ',' ||
    CASE WHEN member_state IS NULL THEN '' WHEN regexp_matches(member_state, '[,"\r\n]') THEN '"' || replace(member_state, '"', '""') || '"' ELSE member_state END || ',' ||
    CASE WHEN plan_type IS NULL THEN '' WHEN regexp_matches(plan_type, '[,"\r\n]') THEN '"' || replace(plan_type, '"', '""') || '"' ELSE plan_type END || ',' ||
    CASE WHEN drug_name IS NULL THEN '' WHEN regexp_matches(drug_name, '[,"\r\n]') THEN '"' || replace(drug_name, '"', '""') || '"' ELSE drug_name END || ',' ||
    CASE WHEN ndc_code IS NULL THEN '' WHEN regexp_matches(ndc_code, '[,"\r\n]') THEN '"' || replace(ndc_code, '"', '""') || '"' ELSE ndc_code END || ',' ||
    CASE WHEN drug_tier IS NULL THEN '' WHEN regexp_matches(drug_tier, '[,"\r\n]') THEN '"' || replace(drug_tier, '"', '""') || '"' ELSE drug_tier END || ',' ||
    COALESCE(CAST(days_supply AS VARCHAR), '') || ',' ||
    COALESCE(CAST(quantity_dispensed AS VARCHAR), '') || ',' ||
    CASE WHEN prescriber_npi IS NULL THEN '' WHEN regexp_matches(prescriber_npi, '[,"\r\n]') THEN '"' || replace(prescriber_npi, '"', '""') || '"' ELSE prescriber_npi END || ',' ||
    CASE WHEN pharmacy_id IS NULL THEN '' WHEN regexp_matches(pharmacy_id, '[,"\r\n]') THEN '"' || replace(pharmacy_id, '"', '""') || '"' ELSE pharmacy_id END || ',' ||
    COALESCE(strftime(dispensing_date, '%Y-%m-%d'), '') || ',' ||
    COALESCE(strftime(claim_submission_date, '%Y-%m-%d'), '') || ',' ||
    COALESCE(CAST(paid_amount AS VARCHAR), '') || ',' ||
    COALESCE(CAST(copay_amount AS VARCHAR), '') || ',' ||
    COALESCE(CAST(plan_paid_amount AS VARCHAR), '') || ',' ||
    CASE WHEN formulary_status IS NULL THEN '' WHEN regexp_matches(formulary_status, '[,"\r\n]') THEN '"' || replace(formulary_status, '"', '""') || '"' ELSE formulary_status END || ',' ||
    CASE WHEN prior_auth_flag IS NULL THEN '' WHEN regexp_matches(prior_auth_flag, '[,"\r\n]') THEN '"' || replace(prior_auth_flag, '"', '""') || '"' ELSE prior_auth_flag END || ',' ||
    CASE WHEN claim_status IS NULL THEN '' WHEN regexp_matches(claim_status, '[,"\r\n]') THEN '"' || replace(claim_status, '"', '""') || '"' ELSE claim_status END || ',' ||
    CASE WHEN rejection_code IS NULL THEN '' WHEN regexp_matches(rejection_code, '[,"\r\n]') THEN '"' || replace(rejection_code, '"', '""') || '"' ELSE rejection_code END || ',' ||
    CASE WHEN data_quality_flag IS NULL THEN '' WHEN regexp_matches(data_quality_flag, '[,"\r\n]') THEN '"' || replace(data_quality_flag, '"', '""') || '"' ELSE data_quality_flag END AS line
FROM pharmacy_claims
