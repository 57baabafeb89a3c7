-- completeness_check: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT
    CAST(COUNT(*) FILTER (WHERE claim_id IS NULL) AS BIGINT) AS null_claim_id,
    CAST(COUNT(*) FILTER (WHERE member_id IS NULL) AS BIGINT) AS null_member_id,
    CAST(COUNT(*) FILTER (WHERE member_dob IS NULL) AS BIGINT) AS null_member_dob,
    CAST(COUNT(*) FILTER (WHERE plan_type IS NULL) AS BIGINT) AS null_plan_type,
    CAST(COUNT(*) FILTER (WHERE ndc_code IS NULL) AS BIGINT) AS null_ndc_code,
    CAST(COUNT(*) FILTER (WHERE drug_tier IS NULL) AS BIGINT) AS null_drug_tier,
    CAST(COUNT(*) FILTER (WHERE (prescriber_npi IS NULL OR rtrim(prescriber_npi, ' ') = '')) AS BIGINT) AS missing_prescriber_npi,
    CAST(COUNT(*) FILTER (WHERE dispensing_date IS NULL) AS BIGINT) AS null_dispensing_date,
    CAST(COUNT(*) FILTER (WHERE claim_submission_date IS NULL) AS BIGINT) AS null_submission_date,
    CAST(COUNT(*) FILTER (WHERE paid_amount IS NULL) AS BIGINT) AS null_paid_amount,
    CAST(COUNT(*) FILTER (WHERE copay_amount IS NULL) AS BIGINT) AS null_copay_amount,
    CAST(COUNT(*) FILTER (WHERE plan_paid_amount IS NULL) AS BIGINT) AS null_plan_paid_amount
FROM pharmacy_claims
