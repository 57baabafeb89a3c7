-- claim_violation_register: DuckDB SQL stating the result over the view pharmacy_claims.
WITH numbered AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY member_id, ndc_code, dispensing_date ORDER BY claim_id NULLS FIRST, data_quality_flag NULLS FIRST) AS rn
    FROM pharmacy_claims
), flagged AS (
    SELECT *,
        (ndc_code IS NULL OR length(rtrim(ndc_code, ' ')) <> 11 OR regexp_matches(ndc_code, '[^0-9]')) AS ndc_format,
        (prescriber_npi IS NULL OR rtrim(prescriber_npi, ' ') = '') AS missing_npi,
        COALESCE(claim_submission_date < dispensing_date, false) AS date_integrity,
        COALESCE(copay_amount > paid_amount, false) AS copay_logic,
        COALESCE(formulary_status = 'Off-Formulary' AND prior_auth_flag = 'N' AND claim_status = 'Paid', false) AS formulary_conflict,
        rn > 1 AS duplicate_claim
    FROM numbered
), long AS (
    SELECT claim_id, member_id, paid_amount, data_quality_flag, 'ndc_format' AS check_name FROM flagged WHERE ndc_format
    UNION ALL SELECT claim_id, member_id, paid_amount, data_quality_flag, 'missing_npi' FROM flagged WHERE missing_npi
    UNION ALL SELECT claim_id, member_id, paid_amount, data_quality_flag, 'date_integrity' FROM flagged WHERE date_integrity
    UNION ALL SELECT claim_id, member_id, paid_amount, data_quality_flag, 'copay_logic' FROM flagged WHERE copay_logic
    UNION ALL SELECT claim_id, member_id, paid_amount, data_quality_flag, 'formulary_conflict' FROM flagged WHERE formulary_conflict
    UNION ALL SELECT claim_id, member_id, paid_amount, data_quality_flag, 'duplicate_claim' FROM flagged WHERE duplicate_claim
)
SELECT claim_id, member_id, check_name, data_quality_flag FROM long
