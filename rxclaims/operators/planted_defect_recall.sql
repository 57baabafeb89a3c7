-- planted_defect_recall: DuckDB SQL stating the result over the view pharmacy_claims.
WITH r AS (
SELECT 'INVALID_NDC' AS data_quality_flag,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'INVALID_NDC') AS labelled_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'INVALID_NDC' AND (ndc_code IS NULL OR length(rtrim(ndc_code, ' ')) <> 11 OR regexp_matches(ndc_code, '[^0-9]'))) AS caught_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS DISTINCT FROM 'INVALID_NDC' AND (ndc_code IS NULL OR length(rtrim(ndc_code, ' ')) <> 11 OR regexp_matches(ndc_code, '[^0-9]'))) AS other_flagged_rows
FROM pharmacy_claims
UNION ALL
SELECT 'MISSING_NPI' AS data_quality_flag,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'MISSING_NPI') AS labelled_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'MISSING_NPI' AND (prescriber_npi IS NULL OR rtrim(prescriber_npi, ' ') = '')) AS caught_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS DISTINCT FROM 'MISSING_NPI' AND (prescriber_npi IS NULL OR rtrim(prescriber_npi, ' ') = '')) AS other_flagged_rows
FROM pharmacy_claims
UNION ALL
SELECT 'DATE_MISMATCH' AS data_quality_flag,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'DATE_MISMATCH') AS labelled_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'DATE_MISMATCH' AND COALESCE(claim_submission_date < dispensing_date, false)) AS caught_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS DISTINCT FROM 'DATE_MISMATCH' AND COALESCE(claim_submission_date < dispensing_date, false)) AS other_flagged_rows
FROM pharmacy_claims
UNION ALL
SELECT 'COPAY_EXCEEDS_PAID' AS data_quality_flag,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'COPAY_EXCEEDS_PAID') AS labelled_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'COPAY_EXCEEDS_PAID' AND COALESCE(copay_amount > paid_amount, false)) AS caught_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS DISTINCT FROM 'COPAY_EXCEEDS_PAID' AND COALESCE(copay_amount > paid_amount, false)) AS other_flagged_rows
FROM pharmacy_claims
UNION ALL
SELECT 'FORMULARY_CONFLICT' AS data_quality_flag,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'FORMULARY_CONFLICT') AS labelled_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS NOT DISTINCT FROM 'FORMULARY_CONFLICT' AND COALESCE(formulary_status = 'Off-Formulary' AND prior_auth_flag = 'N' AND claim_status = 'Paid', false)) AS caught_rows,
    COUNT(*) FILTER (WHERE data_quality_flag IS DISTINCT FROM 'FORMULARY_CONFLICT' AND COALESCE(formulary_status = 'Off-Formulary' AND prior_auth_flag = 'N' AND claim_status = 'Paid', false)) AS other_flagged_rows
FROM pharmacy_claims
)
SELECT data_quality_flag, labelled_rows, caught_rows, CAST(((2 * 10000 * (caught_rows) + (labelled_rows)) // NULLIF(2 * (labelled_rows), 0)) / 100.0 AS DECIMAL(5,2)) AS recall_pct, other_flagged_rows FROM r
