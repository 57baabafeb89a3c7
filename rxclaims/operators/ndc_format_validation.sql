-- ndc_format_validation: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, ndc_code, ndc_validation_status FROM (
    SELECT claim_id, ndc_code, CASE WHEN ndc_code IS NULL THEN 'MISSING'
         WHEN length(rtrim(ndc_code, ' ')) <> 11 THEN 'INVALID_LENGTH'
         WHEN regexp_matches(ndc_code, '[^0-9]') THEN 'NON_NUMERIC'
         ELSE 'VALID' END AS ndc_validation_status
    FROM pharmacy_claims)
WHERE ndc_validation_status <> 'VALID'
ORDER BY claim_id NULLS FIRST
