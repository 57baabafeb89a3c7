-- ndc_status_counts: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT CASE WHEN ndc_code IS NULL THEN 'MISSING'
         WHEN length(rtrim(ndc_code, ' ')) <> 11 THEN 'INVALID_LENGTH'
         WHEN regexp_matches(ndc_code, '[^0-9]') THEN 'NON_NUMERIC'
         ELSE 'VALID' END AS ndc_validation_status, COUNT(*) AS claim_count
FROM pharmacy_claims GROUP BY 1
