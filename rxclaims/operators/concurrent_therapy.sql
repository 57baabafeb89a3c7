-- concurrent_therapy: DuckDB SQL stating the result over the view pharmacy_claims.
WITH supplied AS (
    SELECT DISTINCT member_id, ndc_code, dispensing_date + CAST(unnest(range(days_supply)) AS INTEGER) AS day
    FROM pharmacy_claims
    WHERE claim_status = 'Paid' AND member_id IS NOT NULL AND dispensing_date IS NOT NULL AND regexp_full_match(ndc_code, '[0-9]{11}') AND days_supply >= 1
)
SELECT a.member_id, a.ndc_code AS ndc_code_a, b.ndc_code AS ndc_code_b, CAST(COUNT(*) AS INTEGER) AS overlap_days,
    MIN(a.day) AS first_overlap_date, MAX(a.day) AS last_overlap_date
FROM supplied a JOIN supplied b ON a.member_id = b.member_id AND a.day = b.day AND a.ndc_code < b.ndc_code
GROUP BY ALL
