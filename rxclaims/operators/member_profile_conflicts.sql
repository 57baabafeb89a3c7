-- member_profile_conflicts: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT member_id, COUNT(*) AS claim_rows, COUNT(DISTINCT member_dob) AS dob_values,
    COUNT(DISTINCT member_state) AS state_values, COUNT(DISTINCT plan_type) AS plan_values
FROM pharmacy_claims
WHERE member_id IS NOT NULL
GROUP BY member_id
HAVING COUNT(DISTINCT member_dob) > 1 OR COUNT(DISTINCT member_state) > 1 OR COUNT(DISTINCT plan_type) > 1
