-- volume_by_tier: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT drug_tier,
    CASE drug_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 WHEN 'Tier 4' THEN 4 WHEN 'Specialty' THEN 5 ELSE 6 END AS tier_order,
    COUNT(claim_id) AS claim_count
FROM pharmacy_claims GROUP BY drug_tier ORDER BY tier_order, drug_tier NULLS FIRST
