-- member_count_cube: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT concat_ws(',', CASE WHEN GROUPING(plan_type) = 0 THEN 'plan_type' END, CASE WHEN GROUPING(drug_tier) = 0 THEN 'drug_tier' END,
        CASE WHEN GROUPING(member_state) = 0 THEN 'member_state' END, CASE WHEN GROUPING(month_start) = 0 THEN 'month_start' END) AS grouped_by,
    plan_type, drug_tier, member_state, month_start, COUNT(DISTINCT member_id) AS member_count
FROM (SELECT *, CAST(date_trunc('month', dispensing_date) AS DATE) AS month_start FROM pharmacy_claims)
GROUP BY CUBE (plan_type, drug_tier, member_state, month_start)
