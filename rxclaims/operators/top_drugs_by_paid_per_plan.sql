-- top_drugs_by_paid_per_plan: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT plan_type, drug_name, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid FROM pharmacy_claims GROUP BY plan_type, drug_name
), r AS (SELECT plan_type, drug_name, total_paid,
    CAST(RANK() OVER (PARTITION BY plan_type ORDER BY total_paid DESC NULLS LAST) AS INTEGER) AS paid_rank FROM g)
SELECT plan_type, drug_name, total_paid, paid_rank FROM r WHERE paid_rank <= 10
