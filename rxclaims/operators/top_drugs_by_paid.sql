-- top_drugs_by_paid: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT drug_name, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid FROM pharmacy_claims GROUP BY drug_name
), r AS (SELECT drug_name, total_paid, CAST(RANK() OVER (ORDER BY total_paid DESC NULLS LAST) AS INTEGER) AS paid_rank FROM g)
SELECT drug_name, total_paid, paid_rank FROM r WHERE paid_rank <= 10 ORDER BY paid_rank, drug_name
