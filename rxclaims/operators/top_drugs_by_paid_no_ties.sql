-- top_drugs_by_paid_no_ties: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT drug_name, CAST(SUM(paid_amount) AS DECIMAL(22,2)) AS total_paid FROM pharmacy_claims GROUP BY drug_name
), r AS (SELECT drug_name, total_paid,
    CAST(ROW_NUMBER() OVER (ORDER BY total_paid DESC NULLS LAST, drug_name ASC NULLS LAST) AS INTEGER) AS position FROM g)
SELECT drug_name, total_paid, position FROM r WHERE position <= 10 ORDER BY position
