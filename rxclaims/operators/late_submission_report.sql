-- late_submission_report: DuckDB SQL stating the result over the view pharmacy_claims.
WITH g AS (
    SELECT pharmacy_id, CAST(date_trunc('month', dispensing_date) AS DATE) AS month_start,
        COUNT(*) AS claim_rows,
        COUNT(*) FILTER (WHERE COALESCE(claim_submission_date - dispensing_date > 30, false)) AS late_rows,
        CAST(COALESCE(SUM(paid_amount) FILTER (WHERE COALESCE(claim_submission_date - dispensing_date > 30, false)), 0) AS DECIMAL(22,2)) AS late_paid
    FROM pharmacy_claims GROUP BY 1, 2
)
SELECT pharmacy_id, month_start, claim_rows, late_rows,
    CAST(((2 * 10000 * late_rows + claim_rows) // (2 * claim_rows)) / 100.0 AS DECIMAL(5,2)) AS late_pct,
    late_paid
FROM g
