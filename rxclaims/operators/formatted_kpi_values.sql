-- formatted_kpi_values: DuckDB SQL stating the result over the view pharmacy_claims.
WITH s AS (
    SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')) AS f,
        COALESCE(CAST(SUM(paid_amount) * 100 AS HUGEINT), 0) AS paid_cents,
        CAST(COALESCE(SUM(plan_paid_amount), 0) AS DECIMAL(22,2)) AS plan_paid
    FROM pharmacy_claims
), v AS (
    SELECT COALESCE(CAST(((2 * 1000 * f + n) // NULLIF(2 * n, 0)) / 10.0 AS DECIMAL(4,1)), CAST(0 AS DECIMAL(4,1))) AS rate,
        COALESCE(CAST(SIGN(paid_cents) * ((2 * ABS(paid_cents) + n) // NULLIF(2 * n, 0)) / 100.0 AS DECIMAL(24,2)), CAST(0 AS DECIMAL(24,2))) AS avg_paid,
        plan_paid
    FROM s
)
SELECT CAST(rate AS VARCHAR) || '%' AS error_rate_text,
    (CASE WHEN avg_paid < 0 THEN '-$' ELSE '$' END) || format('{:,}', CAST(FLOOR(ABS(avg_paid)) AS HUGEINT)) || '.' ||
        lpad(CAST(CAST(ABS(avg_paid) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0') AS avg_paid_text,
    (CASE WHEN plan_paid < 0 THEN '-$' ELSE '$' END) || format('{:,}', CAST(FLOOR(ABS(plan_paid)) AS HUGEINT)) || '.' ||
        lpad(CAST(CAST(ABS(plan_paid) * 100 AS HUGEINT) % 100 AS VARCHAR), 2, '0') AS total_plan_paid_text
FROM v
