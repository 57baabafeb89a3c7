-- date_dimension: DuckDB SQL stating the result over the view pharmacy_claims.
WITH b AS (
    SELECT MIN(dispensing_date) AS lo, MAX(dispensing_date) AS hi FROM pharmacy_claims
), cal AS (
    SELECT CAST(d AS DATE) AS calendar_date FROM b, generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
    WHERE b.lo IS NOT NULL
), daily AS (
    SELECT dispensing_date, COUNT(claim_id) AS n, SUM(paid_amount) AS p FROM pharmacy_claims
    WHERE dispensing_date IS NOT NULL GROUP BY dispensing_date
)
SELECT calendar_date, CAST(year(calendar_date) AS INTEGER) AS claim_year, CAST(month(calendar_date) AS INTEGER) AS claim_month,
    CAST(isodow(calendar_date) AS INTEGER) AS day_of_week, COALESCE(n, 0) AS claim_count,
    CAST(COALESCE(p, 0) AS DECIMAL(22,2)) AS total_paid
FROM cal LEFT JOIN daily ON cal.calendar_date = daily.dispensing_date
