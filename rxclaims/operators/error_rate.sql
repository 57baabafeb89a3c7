-- error_rate: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT COALESCE(CAST(COUNT(*) FILTER (WHERE (data_quality_flag IS DISTINCT FROM 'CLEAN')) AS DOUBLE) / NULLIF(COUNT(*), 0), 0.0) AS error_rate FROM pharmacy_claims
