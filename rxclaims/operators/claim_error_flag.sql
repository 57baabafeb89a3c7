-- claim_error_flag: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, data_quality_flag, CAST((data_quality_flag IS DISTINCT FROM 'CLEAN') AS INTEGER) AS is_error FROM pharmacy_claims
