-- drill_through_status: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT claim_id, member_id, plan_type, drug_name, data_quality_flag, dispensing_date, paid_amount, copay_amount FROM pharmacy_claims WHERE claim_status = 'Rejected' AND (data_quality_flag IS DISTINCT FROM 'CLEAN')
