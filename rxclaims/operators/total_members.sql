-- total_members: DuckDB SQL stating the result over the view pharmacy_claims.
SELECT COUNT(DISTINCT member_id) AS total_members FROM pharmacy_claims
