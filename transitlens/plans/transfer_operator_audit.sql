WITH x AS (
  SELECT 'b2r' AS kind, yearmo, NOT (from_operator_id IS NOT DISTINCT FROM 21 AND to_operator_id IS NOT DISTINCT FROM 22) AS off, trans_count FROM xfers_b2r
  UNION ALL SELECT 'r2b', yearmo, NOT (from_operator_id IS NOT DISTINCT FROM 22 AND to_operator_id IS NOT DISTINCT FROM 21), trans_count FROM xfers_r2b
  UNION ALL SELECT 'b2b', yearmo, NOT (from_operator_id IS NOT DISTINCT FROM 21 AND to_operator_id IS NOT DISTINCT FROM 21), trans_count FROM xfers_b2b
)
SELECT kind, yearmo, count(*) FILTER (WHERE off) AS off_pair_rows,
  CAST(sum(trans_count) FILTER (WHERE off) AS BIGINT) AS off_pair_transfers, count(*) AS row_count
FROM x GROUP BY kind, yearmo HAVING count(*) FILTER (WHERE off) > 0
