SELECT 'b2r' AS kind, count(*) AS row_count, count(*) FILTER (WHERE trans_count IS NULL) AS null_count FROM xfers_b2r
UNION ALL SELECT 'r2b', count(*), count(*) FILTER (WHERE trans_count IS NULL) FROM xfers_r2b
UNION ALL SELECT 'b2b', count(*), count(*) FILTER (WHERE trans_count IS NULL) FROM xfers_b2b
