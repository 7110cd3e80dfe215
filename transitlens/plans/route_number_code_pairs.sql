WITH p AS (
  SELECT tfr_type, to_bus_route_number, to_route_alpha, count(*) AS row_count,
    CAST(sum(trans_count) AS BIGINT) AS transfers
  FROM (SELECT * FROM xfers_r2b UNION ALL SELECT * FROM xfers_b2b) x WHERE to_bus_route_number IS NOT NULL
  GROUP BY tfr_type, to_bus_route_number, to_route_alpha
)
SELECT *, count(to_route_alpha) OVER (PARTITION BY tfr_type, to_bus_route_number) AS codes_for_number
FROM p
