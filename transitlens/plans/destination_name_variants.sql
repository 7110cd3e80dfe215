WITH x AS (
  SELECT tfr_type, to_mstn_id AS code, to_rail_station AS name FROM xfers_b2r
  UNION ALL SELECT tfr_type, to_route_alpha, to_bus_route_desc FROM xfers_r2b
  UNION ALL SELECT tfr_type, to_route_alpha, to_bus_route_desc FROM xfers_b2b
)
SELECT tfr_type, code, count(DISTINCT name) AS names, count(*) AS row_count
FROM x WHERE code IS NOT NULL GROUP BY tfr_type, code HAVING count(DISTINCT name) >= 2
