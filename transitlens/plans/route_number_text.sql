SELECT DISTINCT to_bus_route_number, CAST(to_bus_route_number AS VARCHAR) AS route_key
FROM (SELECT to_bus_route_number FROM xfers_r2b UNION ALL SELECT to_bus_route_number FROM xfers_b2b) x
