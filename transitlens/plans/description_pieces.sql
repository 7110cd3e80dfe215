SELECT to_bus_route_desc, instr(to_bus_route_desc, '-') AS dash_at,
  instr(to_bus_route_desc, ':') AS colon_at, instr(to_bus_route_desc, ' ') AS space_at,
  length(to_bus_route_desc) AS length,
  CASE WHEN instr(to_bus_route_desc, '-') - 1 >= 1
       THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, '-') - 1) END AS before_dash
FROM (SELECT to_bus_route_desc FROM xfers_r2b UNION SELECT to_bus_route_desc FROM xfers_b2b) x
