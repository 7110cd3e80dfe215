SELECT to_route_alpha, to_bus_route_desc,
  CASE
    WHEN to_route_alpha IS NOT NULL THEN to_route_alpha
    WHEN to_bus_route_desc LIKE '#%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 2 >= 1
        THEN substr(to_bus_route_desc, 2, instr(to_bus_route_desc, '-') - 2) END
    WHEN to_bus_route_desc LIKE 'Route #%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 8 >= 1
        THEN substr(to_bus_route_desc, 8, instr(to_bus_route_desc, '-') - 8) END
    WHEN to_bus_route_desc LIKE 'Route %' THEN substr(to_bus_route_desc, instr(to_bus_route_desc, ' '))
    WHEN to_bus_route_desc LIKE '%:%' THEN CASE WHEN instr(to_bus_route_desc, ':') - 1 >= 1
        THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, ':') - 1) END
    WHEN to_bus_route_desc LIKE '%-%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 1 >= 1
        THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, '-') - 1) END
  END AS route_code
FROM (SELECT DISTINCT to_route_alpha, to_bus_route_desc FROM (SELECT * FROM xfers_r2b UNION ALL SELECT * FROM xfers_b2b) x) p
