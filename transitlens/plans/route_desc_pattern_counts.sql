SELECT tfr_type, CASE
    WHEN to_route_alpha IS NOT NULL THEN 0
    WHEN to_bus_route_desc LIKE '#%' THEN 1
    WHEN to_bus_route_desc LIKE 'Route #%' THEN 2
    WHEN to_bus_route_desc LIKE 'Route %' THEN 3
    WHEN to_bus_route_desc LIKE '%:%' THEN 4
    WHEN to_bus_route_desc LIKE '%-%' THEN 5
    WHEN to_bus_route_desc IS NOT NULL THEN 6
  END AS rule,
  count(*) AS row_count, CAST(sum(trans_count) AS BIGINT) AS transfers,
  count(*) FILTER (WHERE (CASE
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
  END) IS NULL) AS null_code
FROM (SELECT * FROM xfers_r2b UNION ALL SELECT * FROM xfers_b2b) x
GROUP BY ALL
