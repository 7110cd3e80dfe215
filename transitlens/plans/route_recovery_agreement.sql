WITH x AS (
  SELECT tfr_type, to_route_alpha AS code, CASE
    WHEN NULL IS NOT NULL THEN NULL
    WHEN to_bus_route_desc LIKE '#%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 2 >= 1
        THEN substr(to_bus_route_desc, 2, instr(to_bus_route_desc, '-') - 2) END
    WHEN to_bus_route_desc LIKE 'Route #%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 8 >= 1
        THEN substr(to_bus_route_desc, 8, instr(to_bus_route_desc, '-') - 8) END
    WHEN to_bus_route_desc LIKE 'Route %' THEN substr(to_bus_route_desc, instr(to_bus_route_desc, ' '))
    WHEN to_bus_route_desc LIKE '%:%' THEN CASE WHEN instr(to_bus_route_desc, ':') - 1 >= 1
        THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, ':') - 1) END
    WHEN to_bus_route_desc LIKE '%-%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 1 >= 1
        THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, '-') - 1) END
  END AS rec
  FROM (SELECT * FROM xfers_r2b UNION ALL SELECT * FROM xfers_b2b) b
  WHERE to_route_alpha IS NOT NULL AND to_bus_route_desc IS NOT NULL
)
SELECT tfr_type, count(*) AS row_count, count(*) FILTER (WHERE rec = code) AS exact_match,
  count(*) FILTER (WHERE trim(rec) = code) AS trimmed_match,
  count(*) FILTER (WHERE rec IS NULL) AS null_recovered
FROM x GROUP BY tfr_type
