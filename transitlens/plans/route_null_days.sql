WITH g AS (
  SELECT svc_date, count(*) AS events, count(*) FILTER (WHERE route IS NULL) AS null_route,
    count(*) FILTER (WHERE route_id IS NULL) AS null_route_id
  FROM bus_movement GROUP BY svc_date
)
SELECT svc_date, events, null_route, null_route_id, CAST(CASE WHEN (events) = 0 THEN NULL ELSE sign(null_route) * sign(events) * ((2 * 10000 * abs(null_route) + abs(events)) // (2 * abs(events))) / 10000.0 END AS DOUBLE) AS share FROM g
