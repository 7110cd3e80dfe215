WITH l AS (
  SELECT svc_date, route_id_substr AS route, CAST(sum(ons) AS BIGINT) AS load_ons FROM pax_load GROUP BY ALL
), e AS (
  SELECT svc_date, route, CAST(sum(ons) AS BIGINT) AS event_ons FROM bus_movement GROUP BY ALL
)
SELECT coalesce(e.svc_date, l.svc_date) AS svc_date, coalesce(e.route, l.route) AS route, load_ons, event_ons,
  event_ons - load_ons AS diff
FROM e FULL OUTER JOIN l ON e.svc_date IS NOT DISTINCT FROM l.svc_date AND e.route IS NOT DISTINCT FROM l.route
