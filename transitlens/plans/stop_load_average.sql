WITH x AS (SELECT p.svc_date, p.route_id, p.route_id_substr, p.stop_sequence, p.ons, s.reg_id
FROM pax_load p LEFT JOIN (SELECT DISTINCT pattern_id, route, stop_sequence, reg_id FROM sched_stops) s
  ON s.pattern_id = p.route_id AND s.route = p.route_id_substr AND s.stop_sequence = p.stop_sequence
  WHERE p.svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31'
     OR p.svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
     OR p.svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17'
)
SELECT CAST(year(svc_date) * 100 + month(svc_date) AS INTEGER) AS yearmo, route_id_substr, route_id,
  stop_sequence, reg_id, CAST(sum(ons) AS DOUBLE) / count(DISTINCT svc_date) AS avg_ons
FROM x GROUP BY ALL
