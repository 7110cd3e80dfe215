SELECT p.svc_date, p.route_id, p.route_id_substr, p.stop_sequence, p.ons, s.reg_id
FROM pax_load p LEFT JOIN (SELECT DISTINCT pattern_id, route, stop_sequence, reg_id FROM sched_stops) s
  ON s.pattern_id = p.route_id AND s.route = p.route_id_substr AND s.stop_sequence = p.stop_sequence
