SELECT svc_date, count(*) AS events,
  count(*) FILTER (WHERE loaded_at > CAST(svc_date AS TIMESTAMP) + INTERVAL 2 DAY) AS late_events,
  max(loaded_at) AS last_load
FROM bus_movement GROUP BY svc_date
