WITH k AS (
  SELECT pattern_id, route, stop_sequence, reg_id, count(*) AS trips FROM sched_stops GROUP BY ALL
)
SELECT *, count(reg_id) OVER (PARTITION BY pattern_id, route, stop_sequence) AS stops_at_sequence FROM k
