WITH d AS (
  SELECT *, count(*) AS n FROM bus_movement GROUP BY ALL
), ids AS (
  SELECT svc_date, event_id, sum(n) AS rows, count(*) AS variants FROM d GROUP BY svc_date, event_id
)
SELECT svc_date, CAST(sum(rows) AS BIGINT) AS events, CAST(sum(variants) AS BIGINT) AS distinct_events,
  CAST(sum(rows) - sum(variants) AS BIGINT) AS extra_copies,
  count(*) FILTER (WHERE rows > 1) AS repeated_ids
FROM ids GROUP BY svc_date HAVING sum(rows) > sum(variants)
