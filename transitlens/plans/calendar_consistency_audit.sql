WITH p AS (
  SELECT DISTINCT dateday AS d, servicetype AS t, holiday AS h, 'rail' AS src FROM rail_ridership
  UNION ALL SELECT DISTINCT svc_date, date_service_type, date_holiday, 'bus' FROM bus_movement
  UNION ALL SELECT DISTINCT dateday, date_day_type, date_holiday, 'b2r' FROM xfers_b2r
  UNION ALL SELECT DISTINCT dateday, date_day_type, date_holiday, 'r2b' FROM xfers_r2b
  UNION ALL SELECT DISTINCT dateday, date_day_type, date_holiday, 'b2b' FROM xfers_b2b
)
SELECT d AS svc_date, count(DISTINCT (coalesce(t, '<null>'), t IS NULL, coalesce(h, '<null>'), h IS NULL)) AS label_pairs,
  CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM p WHERE d IS NOT NULL GROUP BY d
HAVING count(DISTINCT (coalesce(t, '<null>'), t IS NULL, coalesce(h, '<null>'), h IS NULL)) > 1
