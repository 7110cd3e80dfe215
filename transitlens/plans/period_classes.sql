WITH p AS (
  SELECT period FROM rail_ridership
  UNION SELECT period_desc FROM hour_period
  UNION SELECT period_desc FROM xfers_b2r
  UNION SELECT period_desc FROM xfers_r2b
  UNION SELECT period_desc FROM xfers_b2b
)
SELECT period, CASE WHEN period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM p
