WITH h AS (
  SELECT b.*, CASE WHEN tp.period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak
  FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
  WHERE date_service_type = 'Weekday' AND date_holiday = 'No'
    AND (svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31'
      OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
      OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17')
), y AS (
  SELECT place_id AS reg_id, peak, date_year_month // 100 AS yr, sum(ons) AS s,
    count(DISTINCT svc_date) AS d
  FROM h WHERE date_year_month // 100 IN (2019, 2021)
  GROUP BY place_id, peak, date_year_month // 100
), w AS (
  SELECT reg_id, peak,
    max(CASE WHEN yr = 2019 THEN s END) AS bs, max(CASE WHEN yr = 2019 THEN d END) AS bd,
    max(CASE WHEN yr = 2021 THEN s END) AS cs, max(CASE WHEN yr = 2021 THEN d END) AS cd
  FROM y GROUP BY reg_id, peak
)
SELECT w.reg_id, w.peak, CAST(bs AS DOUBLE) / bd AS base_avg_boardings,
  CAST(cs AS DOUBLE) / cd AS compare_avg_boardings,
  CAST(CASE WHEN (cd * bs) = 0 THEN NULL ELSE sign(cs * bd) * sign(cd * bs)
    * ((2 * 10000 * abs(cs * bd) + abs(cd * bs)) // (2 * abs(cd * bs))) / 10000.0 END AS DOUBLE) AS recovery,
  g.x_coord, g.y_coord
FROM w LEFT JOIN stop_geo g ON g.reg_id = w.reg_id
