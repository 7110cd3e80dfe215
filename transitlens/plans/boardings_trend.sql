WITH rg AS (
  SELECT 'rail' AS mode, id AS dest, yearmo // 100 AS yr, peak, sum(entry_cnt + transfer_cnt) AS s,
    count(DISTINCT dateday) AS d
  FROM (SELECT a.*, b.id, CASE WHEN a.period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak
        FROM rail_ridership a JOIN station_dim b ON b.name_od = a.station
        WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31') r
  GROUP BY id, yearmo // 100, peak
), bg AS (
  SELECT 'bus' AS mode, route AS dest, date_year_month // 100 AS yr, peak, sum(ons) AS s,
    count(DISTINCT svc_date) AS d
  FROM (SELECT b.*, CASE WHEN tp.period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak
        FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
        WHERE date_service_type = 'Weekday' AND date_holiday = 'No'
    AND (svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31'
      OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
      OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17')) h
  GROUP BY route, date_year_month // 100, peak
), yearly AS (SELECT * FROM rg UNION ALL SELECT * FROM bg
), wide AS (
  SELECT mode, dest, peak,
    max(CASE WHEN yr = 2019 THEN s END) AS bs, max(CASE WHEN yr = 2019 THEN d END) AS bd,
    max(CASE WHEN yr = 2021 THEN s END) AS cs, max(CASE WHEN yr = 2021 THEN d END) AS cd
  FROM yearly WHERE yr IN (2019, 2021) GROUP BY mode, dest, peak
)
SELECT mode, dest, peak, CAST(bs AS DOUBLE) / bd AS base_avg_boardings,
  CAST(cs AS DOUBLE) / cd AS compare_avg_boardings,
  CAST(CASE WHEN (cd * bs) = 0 THEN NULL ELSE sign(cs * bd) * sign(cd * bs)
    * ((2 * 10000 * abs(cs * bd) + abs(cd * bs)) // (2 * abs(cd * bs))) / 10000.0 END AS DOUBLE) AS recovery
FROM wide
