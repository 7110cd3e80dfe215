WITH rail_parts AS (
  SELECT yearmo, peak, id AS station_route, sum(entry_cnt + transfer_cnt) AS s, count(DISTINCT dateday) AS d
  FROM (SELECT a.*, b.id, CASE WHEN a.period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak
        FROM rail_ridership a LEFT JOIN station_dim b ON b.name_od = a.station
        WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31') r
  GROUP BY yearmo, servicetype, peak, station, id
), bus_parts AS (
  SELECT date_year_month AS yearmo, CASE WHEN period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak, route AS station_route,
    sum(ons) AS s, 1 AS d
  FROM (SELECT b.*, tp.period_desc AS period
        FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
        WHERE (date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17') h
  GROUP BY date_year_month, svc_date, date_holiday, date_service_type, period, route
), boardings AS (
  SELECT DISTINCT ON (yearmo, peak, station_route, avg_boardings) *
  FROM (SELECT *, CAST(s AS DOUBLE) / d AS avg_boardings FROM rail_parts
        UNION ALL SELECT *, CAST(s AS DOUBLE) / d FROM bus_parts) u
)
SELECT yearmo, peak, station_route, avg_boardings FROM boardings
